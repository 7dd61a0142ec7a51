-- Distinct event ids per UTC date and stored event type.
SELECT CAST(event_time AS DATE) AS event_date, event_type, count(DISTINCT event_id)::BIGINT AS count
FROM global_events
GROUP BY 1, 2
