-- The streamed distinct-event counts per UTC date and stored type, once every row has been read.
SELECT CAST(event_time AS DATE) AS event_date, event_type, count(DISTINCT event_id)::BIGINT AS count
FROM global_events
GROUP BY 1, 2
