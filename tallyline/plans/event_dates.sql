-- Distinct UTC event dates.
SELECT DISTINCT CAST(event_time AS DATE) AS event_date FROM global_events ORDER BY 1
