-- Requests, server errors and mean response time during each maintenance period.
WITH ev AS (
  SELECT DISTINCT ON (event_id) event_id, event_type, event_time, event_metadata FROM global_events
  WHERE event_type IN ('MAINTENANCE_STARTED', 'MAINTENANCE_COMPLETED')
    AND (event_metadata IS NULL OR (json_valid(event_metadata) AND json_type(event_metadata::JSON) = 'OBJECT'))
),
periods AS (
  SELECT event_id, json_extract_string(event_metadata, '$.maintenance_type') AS maintenance_type, event_time AS start_time,
         (SELECT min(c.event_time) FROM ev c WHERE c.event_type = 'MAINTENANCE_COMPLETED' AND c.event_time > s.event_time) AS end_time
  FROM ev s WHERE event_type = 'MAINTENANCE_STARTED'
),
req AS (SELECT DISTINCT ON (id) * FROM request_response_logs)
SELECT p.event_id, p.maintenance_type, p.start_time, p.end_time, count(r.id) AS requests,
       count(*) FILTER (WHERE r.status_code BETWEEN 500 AND 599) AS server_errors, avg(r.duration_seconds) AS mean_seconds
FROM periods p LEFT JOIN req r ON r.event_time >= p.start_time AND (p.end_time IS NULL OR r.event_time < p.end_time)
GROUP BY ALL
