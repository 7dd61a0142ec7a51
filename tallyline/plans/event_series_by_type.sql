-- One ordered series of daily distinct-event counts per stored event type.
WITH daily AS (
  SELECT CAST(event_time AS DATE) AS d, event_type, count(DISTINCT event_id)::BIGINT AS n
  FROM global_events GROUP BY 1, 2
)
SELECT event_type, list(d ORDER BY d) AS dates, list(n ORDER BY d) AS counts
FROM daily GROUP BY event_type
