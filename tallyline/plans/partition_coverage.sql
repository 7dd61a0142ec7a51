-- Every hour of the first quarter of 2025 with its event row count.
WITH b AS (SELECT unnest(range(TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2025-03-31 23:00:00+00' + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS bucket)
SELECT b.bucket, count(g.event_time)::BIGINT AS rows
FROM b LEFT JOIN global_events g ON date_trunc('hour', g.event_time) = b.bucket
GROUP BY b.bucket
