-- Cumulative request latency buckets with the sum and count of durations.
WITH b(le) AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'inf'::DOUBLE]))
SELECT b.le, count(r.duration_seconds) FILTER (WHERE r.duration_seconds <= b.le)::BIGINT AS requests,
       (SELECT sum(duration_seconds) FROM request_response_logs) AS total_seconds,
       (SELECT count(duration_seconds) FROM request_response_logs)::BIGINT AS total_requests
FROM b, request_response_logs r GROUP BY b.le
