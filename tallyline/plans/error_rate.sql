-- Server errors per second over five-minute windows starting each minute.
WITH r AS (SELECT date_trunc('minute', event_time) AS m FROM request_response_logs WHERE status_code BETWEEN 500 AND 599),
w AS (SELECT m - to_minutes(k) AS window_start FROM r, range(0, 5) t(k))
SELECT window_start, count(*) / 300.0 AS rate FROM w GROUP BY window_start
