-- Requests per one-minute window and status code over the whole request log.
SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       status_code, count(*)::BIGINT AS count
FROM request_response_logs GROUP BY 1, 2, 3
