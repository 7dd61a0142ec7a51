-- The streamed request rates, once every row has been read: per endpoint and overall, per five-minute window.
WITH r AS (SELECT date_trunc('minute', event_time) AS m, CASE WHEN regexp_matches(e, '^[0-9]') THEN '_' || e ELSE e END AS endpoint FROM (SELECT *, regexp_replace(trim(split_part(url, '?', 1), '/'), '[^A-Za-z0-9_]', '_', 'g') AS e FROM request_response_logs)),
w AS (SELECT m - to_minutes(k) AS window_start, endpoint FROM r, range(0, 5) t(k))
SELECT window_start, endpoint, count(*) / 300.0 AS rate
FROM w GROUP BY GROUPING SETS ((window_start, endpoint), (window_start))
