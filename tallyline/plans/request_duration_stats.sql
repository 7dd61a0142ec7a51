-- Mean, minimum and maximum request duration per sanitised endpoint.
SELECT endpoint, avg(duration_seconds) AS mean_seconds, min(duration_seconds) AS min_seconds,
       max(duration_seconds) AS max_seconds
FROM (SELECT CASE WHEN regexp_matches(e, '^[0-9]') THEN '_' || e ELSE e END AS endpoint, duration_seconds FROM (SELECT *, regexp_replace(trim(split_part(url, '?', 1), '/'), '[^A-Za-z0-9_]', '_', 'g') AS e FROM request_response_logs))
WHERE duration_seconds IS NOT NULL GROUP BY endpoint
