WITH uploads AS (
    SELECT DISTINCT split_part(escaped_key, '/', 2) AS folder, escaped_key, event_time
    FROM event_records WHERE created AND event_time IS NOT NULL
        AND regexp_matches(escaped_key, '^raw/[^/]+/')
), openings AS (
    SELECT *, event_time > lag(event_time)
               OVER (PARTITION BY folder ORDER BY event_time) + INTERVAL 10 MINUTE AS opens
    FROM uploads
)
SELECT folder, min(event_time) AS first_upload, max(event_time) AS last_upload, count(*) AS uploads,
       count(DISTINCT escaped_key) AS files
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY folder ORDER BY event_time) AS burst
      FROM openings)
GROUP BY folder, burst
