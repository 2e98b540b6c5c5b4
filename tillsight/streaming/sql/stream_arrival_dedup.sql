SELECT bucket, file_key, event_time, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(size_bytes) AS size_bytes
FROM event_records
WHERE created AND starts_with(file_key, 'raw/') AND bucket IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
