SELECT message_id, bucket, file_key,
       CASE WHEN bucket IS NULL OR file_key IS NULL THEN 'invalid'
            WHEN created AND starts_with(file_key, 'raw/') THEN 'start_run'
            ELSE 'ignore' END AS action,
       if(action = 'start_run', 200, NULL) AS status_code,
       greatest(coalesce(len(records), 0) - 1, 0)::INTEGER AS unread_records
FROM upload_events LEFT JOIN (SELECT * FROM event_records WHERE position = 1) USING (message_id)
