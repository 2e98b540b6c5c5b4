SELECT file_id, count(DISTINCT message_id) AS messages,
       epoch_us(min(received_at)) - epoch_us(min(uploaded_at)) AS delay_micros,
       CASE messages WHEN 0 THEN 'missing' WHEN 1 THEN 'once' ELSE 'repeated' END AS status
FROM sales_files
LEFT JOIN (SELECT * FROM event_records WHERE created) ON file_key = object_key
    AND event_time = uploaded_at
GROUP BY file_id
