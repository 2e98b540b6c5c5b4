-- Common table expressions that every statement may use.
-- Amounts are whole thousandths. A quotient of whole numbers that ends in a half is exact as a
-- double, and round() takes it away from zero. Columns named cents hold whole hundredths, and
-- columns named permille a percentage in whole tenths.
WITH sales AS NOT MATERIALIZED (
    SELECT *,
           sale_year AS year,
           sale_month AS month,
           (1000 * (m01ab + m01ae))::BIGINT AS anti_inflammatory,
           (1000 * (n02ba + n02be))::BIGINT AS analgesics,
           (1000 * (n05b + n05c))::BIGINT AS cns_drugs,
           (1000 * (r03 + r06))::BIGINT AS respiratory,
           anti_inflammatory + analgesics + cns_drugs + respiratory AS total,
           CASE WHEN anti_inflammatory >= analgesics AND anti_inflammatory >= cns_drugs
                     AND anti_inflammatory >= respiratory THEN 'Anti-Inflammatory'
                WHEN analgesics >= cns_drugs AND analgesics >= respiratory THEN 'Analgesics'
                WHEN cns_drugs >= respiratory THEN 'CNS Drugs'
                ELSE 'Respiratory' END AS dominant_therapy,
           CASE WHEN sale_month BETWEEN 1 AND 3 THEN 'Q1' WHEN sale_month BETWEEN 4 AND 6 THEN 'Q2'
                WHEN sale_month BETWEEN 7 AND 9 THEN 'Q3' ELSE 'Q4' END AS quarter,
           CASE WHEN weekday_name IN ('Saturday', 'Sunday') THEN 'Weekend' ELSE 'Weekday' END
               AS day_type,
           CASE WHEN regexp_full_match(datum, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    AND datum NOT LIKE '%/0000'
                THEN try_strptime(datum, '%m/%d/%Y')::DATE END AS day
    FROM daily_sales
),
areas (place, therapy) AS (
    VALUES (1, 'Anti-Inflammatory'), (2, 'Analgesics'), (3, 'CNS Drugs'), (4, 'Respiratory')
),
area_sales AS NOT MATERIALIZED (
    SELECT *,
           unnest(['Anti-Inflammatory', 'Analgesics', 'CNS Drugs', 'Respiratory']) AS therapy,
           unnest([anti_inflammatory, analgesics, cns_drugs, respiratory]) AS amount
    FROM sales
),
code_sales AS NOT MATERIALIZED (
    SELECT *,
           unnest(['M01AB', 'M01AE', 'N02BA', 'N02BE', 'N05B', 'N05C', 'R03', 'R06'])
               AS product_code,
           (1000 * unnest([m01ab, m01ae, n02ba, n02be, n05b, n05c, r03, r06]))::BIGINT AS amount
    FROM sales
),
flagged AS (
    SELECT *,
           coalesce(5::HUGEINT * total * count(total) OVER () < 4 * sum(total) OVER (), false)
               AS bad,
           coalesce(5::HUGEINT * total * count(total) OVER outlet < 4 * sum(total) OVER outlet,
                    false) AS bad_for_outlet
    FROM sales
    WINDOW outlet AS (PARTITION BY outlet_id)
),
current_days AS (
    SELECT * FROM sales
    WHERE day IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY outlet_id, day ORDER BY loaded_at DESC, line_id DESC) = 1
),
outlet_checks AS (
    SELECT outlet_id,
           count(*) AS total_records,
           count(*) FILTER (datum IS NULL) AS null_dates,
           count(*) FILTER (total < 0) AS negative_sales,
           count(*) FILTER (total = 0) AS zero_sales_days,
           count(*) - count(DISTINCT [datum]) AS duplicate_dates,
           min(day) AS date_range_start,
           max(day) AS date_range_end,
           round(sum(total) / (10 * count(total)))::BIGINT / 100 AS avg_daily_sales,
           count(*) FILTER (bad_for_outlet) AS underperforming_days,
           CASE WHEN null_dates > 0 THEN 'null_dates' WHEN negative_sales > 0 THEN 'negative_sales'
                WHEN duplicate_dates > 0 THEN 'duplicate_dates'
                WHEN total_records < 100 THEN 'too_few_records' END AS first_failure
    FROM flagged
    GROUP BY outlet_id
),
outlet_years AS (
    SELECT *, round(1000 * (cents - prev_cents) / nullif(prev_cents, 0))::BIGINT AS permille
    FROM (SELECT *, lag(cents) OVER (PARTITION BY outlet_id ORDER BY year) AS prev_cents
          FROM (SELECT outlet_id, year, round(sum(total) / 10)::HUGEINT AS cents
                FROM sales WHERE year IS NOT NULL GROUP BY ALL))
),
outlet_quarters AS (
    SELECT outlet_id, year, quarter, count(*) AS total_days,
           count(*) FILTER (bad_for_outlet) AS bad_days,
           round(1000 * bad_days / total_days)::BIGINT AS permille
    FROM flagged WHERE year IS NOT NULL GROUP BY outlet_id, year, quarter
),
outlet_months AS (
    SELECT *, round(1000 * (cents - prev_cents) / nullif(prev_cents, 0))::BIGINT AS permille
    FROM (SELECT *, lag(cents) OVER (PARTITION BY outlet_id ORDER BY year, month) AS prev_cents
          FROM (SELECT outlet_id, year, month, round(sum(total) / 10)::HUGEINT AS cents,
                       count(*) AS trading_days, max(loaded_at) AS last_loaded_at
                FROM sales WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL))
),
shown_years AS (
    SELECT filter_id, outlet_id, year
    FROM dashboard_filters JOIN outlet_years USING (outlet_id)
    WHERE selected_years IS NULL OR list_contains(selected_years, year)
),
file_lines AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
    FROM (SELECT file_id,
                 [line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''),
                                                         '\r?\n')
                  IF line <> ''] AS lines
          FROM sales_files)
),
file_fields AS (
    SELECT file_id, record_no,
           [trim(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ' ')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM file_lines
),
file_headers AS (
    SELECT file_id, [lower(name) FOR name IN fields] AS header FROM file_fields WHERE record_no = 0
),
file_records AS (
    SELECT file_id, record_no,
           nullif(fields[list_position(header, 'datum')], '') AS datum,
           nullif(fields[list_position(header, 'weekday name')], '') AS weekday_name,
           [nullif(regexp_extract(fields[list_position(header, name)], '^-?[0-9]+(\.[0-9]+)?$'), '')
            FOR name IN ['m01ab', 'm01ae', 'n02ba', 'n02be', 'n05b', 'n05c', 'r03', 'r06', 'year',
                         'month']] AS numbers,
           try_cast(numbers[1:8] AS DECIMAL(30, 12)[]) AS amounts,
           CASE WHEN list_count(amounts) = 8 THEN list_sum(amounts) END AS total,
           try_cast(split_part(numbers[9], '.', 1) AS INTEGER) AS year,
           try_cast(split_part(numbers[10], '.', 1) AS INTEGER) AS month,
           len(fields) = len(header) AS well_formed
    FROM file_fields JOIN file_headers USING (file_id)
    WHERE record_no > 0
),
file_checks AS (
    SELECT outlet_id, file_id, uploaded_at, count(record_no) AS total_records, sum(total) AS sales,
           CASE WHEN count(datum) < total_records THEN 'null_dates'
                WHEN min(total) < 0 THEN 'negative_sales'
                WHEN count(DISTINCT datum) < total_records THEN 'duplicate_dates'
                WHEN total_records < 100 THEN 'too_few_records' ELSE 'passed' END AS outcome
    FROM sales_files LEFT JOIN file_records USING (file_id)
    GROUP BY outlet_id, file_id, uploaded_at
),
-- A key is decoded piece by piece: the escapes of one character as far as they are valid UTF-8,
-- any other escape, or a plain character.
event_records AS (
    SELECT message_id, received_at, position, record.event_time, record.s3.bucket.name AS bucket,
           record.s3.object.key AS escaped_key, record.s3.object.size AS size_bytes,
           starts_with(record.event_name, 'ObjectCreated:') AS created,
           CASE WHEN escaped_key = '' THEN '' ELSE array_to_string(
               [CASE WHEN len(piece) > 1 THEN coalesce(try(url_decode(piece)), chr(65533))
                     ELSE piece END
                FOR piece IN regexp_extract_all(replace(escaped_key, '+', ' '),
                    '(?is)%(?:C[2-9A-F]|D[0-9A-F])%[89AB][0-9A-F]'
                    || '|%(?:E0%[AB]|E[1-9ABCEF]%[89AB]|ED%[89])[0-9A-F](?:%[89AB][0-9A-F])?'
                    || '|%(?:F0%[9AB]|F[1-3]%[89AB]|F4%8)[0-9A-F](?:%[89AB][0-9A-F]){0,2}'
                    || '|%[0-9A-F]{2}|.')], '') END AS file_key
    FROM (SELECT message_id, received_at, generate_subscripts(records, 1) AS position,
                 unnest(records) AS record
          FROM upload_events)
)
