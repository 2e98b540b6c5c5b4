WITH years AS (
    SELECT *, lag(cents) OVER (ORDER BY year) AS prev_cents
    FROM (SELECT year, round(sum(total) / 10)::HUGEINT AS cents FROM sales WHERE year IS NOT NULL
          GROUP BY year)
), shown AS (
    SELECT unnest(['all', year::VARCHAR]) AS selection, year FROM years
), revenues AS (
    SELECT year, therapy, round(sum(amount) / 10)::HUGEINT AS cents FROM area_sales GROUP BY ALL
), quarters AS (
    SELECT year, quarter, round(sum(total) / 10)::HUGEINT AS cents,
           round(1000 * count(*) FILTER (bad) / count(*)) / 10 AS pct
    FROM flagged GROUP BY ALL
), day_types AS (
    SELECT year, day_type, round(sum(total) / (10 * count(total)))::BIGINT AS cents
    FROM sales GROUP BY ALL
), months AS (
    SELECT year, month,
           round(1000 * (cents - lag(cents) OVER series) / nullif(lag(cents) OVER series, 0)) / 10
               AS pct
    FROM (SELECT year, month, round(sum(total) / 10)::HUGEINT AS cents FROM sales
          WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL)
    WINDOW series AS (ORDER BY year, month)
), statuses AS (
    SELECT unnest([if(count(*) > count(datum), 'FAIL', 'PASS'),
                   if(min(total) < 0, 'FAIL', 'PASS'),
                   if(count(*) > count(DISTINCT (outlet_id, datum)), 'FAIL', 'PASS'),
                   if(count(*) FILTER (total = 0) >= 10, 'WARN', 'PASS')]) AS status
    FROM sales
)
SELECT selection, 'annual' AS panel, year::VARCHAR AS item, cents / 100 AS value,
       NULL::INTEGER AS position
FROM shown JOIN years USING (year)
UNION ALL
SELECT selection, 'growth', year, round(1000 * (cents - prev_cents) / nullif(prev_cents, 0)) / 10,
       NULL
FROM shown JOIN years USING (year)
UNION ALL
SELECT selection, 'therapy', therapy, coalesce(sum(cents), 0) / 100, NULL
FROM shown JOIN revenues USING (year) GROUP BY selection, therapy
UNION ALL
SELECT selection, 'quarterly', year || ' ' || quarter, cents / 100, NULL
FROM shown JOIN quarters USING (year)
UNION ALL
SELECT selection, 'worst_quarters', year || ' ' || quarter, pct,
       (row_number() OVER (PARTITION BY selection ORDER BY pct DESC, year, quarter))::INTEGER AS nth
FROM shown JOIN quarters USING (year) QUALIFY nth <= 5
UNION ALL
SELECT selection, 'day_type', day_type, round(sum(cents) / count(cents)) / 100, NULL
FROM shown JOIN day_types USING (year) GROUP BY selection, day_type
UNION ALL
SELECT selection, 'worst_months', year || ' ' || strftime(make_date(2000, month, 1), '%b'), pct,
       (row_number() OVER (PARTITION BY selection ORDER BY pct, year, month))::INTEGER AS nth
FROM shown JOIN months USING (year) WHERE pct < 0 QUALIFY nth <= 10
UNION ALL
SELECT selection, 'quality', item, (SELECT count(*) FROM statuses WHERE status = item), NULL
FROM (SELECT selection FROM shown UNION SELECT 'all'),
     (VALUES ('PASS'), ('FAIL'), ('WARN')) AS counted (item)
