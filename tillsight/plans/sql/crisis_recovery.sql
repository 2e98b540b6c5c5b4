WITH days AS (
    FROM current_days WHERE day <= loaded_at::DATE
), months AS (
    SELECT outlet_id, year(day)::INTEGER AS year, month(day) AS month,
           round(sum(total) / (10 * count(total)))::HUGEINT AS cents
    FROM days GROUP BY 1, 2, 3 HAVING count(total) >= 5
), steps AS (
    SELECT later.outlet_id, later.year, count(*) AS shared_months,
           sum(later.cents) AS level, sum(earlier.cents) AS before
    FROM months later JOIN months earlier
        ON (earlier.outlet_id, earlier.year + 1, earlier.month)
            = (later.outlet_id, later.year, later.month)
    GROUP BY ALL
), outlets AS (
    SELECT outlet_id, max(day) AS last_day, max(max(day)) OVER () AS today FROM days GROUP BY 1
)
SELECT crisis.outlet_id, crisis.year, crisis.shared_months,
       round(crisis.level / crisis.shared_months) / 100 AS avg_daily_sales,
       round(crisis.before / crisis.shared_months) / 100 AS avg_before,
       round(1000 * (crisis.level - crisis.before) / crisis.before) / 10 AS change_pct,
       round(1000 * (next.level - next.before) / nullif(next.before, 0)) / 10 AS next_change_pct,
       CASE WHEN next.level <= next.before THEN 'none'
            WHEN next.level * crisis.level >= next.before * crisis.before AND crisis.level > 0
                THEN 'full'
            WHEN next.level > next.before THEN 'partial'
            WHEN year(last_day) > crisis.year + 1 THEN 'unknown'
            WHEN today - last_day > 90 THEN 'closed'
            ELSE 'pending' END AS recovery
FROM steps crisis
JOIN outlets USING (outlet_id)
LEFT JOIN steps next ON next.outlet_id = crisis.outlet_id AND next.year = crisis.year + 1
WHERE crisis.before > 0 AND change_pct <= -10
