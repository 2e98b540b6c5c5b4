WITH baselines AS (
    SELECT outlet_id, year(day) + 1 AS next_year, sum(total) AS sold, count(total) AS days
    FROM current_days GROUP BY ALL
), quarters AS (
    SELECT baselines.outlet_id, date_trunc('quarter', day)::DATE AS opening,
           sold / days / 1000 AS baseline,
           list(day ORDER BY day) AS bad
    FROM current_days JOIN baselines ON baselines.outlet_id = current_days.outlet_id
        AND next_year = year(day)
    WHERE 5::HUGEINT * total * days < 4 * sold GROUP BY ALL
)
SELECT outlet_id, year(opening)::INTEGER AS year, 'Q' || quarter(opening) AS quarter, baseline,
       len(bad)::INTEGER AS bad_days,
       bad[((opening + INTERVAL 3 MONTH)::DATE - opening) // 2 + 1] AS alert_day
FROM quarters WHERE alert_day IS NOT NULL
