WITH bad_days AS (
    SELECT outlet_id, day, avg(total) OVER outlet - total AS lost FROM current_days
    WINDOW outlet AS (PARTITION BY outlet_id)
    QUALIFY 5::HUGEINT * total * count(total) OVER outlet < 4 * sum(total) OVER outlet
)
SELECT outlet_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days,
       sum(lost) / 1000 AS shortfall
FROM (SELECT *, day - (row_number() OVER (PARTITION BY outlet_id ORDER BY day))::INTEGER AS run
      FROM bad_days)
GROUP BY outlet_id, run HAVING count(*) >= 7
