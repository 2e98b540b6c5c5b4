WITH worst AS (
    SELECT outlet_id, month FROM outlet_months WHERE permille < 0
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY permille, year, month) <= 10
), repeats AS (
    SELECT outlet_id, month FROM worst GROUP BY ALL HAVING count(*) >= 2
)
SELECT number::INTEGER AS month,
       (SELECT count(permille) FROM outlet_months WHERE month = number) AS compared,
       (SELECT count(*) FROM outlet_months WHERE month = number AND permille < 0) AS declines,
       (SELECT count(*) FROM worst WHERE month = number) AS in_worst_ten,
       (SELECT count(*) FROM repeats WHERE month = number) AS recurring_outlets
FROM range(1, 13) AS calendar (number)
