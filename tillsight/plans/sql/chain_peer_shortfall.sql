SELECT chain_id, outlet_id, year, month, middle / 1000 AS chain_median, count(*) AS days,
       count(*) FILTER (5 * total < 4 * middle) AS days_below
FROM (SELECT *, median(total::DOUBLE) OVER (PARTITION BY chain_id, year, month) AS middle
      FROM sales WHERE chain_id IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
          AND total IS NOT NULL)
GROUP BY chain_id, outlet_id, year, month, middle
