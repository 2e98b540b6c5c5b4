WITH judged AS (
    SELECT *, CASE WHEN datum IS NULL THEN 'null_dates' WHEN total < 0 THEN 'negative_sales' END
               AS reason FROM sales
)
SELECT line_id, outlet_id, datum, reason FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT line_id, outlet_id, datum, 'duplicate_dates' FROM judged WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY outlet_id, datum ORDER BY loaded_at DESC, line_id DESC) > 1
