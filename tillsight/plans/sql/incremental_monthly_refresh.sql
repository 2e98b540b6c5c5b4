SELECT outlet_id, year, month, cents / 100 AS monthly_sales, trading_days,
       prev_cents / 100 AS prev_month_sales,
       round(10000 * (cents - prev_cents) / nullif(prev_cents, 0))::HUGEINT / 100 AS mom_growth_pct,
       last_loaded_at >= '2025-01-01' AS touched
FROM outlet_months
