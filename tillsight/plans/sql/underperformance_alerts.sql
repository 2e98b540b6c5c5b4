SELECT outlet_id, year, quarter, total_days, bad_days, permille / 10 AS pct_underperforming
FROM outlet_quarters WHERE permille > 500
