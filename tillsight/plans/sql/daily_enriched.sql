SELECT line_id, outlet_id, datum, anti_inflammatory / 1000 AS anti_inflammatory_total,
       analgesics / 1000 AS analgesics_total, cns_drugs / 1000 AS cns_drugs_total,
       respiratory / 1000 AS respiratory_total, total / 1000 AS total_daily_sales, dominant_therapy,
       day_type,
       if(bad, 'Underperforming', 'On Track') AS performance_flag, quarter
FROM flagged
