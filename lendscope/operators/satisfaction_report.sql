-- uses: summary_by_nps_category, summary_by_segment, summary_by_product
SELECT * FROM (
  SELECT 'NPS Category' AS analysis_type, nps_category AS category, total_responses AS count,
         avg_nps_score AS metric_1, delinquency_rate_pct AS metric_2,
         device_satisfaction_pct AS metric_3 FROM summary_by_nps_category
  UNION ALL
  SELECT 'Customer Segment', customer_segment, segment_count, avg_nps, delinquency_rate,
         avg_payment_rate FROM summary_by_segment
  UNION ALL
  SELECT 'Product-Price', product_brand || ' - ' || price_tier, response_count, avg_nps,
         battery_issue_rate, avg_payment_rate FROM summary_by_product) r
ORDER BY analysis_type, metric_1 DESC, category
