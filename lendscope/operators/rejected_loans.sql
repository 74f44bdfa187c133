-- uses: current_credit_rows
SELECT loan_id, snapshot_date, extracted_at, reason FROM (
  SELECT loan_id, date AS snapshot_date, extracted_at,
         CASE WHEN balance <= 0 THEN 'non_positive_balance'
              WHEN weekly_rate < 0 THEN 'rate_out_of_range'
              WHEN days_past_due < 0 THEN 'negative_days_past_due'
              WHEN account_status_l2 IS NULL THEN 'missing_status_l2' END AS reason
  FROM current_credit_rows) t
WHERE reason IS NOT NULL
