-- uses: current_credit_rows
SELECT loan_id, balance AS loan_amount, weekly_rate AS interest_rate, days_past_due,
       sale_date AS origination_date, lower(trim(balance_due_status)) AS loan_status,
       account_status_l2, date AS created_at, date AS updated_at,
       false AS has_data_quality_issues, total_paid, total_due_today, weekly_rate,
       arrears AS arrears_amount, account_status_l1 AS account_status_primary,
       account_status_l2 AS account_status_secondary, date AS snapshot_date,
       CAST(date_diff('day', sale_date, date) AS INTEGER) AS loan_age_days,
       lower(trim(balance_due_status)) AS payment_status,
       days_past_due > 0 AS is_delinquent,
       CASE WHEN days_past_due <= 0 THEN 'Current' WHEN days_past_due <= 30 THEN '1-30' WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' WHEN days_past_due <= 120 THEN '91-120' WHEN days_past_due IS NOT NULL THEN '121+' END AS delinquency_bucket
FROM current_credit_rows
WHERE NOT coalesce(balance <= 0, false) AND NOT coalesce(weekly_rate < 0, false) AND NOT coalesce(days_past_due < 0, false) AND account_status_l2 IS NOT NULL
