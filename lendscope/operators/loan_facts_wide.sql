-- uses: clean_loans, clean_sales, clean_customers
SELECT l.loan_id, l.origination_date, s.sale_date, l.loan_amount AS outstanding_balance,
       l.total_paid, l.total_due_today, l.arrears_amount, l.days_past_due, l.delinquency_bucket,
       l.payment_status, l.account_status_primary, l.account_status_secondary, l.is_delinquent,
       l.loan_age_days, s.cash_price, s.loan_price, s.financing_markup, s.markup_percentage,
       s.product_name, s.product_brand, s.price_tier, s.seller_name, s.seller_type, s.is_returned,
       c.gender, c.current_age, c.age_group, c.monthly_income, c.income_bracket,
       CASE WHEN CAST(CAST(round((l.total_due_today) * 100) AS HUGEINT) AS HUGEINT) IS NULL OR CAST(CAST(round((l.total_due_today) * 100) AS HUGEINT) AS HUGEINT) = 0 OR CAST(100 * CAST(round((l.total_paid) * 100) AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * CAST(round((l.total_paid) * 100) AS HUGEINT) AS HUGEINT) < 0) <> (CAST(CAST(round((l.total_due_today) * 100) AS HUGEINT) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * CAST(round((l.total_paid) * 100) AS HUGEINT) AS HUGEINT)) + abs(CAST(CAST(round((l.total_due_today) * 100) AS HUGEINT) AS HUGEINT))) // (2 * abs(CAST(CAST(round((l.total_due_today) * 100) AS HUGEINT) AS HUGEINT)))) AS DOUBLE) / 100 END AS payment_completion_rate,
       CASE WHEN CAST(CAST(round((l.total_due_today) * 100) AS HUGEINT) AS HUGEINT) IS NULL OR CAST(CAST(round((l.total_due_today) * 100) AS HUGEINT) AS HUGEINT) = 0 OR CAST(100 * CAST(round((l.arrears_amount) * 100) AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * CAST(round((l.arrears_amount) * 100) AS HUGEINT) AS HUGEINT) < 0) <> (CAST(CAST(round((l.total_due_today) * 100) AS HUGEINT) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * CAST(round((l.arrears_amount) * 100) AS HUGEINT) AS HUGEINT)) + abs(CAST(CAST(round((l.total_due_today) * 100) AS HUGEINT) AS HUGEINT))) // (2 * abs(CAST(CAST(round((l.total_due_today) * 100) AS HUGEINT) AS HUGEINT)))) AS DOUBLE) / 100 END AS arrears_percentage,
       CASE WHEN CAST(CAST(round((c.monthly_income) * 100) AS HUGEINT) AS HUGEINT) IS NULL OR CAST(CAST(round((c.monthly_income) * 100) AS HUGEINT) AS HUGEINT) = 0 OR CAST(100 * CAST(round((4 * l.weekly_rate) * 100) AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * CAST(round((4 * l.weekly_rate) * 100) AS HUGEINT) AS HUGEINT) < 0) <> (CAST(CAST(round((c.monthly_income) * 100) AS HUGEINT) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * CAST(round((4 * l.weekly_rate) * 100) AS HUGEINT) AS HUGEINT)) + abs(CAST(CAST(round((c.monthly_income) * 100) AS HUGEINT) AS HUGEINT))) // (2 * abs(CAST(CAST(round((c.monthly_income) * 100) AS HUGEINT) AS HUGEINT)))) AS DOUBLE) / 100 END AS debt_to_income_ratio,
       CASE WHEN l.days_past_due > 90 THEN 'High Risk' WHEN l.days_past_due > 60 THEN 'Medium Risk'
            WHEN l.days_past_due > 30 THEN 'Low Risk' ELSE 'Current' END AS risk_category,
       CASE WHEN contains(lower(l.account_status_primary), 'paid off') THEN 'Closed - Paid'
            WHEN contains(lower(l.account_status_primary), 'write off') THEN 'Closed - Written Off'
            WHEN contains(lower(l.account_status_primary), 'default') THEN 'Defaulted'
            WHEN l.is_delinquent THEN 'Active - Delinquent' ELSE 'Active - Current' END
         AS loan_status_summary,
       l.snapshot_date, s.loan_term
FROM clean_loans l
LEFT JOIN clean_sales s ON s.loan_id = l.loan_id
LEFT JOIN clean_customers c ON c.loan_id = l.loan_id
