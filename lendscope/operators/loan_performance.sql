-- uses: loan_facts_wide
SELECT loan_id, origination_date, sale_date, outstanding_balance, total_paid, total_due_today, arrears_amount, days_past_due, delinquency_bucket, payment_status, account_status_primary, account_status_secondary, is_delinquent, loan_age_days, cash_price, loan_price, financing_markup, markup_percentage, product_name, product_brand, price_tier, seller_name, seller_type, is_returned, gender, current_age, age_group, monthly_income, income_bracket, payment_completion_rate, arrears_percentage, debt_to_income_ratio, risk_category, loan_status_summary, snapshot_date FROM loan_facts_wide
