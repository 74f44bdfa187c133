-- uses: 
SELECT DISTINCT loan_id, date, customer_age, total_paid, total_due_today, balance, days_past_due, closing_balance, arrears, balance_due_status, account_status_l1, account_status_l2, sale_date, weekly_rate, initial_pay, extracted_at FROM credit_snapshots WHERE loan_id IS NOT NULL AND date IS NOT NULL
