-- uses: 
SELECT DISTINCT loan_id, date, customer_age, total_paid, total_due_today, balance, days_past_due, closing_balance, arrears, balance_due_status, account_status_l1, account_status_l2, sale_date, weekly_rate, initial_pay, extracted_at
FROM credit_snapshots c
WHERE c.extracted_at = (SELECT max(x.extracted_at) FROM credit_snapshots x
                        WHERE x.loan_id = c.loan_id AND x.date = c.date)
