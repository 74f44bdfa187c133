-- uses: 
SELECT DISTINCT loan_id, gender, date_of_birth, monthly_income, updated_at
FROM customer_records r
WHERE r.updated_at = (SELECT max(x.updated_at) FROM customer_records x WHERE x.loan_id = r.loan_id)
