SELECT DISTINCT c.loan_id, c.gender, c.date_of_birth, c.monthly_income, c.updated_at AS valid_from,
       (SELECT min(x.updated_at) FROM customer_records x
        WHERE x.loan_id = c.loan_id AND x.updated_at > c.updated_at) AS valid_to,
       NOT EXISTS (SELECT 1 FROM customer_records x
                   WHERE x.loan_id = c.loan_id AND x.updated_at > c.updated_at) AS is_current
FROM customer_records c
