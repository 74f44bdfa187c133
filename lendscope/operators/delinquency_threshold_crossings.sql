-- uses: credit_state_rows
SELECT f.loan_id, f.threshold, f.first_date,
       (SELECT max(x.days_past_due) FROM credit_state_rows x
        WHERE x.loan_id = f.loan_id AND x.date = f.first_date) AS days_past_due_then
FROM (SELECT s.loan_id, CAST(t.threshold AS INTEGER) AS threshold, min(s.date) AS first_date
      FROM credit_state_rows s
      JOIN (VALUES (30), (60), (90)) t(threshold) ON s.days_past_due > t.threshold
      GROUP BY s.loan_id, t.threshold) f
