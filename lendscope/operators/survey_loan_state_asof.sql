-- uses: clean_surveys, credit_state_rows
SELECT m.submission_id, m.loan_id, m.submitted_at, m.nps_score, m.nps_category, m.state_date,
       r.days_past_due, r.arrears, r.total_paid, r.total_due_today,
       r.days_past_due > 0 AS is_delinquent, CASE WHEN r.days_past_due <= 0 THEN 'Current' WHEN r.days_past_due <= 30 THEN '1-30' WHEN r.days_past_due <= 60 THEN '31-60' WHEN r.days_past_due <= 90 THEN '61-90' WHEN r.days_past_due <= 120 THEN '91-120' WHEN r.days_past_due IS NOT NULL THEN '121+' END AS delinquency_bucket
FROM (SELECT s.submission_id, s.loan_id, s.submitted_at, s.nps_score, s.nps_category,
             (SELECT max(d.date) FROM credit_state_rows d
              WHERE d.loan_id = s.loan_id AND d.date <= CAST(s.submitted_at AS DATE)) AS state_date
      FROM clean_surveys s) m
LEFT JOIN credit_state_rows r ON r.loan_id = m.loan_id AND r.date = m.state_date
