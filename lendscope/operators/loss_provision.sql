-- uses: credit_state_rows, numbered_dates, loan_balances, delinquency_bucket_bounds
SELECT bucket AS delinquency_bucket, coalesce(observed, 0) AS observed, coalesce(lost, 0) AS lost,
       lost / observed AS loss_rate, coalesce(exposure, 0) AS exposure,
       CAST(coalesce(exposure, 0) AS DOUBLE) * (lost / observed) AS provision
FROM (SELECT coalesce(k.bucket, 'Unknown') AS bucket, count(*) AS observed,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM loan_balances w WHERE w.loan_id = b.loan_id AND w.lost
                                            AND w.n BETWEEN b.n + 1 AND b.n + 12)) AS lost
      FROM loan_balances b LEFT JOIN delinquency_bucket_bounds k ON b.days BETWEEN k.least_days AND k.most_days
      WHERE b.state_rows = 1 AND NOT b.lost AND b.n + 12 <= (SELECT max(n) FROM numbered_dates)
      GROUP BY 1) h
FULL JOIN (SELECT coalesce(k.bucket, 'Unknown') AS bucket, sum(s.balance) AS exposure
           FROM credit_state_rows s
           LEFT JOIN delinquency_bucket_bounds k ON s.days_past_due BETWEEN k.least_days AND k.most_days
           WHERE s.date = (SELECT max(date) FROM numbered_dates)
             AND NOT coalesce(contains(lower(s.account_status_l1), 'write off'), false)
           GROUP BY 1) e USING (bucket)
