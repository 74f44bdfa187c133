-- uses: 
SELECT a.date AS snapshot_date, a.all_rows, d.distinct_rows, d.late_rows,
       a.all_rows - d.distinct_rows AS repeated_rows, d.restated_keys, a.last_extracted_at
FROM (SELECT date, count(*) AS all_rows, max(extracted_at) AS last_extracted_at
      FROM credit_snapshots GROUP BY date) a
JOIN (SELECT date, count(*) AS distinct_rows,
             CAST(sum(CASE WHEN extracted_at >= CAST(date + INTERVAL 3 DAY AS TIMESTAMP) THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
             (SELECT count(*) FROM (SELECT loan_id FROM credit_snapshots y WHERE y.date = x.date
                                    GROUP BY loan_id HAVING count(DISTINCT extracted_at) >= 2) z)
               AS restated_keys
      FROM (SELECT DISTINCT loan_id, date, customer_age, total_paid, total_due_today, balance, days_past_due, closing_balance, arrears, balance_due_status, account_status_l1, account_status_l2, sale_date, weekly_rate, initial_pay, extracted_at FROM credit_snapshots) x GROUP BY date) d
  ON d.date = a.date
