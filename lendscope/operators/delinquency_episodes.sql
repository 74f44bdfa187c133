-- uses: loan_balances, numbered_dates
SELECT s.loan_id, CAST(row_number() OVER (PARTITION BY s.loan_id ORDER BY s.n) AS INTEGER) AS episode_no,
       a.date AS start_date, z.date AS end_date, CAST(z.n - s.n + 1 AS INTEGER) AS snapshots,
       s.peak AS peak_days_past_due,
       CASE WHEN z.n = z.dates THEN 'Open' WHEN after.loan_id IS NULL THEN 'Exited'
            WHEN after.days IS NULL THEN 'Unknown' ELSE 'Cured' END AS outcome
FROM (SELECT loan_id, min(n) AS n, max(n) AS last_n, max(days) AS peak
      FROM (SELECT loan_id, n, days, n - row_number() OVER (PARTITION BY loan_id ORDER BY n) AS spell
            FROM loan_balances WHERE days > 0)
      GROUP BY loan_id, spell) s
JOIN numbered_dates a ON a.n = s.n
JOIN numbered_dates z ON z.n = s.last_n
LEFT JOIN loan_balances after ON after.loan_id = s.loan_id AND after.n = s.last_n + 1
