-- uses: credit_state_rows
SELECT cohort, months_on_book, count(DISTINCT loan_id) AS loans,
       count(DISTINCT CASE WHEN days_past_due > 30 THEN loan_id END) AS dpd30_loans,
       CASE WHEN CAST(count(DISTINCT loan_id) AS HUGEINT) IS NULL OR CAST(count(DISTINCT loan_id) AS HUGEINT) = 0 OR CAST(100 * (count(DISTINCT CASE WHEN days_past_due > 30 THEN loan_id END)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (count(DISTINCT CASE WHEN days_past_due > 30 THEN loan_id END)) AS HUGEINT) < 0) <> (CAST(count(DISTINCT loan_id) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (count(DISTINCT CASE WHEN days_past_due > 30 THEN loan_id END)) AS HUGEINT)) + abs(CAST(count(DISTINCT loan_id) AS HUGEINT))) // (2 * abs(CAST(count(DISTINCT loan_id) AS HUGEINT)))) AS DOUBLE) / 100 END AS dpd30_pct,
       count(DISTINCT CASE WHEN contains(lower(account_status_l1), 'write off') THEN loan_id END)
         AS written_off_loans
FROM (SELECT *, strftime(sale_date, '%Y-%m') AS cohort,
             CAST((year(date) * 12 + month(date)) - (year(sale_date) * 12 + month(sale_date)) AS INTEGER)
               AS months_on_book
      FROM credit_state_rows) s
GROUP BY cohort, months_on_book
