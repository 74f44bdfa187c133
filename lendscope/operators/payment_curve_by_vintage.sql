-- uses: credit_state_rows
SELECT cohort, months_on_book, count(DISTINCT loan_id) AS loans, count(*) AS state_rows,
       CASE WHEN CAST(100 * count(c) AS HUGEINT) IS NULL OR CAST(100 * count(c) AS HUGEINT) = 0 OR CAST(sum(c) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(sum(c) AS HUGEINT) < 0) <> (CAST(100 * count(c) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(sum(c) AS HUGEINT)) + abs(CAST(100 * count(c) AS HUGEINT))) // (2 * abs(CAST(100 * count(c) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_completion_pct
FROM (SELECT strftime(sale_date, '%Y-%m') AS cohort,
             CAST((year(date) * 12 + month(date)) - (year(sale_date) * 12 + month(sale_date)) AS INTEGER)
               AS months_on_book, loan_id,
             CAST(round((CASE WHEN CAST(CAST(round((total_due_today) * 100) AS HUGEINT) AS HUGEINT) IS NULL OR CAST(CAST(round((total_due_today) * 100) AS HUGEINT) AS HUGEINT) = 0 OR CAST(100 * CAST(round((total_paid) * 100) AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * CAST(round((total_paid) * 100) AS HUGEINT) AS HUGEINT) < 0) <> (CAST(CAST(round((total_due_today) * 100) AS HUGEINT) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * CAST(round((total_paid) * 100) AS HUGEINT) AS HUGEINT)) + abs(CAST(CAST(round((total_due_today) * 100) AS HUGEINT) AS HUGEINT))) // (2 * abs(CAST(CAST(round((total_due_today) * 100) AS HUGEINT) AS HUGEINT)))) AS DOUBLE) / 100 END) * 100) AS HUGEINT) AS c
      FROM credit_state_rows) s
GROUP BY cohort, months_on_book
