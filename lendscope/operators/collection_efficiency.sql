-- uses: credit_state_rows, single_state_buckets, numbered_dates
SELECT a.date AS from_date, b.date AS to_date, k.bucket AS from_bucket, count(*) AS loans,
       sum(b.total_due_today - a.total_due_today) AS fell_due, sum(b.total_paid - a.total_paid) AS received,
       CASE WHEN sum(b.total_due_today - a.total_due_today) > 0 THEN
         CAST(sign(sum(b.total_paid - a.total_paid)) AS DOUBLE)
         * CAST((20000 * CAST(abs(sum(b.total_paid - a.total_paid)) * 100 AS HUGEINT)
                 + CAST(sum(b.total_due_today - a.total_due_today) * 100 AS HUGEINT))
                // (2 * CAST(sum(b.total_due_today - a.total_due_today) * 100 AS HUGEINT)) AS DOUBLE) / 100
       END AS efficiency_pct
FROM credit_state_rows a
JOIN single_state_buckets k ON k.loan_id = a.loan_id AND k.date = a.date
JOIN numbered_dates d ON d.date = a.date
JOIN numbered_dates e ON e.n = d.n + 1
JOIN credit_state_rows b ON b.loan_id = a.loan_id AND b.date = e.date
JOIN single_state_buckets l ON l.loan_id = b.loan_id AND l.date = b.date
WHERE a.total_paid IS NOT NULL AND a.total_due_today IS NOT NULL
  AND b.total_paid IS NOT NULL AND b.total_due_today IS NOT NULL
GROUP BY a.date, b.date, k.bucket
