-- uses: single_state_buckets
SELECT s.date AS from_date, p.next_date AS to_date, s.bucket AS from_bucket,
       coalesce(n.bucket, 'Exited') AS to_bucket, count(*) AS loans
FROM single_state_buckets s
JOIN (SELECT date, lead(date) OVER (ORDER BY date) AS next_date
      FROM (SELECT DISTINCT date FROM credit_snapshots) d) p ON p.date = s.date
LEFT JOIN single_state_buckets n ON n.loan_id = s.loan_id AND n.date = p.next_date
WHERE p.next_date IS NOT NULL
GROUP BY ALL
