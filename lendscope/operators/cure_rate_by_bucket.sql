-- uses: delinquency_roll_rates
SELECT from_date AS snapshot_date, from_bucket AS bucket, CAST(sum(loans) AS BIGINT) AS loans,
       CAST(sum(CASE WHEN to_bucket = 'Current' THEN loans ELSE 0 END) AS BIGINT) AS cured_loans,
       CASE WHEN CAST(sum(loans) AS HUGEINT) IS NULL OR CAST(sum(loans) AS HUGEINT) = 0 OR CAST(100 * (sum(CASE WHEN to_bucket = 'Current' THEN loans ELSE 0 END)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (sum(CASE WHEN to_bucket = 'Current' THEN loans ELSE 0 END)) AS HUGEINT) < 0) <> (CAST(sum(loans) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (sum(CASE WHEN to_bucket = 'Current' THEN loans ELSE 0 END)) AS HUGEINT)) + abs(CAST(sum(loans) AS HUGEINT))) // (2 * abs(CAST(sum(loans) AS HUGEINT)))) AS DOUBLE) / 100 END AS cure_pct
FROM delinquency_roll_rates
WHERE from_bucket IN ('1-30', '31-60', '61-90', '91-120', '121+')
GROUP BY from_date, from_bucket
