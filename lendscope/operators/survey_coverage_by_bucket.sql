-- uses: loan_performance, clean_surveys
SELECT delinquency_bucket, count(*) AS loans,
       CAST(sum(CASE WHEN surveyed THEN 1 ELSE 0 END) AS BIGINT) AS surveyed_loans,
       CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * (sum(CASE WHEN surveyed THEN 1 ELSE 0 END)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (sum(CASE WHEN surveyed THEN 1 ELSE 0 END)) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (sum(CASE WHEN surveyed THEN 1 ELSE 0 END)) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS coverage_pct
FROM (SELECT DISTINCT delinquency_bucket, loan_id,
             loan_id IN (SELECT loan_id FROM clean_surveys WHERE loan_id IS NOT NULL) AS surveyed
      FROM loan_performance) t
GROUP BY delinquency_bucket
