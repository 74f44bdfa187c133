-- uses: credit_state_rows
SELECT date AS snapshot_date, count(DISTINCT loan_id) AS loans, count(*) AS state_rows,
       CAST(sum(balance) AS DECIMAL(38,2)) AS total_balance,
       CAST(sum(arrears) AS DECIMAL(38,2)) AS total_arrears,
       count(DISTINCT CASE WHEN days_past_due > 30 THEN loan_id END) AS par30_loans,
       CASE WHEN CAST(sum(CAST(round((balance) * 100) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST(sum(CAST(round((balance) * 100) AS HUGEINT)) AS HUGEINT) = 0 OR CAST(100 * coalesce(sum(CASE WHEN days_past_due > 30 THEN CAST(round((balance) * 100) AS HUGEINT) END), 0) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * coalesce(sum(CASE WHEN days_past_due > 30 THEN CAST(round((balance) * 100) AS HUGEINT) END), 0) AS HUGEINT) < 0) <> (CAST(sum(CAST(round((balance) * 100) AS HUGEINT)) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * coalesce(sum(CASE WHEN days_past_due > 30 THEN CAST(round((balance) * 100) AS HUGEINT) END), 0) AS HUGEINT)) + abs(CAST(sum(CAST(round((balance) * 100) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST(sum(CAST(round((balance) * 100) AS HUGEINT)) AS HUGEINT)))) AS DOUBLE) / 100 END
         AS par30_balance_pct
FROM credit_state_rows GROUP BY date
