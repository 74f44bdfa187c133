-- uses: clean_sales
SELECT seller_name, count(*) AS financed_loans,
       CAST(sum(CASE WHEN fpd THEN 1 ELSE 0 END) AS BIGINT) AS fpd_loans,
       CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * (sum(CASE WHEN fpd THEN 1 ELSE 0 END)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (sum(CASE WHEN fpd THEN 1 ELSE 0 END)) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (sum(CASE WHEN fpd THEN 1 ELSE 0 END)) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS fpd_pct
FROM (SELECT DISTINCT s.seller_name, s.loan_id, c.fpd
      FROM clean_sales s
      JOIN (SELECT loan_id, bool_or(coalesce(contains(lower(account_status_l1), 'first payment default'), false)
                                    OR coalesce(account_status_l2 = 'FPD', false)) AS fpd
            FROM credit_snapshots GROUP BY loan_id) c ON c.loan_id = s.loan_id) t
GROUP BY seller_name
