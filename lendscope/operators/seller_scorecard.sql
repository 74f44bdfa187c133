-- uses: clean_sales, loan_performance
SELECT v.seller_name, v.sales, v.financed_sales, v.returned_sales, v.avg_markup_pct,
       coalesce(o.open_loans, 0) AS open_loans, coalesce(o.delinquent_loans, 0) AS delinquent_loans,
       CASE WHEN CAST(coalesce(o.open_loans, 0) AS HUGEINT) IS NULL OR CAST(coalesce(o.open_loans, 0) AS HUGEINT) = 0 OR CAST(100 * (coalesce(o.delinquent_loans, 0)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (coalesce(o.delinquent_loans, 0)) AS HUGEINT) < 0) <> (CAST(coalesce(o.open_loans, 0) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (coalesce(o.delinquent_loans, 0)) AS HUGEINT)) + abs(CAST(coalesce(o.open_loans, 0) AS HUGEINT))) // (2 * abs(CAST(coalesce(o.open_loans, 0) AS HUGEINT)))) AS DOUBLE) / 100 END AS delinquent_pct
FROM (SELECT seller_name, count(*) AS sales, count(loan_id) AS financed_sales,
             CAST(sum(CASE WHEN is_returned THEN 1 ELSE 0 END) AS BIGINT) AS returned_sales,
             CASE WHEN CAST(100 * count(markup_percentage) AS HUGEINT) IS NULL OR CAST(100 * count(markup_percentage) AS HUGEINT) = 0 OR CAST(sum(CAST(round((markup_percentage) * 100) AS HUGEINT)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(sum(CAST(round((markup_percentage) * 100) AS HUGEINT)) AS HUGEINT) < 0) <> (CAST(100 * count(markup_percentage) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(sum(CAST(round((markup_percentage) * 100) AS HUGEINT)) AS HUGEINT)) + abs(CAST(100 * count(markup_percentage) AS HUGEINT))) // (2 * abs(CAST(100 * count(markup_percentage) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_markup_pct
      FROM clean_sales GROUP BY seller_name) v
LEFT JOIN (SELECT s.seller_name, count(*) AS open_loans,
                  CAST(sum(CASE WHEN l.bad THEN 1 ELSE 0 END) AS BIGINT) AS delinquent_loans
           FROM (SELECT DISTINCT seller_name, loan_id FROM clean_sales WHERE loan_id IS NOT NULL) s
           JOIN (SELECT loan_id, bool_or(coalesce(is_delinquent, false)) AS bad
                 FROM loan_performance GROUP BY loan_id) l ON l.loan_id = s.loan_id
           GROUP BY s.seller_name) o ON o.seller_name IS NOT DISTINCT FROM v.seller_name
