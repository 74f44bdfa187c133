-- uses: clean_loans
SELECT CAST(p.top_percent AS INTEGER) AS top_percent, p.top_rows,
       CAST(coalesce(sum(r.arrears_amount), 0) AS DECIMAL(38,2)) AS top_arrears,
       CASE WHEN CAST(max(p.total_cents) AS HUGEINT) IS NULL OR CAST(max(p.total_cents) AS HUGEINT) = 0 OR CAST(100 * coalesce(sum(CAST(round((r.arrears_amount) * 100) AS HUGEINT)), 0) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * coalesce(sum(CAST(round((r.arrears_amount) * 100) AS HUGEINT)), 0) AS HUGEINT) < 0) <> (CAST(max(p.total_cents) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * coalesce(sum(CAST(round((r.arrears_amount) * 100) AS HUGEINT)), 0) AS HUGEINT)) + abs(CAST(max(p.total_cents) AS HUGEINT))) // (2 * abs(CAST(max(p.total_cents) AS HUGEINT)))) AS DOUBLE) / 100 END AS top_share_pct
FROM (SELECT s.top_percent, CAST((n.n * s.top_percent + 99) // 100 AS BIGINT) AS top_rows,
             n.total_cents
      FROM (VALUES (1), (10)) s(top_percent),
           (SELECT count(*) AS n, sum(CAST(round((arrears_amount) * 100) AS HUGEINT)) AS total_cents
            FROM clean_loans WHERE arrears_amount IS NOT NULL) n) p
LEFT JOIN (SELECT arrears_amount, row_number() OVER (ORDER BY arrears_amount DESC) AS rn
           FROM clean_loans WHERE arrears_amount IS NOT NULL) r ON r.rn <= p.top_rows
GROUP BY p.top_percent, p.top_rows
