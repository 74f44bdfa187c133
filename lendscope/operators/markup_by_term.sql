-- uses: clean_sales
SELECT loan_term, count(*) AS sales, CASE WHEN CAST(100 * count(markup_percentage) AS HUGEINT) IS NULL OR CAST(100 * count(markup_percentage) AS HUGEINT) = 0 OR CAST(sum(CAST(round((markup_percentage) * 100) AS HUGEINT)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(sum(CAST(round((markup_percentage) * 100) AS HUGEINT)) AS HUGEINT) < 0) <> (CAST(100 * count(markup_percentage) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(sum(CAST(round((markup_percentage) * 100) AS HUGEINT)) AS HUGEINT)) + abs(CAST(100 * count(markup_percentage) AS HUGEINT))) // (2 * abs(CAST(100 * count(markup_percentage) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_markup_pct,
       min(markup_percentage) AS min_markup_pct, max(markup_percentage) AS max_markup_pct,
       CAST(sum(financing_markup) AS DECIMAL(38,2)) AS total_markup
FROM clean_sales WHERE loan_price IS NOT NULL GROUP BY loan_term
