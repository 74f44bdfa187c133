-- uses: clean_sales
SELECT product_brand, product_model, count(*) AS sales,
       CAST(sum(CASE WHEN is_returned THEN 1 ELSE 0 END) AS BIGINT) AS returned,
       CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * (sum(CASE WHEN is_returned THEN 1 ELSE 0 END)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (sum(CASE WHEN is_returned THEN 1 ELSE 0 END)) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (sum(CASE WHEN is_returned THEN 1 ELSE 0 END)) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS return_pct,
       CASE WHEN CAST(count(CASE WHEN is_returned THEN date_diff('day', sale_date, return_date) END) AS HUGEINT) IS NULL OR CAST(count(CASE WHEN is_returned THEN date_diff('day', sale_date, return_date) END) AS HUGEINT) = 0 OR CAST(sum(CASE WHEN is_returned THEN date_diff('day', sale_date, return_date) END) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(sum(CASE WHEN is_returned THEN date_diff('day', sale_date, return_date) END) AS HUGEINT) < 0) <> (CAST(count(CASE WHEN is_returned THEN date_diff('day', sale_date, return_date) END) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(sum(CASE WHEN is_returned THEN date_diff('day', sale_date, return_date) END) AS HUGEINT)) + abs(CAST(count(CASE WHEN is_returned THEN date_diff('day', sale_date, return_date) END) AS HUGEINT))) // (2 * abs(CAST(count(CASE WHEN is_returned THEN date_diff('day', sale_date, return_date) END) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_days_to_return
FROM clean_sales GROUP BY product_brand, product_model
