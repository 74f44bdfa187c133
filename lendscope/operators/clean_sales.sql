-- uses: 
SELECT sale_id, loan_id, CASE WHEN regexp_matches(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
       CASE WHEN regexp_matches(return_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(return_date, '%Y-%m-%d') AS DATE) END AS return_date,
       coalesce(lower(returned) = 'true', false) AS is_returned,
       lower(trim(sale_type)) AS sale_type, cash_price, loan_price,
       CAST(loan_price - cash_price AS DECIMAL(18,2)) AS financing_markup,
       CASE WHEN CAST(CAST(round((cash_price) * 100) AS HUGEINT) AS HUGEINT) IS NULL OR CAST(CAST(round((cash_price) * 100) AS HUGEINT) AS HUGEINT) = 0 OR CAST(100 * CAST(round((loan_price - cash_price) * 100) AS HUGEINT) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * CAST(round((loan_price - cash_price) * 100) AS HUGEINT) AS HUGEINT) < 0) <> (CAST(CAST(round((cash_price) * 100) AS HUGEINT) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * CAST(round((loan_price - cash_price) * 100) AS HUGEINT) AS HUGEINT)) + abs(CAST(CAST(round((cash_price) * 100) AS HUGEINT) AS HUGEINT))) // (2 * abs(CAST(CAST(round((cash_price) * 100) AS HUGEINT) AS HUGEINT)))) AS DOUBLE) / 100 END AS markup_percentage,
       lower(trim(product_name)) AS product_name, lower(trim(model)) AS product_model, loan_term,
       lower(trim(seller)) AS seller_name, lower(trim(seller_type)) AS seller_type,
       CASE WHEN contains(lower(product_name), 'iphone') THEN 'Apple iPhone'
            WHEN contains(lower(product_name), 'samsung') THEN 'Samsung' ELSE 'Other' END
         AS product_brand,
       CASE WHEN cash_price < 30000 THEN 'Budget' WHEN cash_price < 60000 THEN 'Mid-Range'
            WHEN cash_price < 100000 THEN 'Premium' ELSE 'Luxury' END AS price_tier
FROM device_sales
