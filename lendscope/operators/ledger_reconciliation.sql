-- uses: credit_state_upsert, clean_sales
SELECT loan_id, sale_id, sale_price, account_price, account_price - sale_price AS price_gap,
       CAST(date_diff('day', sold, opened) AS INTEGER) AS date_gap_days,
       CASE WHEN state_rows IS NULL THEN 'No Account' WHEN sales IS NULL THEN 'No Sale'
            WHEN account_price - sale_price IS NULL THEN 'Price Unknown'
            WHEN account_price <> sale_price THEN 'Price Differs' ELSE 'Agrees' END AS status
FROM (SELECT loan_id, sale_id, loan_price AS sale_price, sale_date AS sold, 1 AS sales
      FROM clean_sales WHERE loan_id IS NOT NULL) s
FULL JOIN (SELECT loan_id, count(*) AS state_rows, min(sale_date) AS opened,
                  CASE WHEN bool_and(total_paid IS NOT NULL AND balance IS NOT NULL)
                       THEN sum(total_paid + balance) END AS account_price
           FROM credit_state_upsert GROUP BY loan_id) a USING (loan_id)
