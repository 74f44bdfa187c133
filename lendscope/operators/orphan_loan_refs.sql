-- uses: clean_sales, clean_surveys, clean_loans
SELECT 'clean_sales' AS child_table, loan_id, count(*) AS child_rows FROM clean_sales
WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM clean_loans WHERE loan_id IS NOT NULL)
GROUP BY loan_id
UNION ALL
SELECT 'clean_surveys', loan_id, count(*) FROM clean_surveys
WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM clean_loans WHERE loan_id IS NOT NULL)
GROUP BY loan_id
