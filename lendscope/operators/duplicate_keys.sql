-- uses: current_credit_rows, clean_customers, clean_loans, clean_sales, clean_surveys, loan_performance, survey_analysis
SELECT 'credit_snapshots' AS check_table, 'loan_id' AS check_column, CAST(loan_id AS VARCHAR) AS value, count(*) AS occurrences FROM current_credit_rows WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1
UNION ALL
SELECT 'device_sales' AS check_table, 'sale_id' AS check_column, CAST(sale_id AS VARCHAR) AS value, count(*) AS occurrences FROM device_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT 'nps_submissions' AS check_table, 'submission_id' AS check_column, CAST(submission_id AS VARCHAR) AS value, count(*) AS occurrences FROM nps_submissions WHERE submission_id IS NOT NULL GROUP BY submission_id HAVING count(*) > 1
UNION ALL
SELECT 'clean_customers' AS check_table, 'loan_id' AS check_column, CAST(loan_id AS VARCHAR) AS value, count(*) AS occurrences FROM clean_customers WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1
UNION ALL
SELECT 'clean_loans' AS check_table, 'loan_id' AS check_column, CAST(loan_id AS VARCHAR) AS value, count(*) AS occurrences FROM clean_loans WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1
UNION ALL
SELECT 'clean_sales' AS check_table, 'sale_id' AS check_column, CAST(sale_id AS VARCHAR) AS value, count(*) AS occurrences FROM clean_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT 'clean_surveys' AS check_table, 'submission_id' AS check_column, CAST(submission_id AS VARCHAR) AS value, count(*) AS occurrences FROM clean_surveys WHERE submission_id IS NOT NULL GROUP BY submission_id HAVING count(*) > 1
UNION ALL
SELECT 'loan_performance' AS check_table, 'loan_id' AS check_column, CAST(loan_id AS VARCHAR) AS value, count(*) AS occurrences FROM loan_performance WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1
UNION ALL
SELECT 'survey_analysis' AS check_table, 'submission_id' AS check_column, CAST(submission_id AS VARCHAR) AS value, count(*) AS occurrences FROM survey_analysis WHERE submission_id IS NOT NULL GROUP BY submission_id HAVING count(*) > 1
