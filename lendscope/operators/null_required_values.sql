-- uses: current_credit_rows, clean_customers, clean_loans, clean_sales, clean_surveys, loan_performance, survey_analysis
SELECT 'credit_snapshots' AS check_table, 'loan_id' AS check_column, CAST(count(*) - count(loan_id) AS BIGINT) AS null_rows FROM current_credit_rows
UNION ALL
SELECT 'customer_records' AS check_table, 'loan_id' AS check_column, CAST(count(*) - count(loan_id) AS BIGINT) AS null_rows FROM customer_records
UNION ALL
SELECT 'device_sales' AS check_table, 'sale_id' AS check_column, CAST(count(*) - count(sale_id) AS BIGINT) AS null_rows FROM device_sales
UNION ALL
SELECT 'nps_submissions' AS check_table, 'submission_id' AS check_column, CAST(count(*) - count(submission_id) AS BIGINT) AS null_rows FROM nps_submissions
UNION ALL
SELECT 'clean_customers' AS check_table, 'loan_id' AS check_column, CAST(count(*) - count(loan_id) AS BIGINT) AS null_rows FROM clean_customers
UNION ALL
SELECT 'clean_customers' AS check_table, 'monthly_income' AS check_column, CAST(count(*) - count(monthly_income) AS BIGINT) AS null_rows FROM clean_customers
UNION ALL
SELECT 'clean_loans' AS check_table, 'loan_id' AS check_column, CAST(count(*) - count(loan_id) AS BIGINT) AS null_rows FROM clean_loans
UNION ALL
SELECT 'clean_loans' AS check_table, 'loan_amount' AS check_column, CAST(count(*) - count(loan_amount) AS BIGINT) AS null_rows FROM clean_loans
UNION ALL
SELECT 'clean_sales' AS check_table, 'sale_id' AS check_column, CAST(count(*) - count(sale_id) AS BIGINT) AS null_rows FROM clean_sales
UNION ALL
SELECT 'clean_sales' AS check_table, 'loan_id' AS check_column, CAST(count(*) - count(loan_id) AS BIGINT) AS null_rows FROM clean_sales
UNION ALL
SELECT 'clean_surveys' AS check_table, 'submission_id' AS check_column, CAST(count(*) - count(submission_id) AS BIGINT) AS null_rows FROM clean_surveys
UNION ALL
SELECT 'clean_surveys' AS check_table, 'loan_id' AS check_column, CAST(count(*) - count(loan_id) AS BIGINT) AS null_rows FROM clean_surveys
UNION ALL
SELECT 'clean_surveys' AS check_table, 'nps_score' AS check_column, CAST(count(*) - count(nps_score) AS BIGINT) AS null_rows FROM clean_surveys
UNION ALL
SELECT 'loan_performance' AS check_table, 'loan_id' AS check_column, CAST(count(*) - count(loan_id) AS BIGINT) AS null_rows FROM loan_performance
UNION ALL
SELECT 'survey_analysis' AS check_table, 'submission_id' AS check_column, CAST(count(*) - count(submission_id) AS BIGINT) AS null_rows FROM survey_analysis
