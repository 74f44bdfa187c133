-- uses: load_credit_extract, load_survey_export, clean_customers, clean_loans, clean_sales, clean_surveys, loan_performance, survey_analysis, collections_queue, satisfaction_report, quality_suite
SELECT 'load_credit_extract' AS output_name, count(*) AS row_count FROM load_credit_extract
UNION ALL
SELECT 'load_survey_export' AS output_name, count(*) AS row_count FROM load_survey_export
UNION ALL
SELECT 'clean_customers' AS output_name, count(*) AS row_count FROM clean_customers
UNION ALL
SELECT 'clean_loans' AS output_name, count(*) AS row_count FROM clean_loans
UNION ALL
SELECT 'clean_sales' AS output_name, count(*) AS row_count FROM clean_sales
UNION ALL
SELECT 'clean_surveys' AS output_name, count(*) AS row_count FROM clean_surveys
UNION ALL
SELECT 'loan_performance' AS output_name, count(*) AS row_count FROM loan_performance
UNION ALL
SELECT 'survey_analysis' AS output_name, count(*) AS row_count FROM survey_analysis
UNION ALL
SELECT 'collections_queue' AS output_name, count(*) AS row_count FROM collections_queue
UNION ALL
SELECT 'satisfaction_report' AS output_name, count(*) AS row_count FROM satisfaction_report
UNION ALL
SELECT 'quality_suite' AS output_name, count(*) AS row_count FROM quality_suite
