-- uses: current_credit_rows, clean_customers, clean_loans, clean_sales, clean_surveys, loan_performance, survey_analysis, collections_queue, queue_coverage
SELECT check_name, failures, failures = 0 AS passed FROM (
SELECT 'credit_snapshots.loan_id.unique' AS check_name, CAST((SELECT count(*) FROM (SELECT loan_id FROM current_credit_rows WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
SELECT 'device_sales.sale_id.unique' AS check_name, CAST((SELECT count(*) FROM (SELECT sale_id FROM device_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
SELECT 'nps_submissions.submission_id.unique' AS check_name, CAST((SELECT count(*) FROM (SELECT submission_id FROM nps_submissions WHERE submission_id IS NOT NULL GROUP BY submission_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_customers.loan_id.unique' AS check_name, CAST((SELECT count(*) FROM (SELECT loan_id FROM clean_customers WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_loans.loan_id.unique' AS check_name, CAST((SELECT count(*) FROM (SELECT loan_id FROM clean_loans WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_sales.sale_id.unique' AS check_name, CAST((SELECT count(*) FROM (SELECT sale_id FROM clean_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_surveys.submission_id.unique' AS check_name, CAST((SELECT count(*) FROM (SELECT submission_id FROM clean_surveys WHERE submission_id IS NOT NULL GROUP BY submission_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
SELECT 'loan_performance.loan_id.unique' AS check_name, CAST((SELECT count(*) FROM (SELECT loan_id FROM loan_performance WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
SELECT 'survey_analysis.submission_id.unique' AS check_name, CAST((SELECT count(*) FROM (SELECT submission_id FROM survey_analysis WHERE submission_id IS NOT NULL GROUP BY submission_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
SELECT 'credit_snapshots.loan_id.not_null' AS check_name, CAST((SELECT count(*) - count(loan_id) FROM current_credit_rows) AS BIGINT) AS failures
UNION ALL
SELECT 'customer_records.loan_id.not_null' AS check_name, CAST((SELECT count(*) - count(loan_id) FROM customer_records) AS BIGINT) AS failures
UNION ALL
SELECT 'device_sales.sale_id.not_null' AS check_name, CAST((SELECT count(*) - count(sale_id) FROM device_sales) AS BIGINT) AS failures
UNION ALL
SELECT 'nps_submissions.submission_id.not_null' AS check_name, CAST((SELECT count(*) - count(submission_id) FROM nps_submissions) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_customers.loan_id.not_null' AS check_name, CAST((SELECT count(*) - count(loan_id) FROM clean_customers) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_customers.monthly_income.not_null' AS check_name, CAST((SELECT count(*) - count(monthly_income) FROM clean_customers) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_loans.loan_id.not_null' AS check_name, CAST((SELECT count(*) - count(loan_id) FROM clean_loans) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_loans.loan_amount.not_null' AS check_name, CAST((SELECT count(*) - count(loan_amount) FROM clean_loans) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_sales.sale_id.not_null' AS check_name, CAST((SELECT count(*) - count(sale_id) FROM clean_sales) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_sales.loan_id.not_null' AS check_name, CAST((SELECT count(*) - count(loan_id) FROM clean_sales) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_surveys.submission_id.not_null' AS check_name, CAST((SELECT count(*) - count(submission_id) FROM clean_surveys) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_surveys.loan_id.not_null' AS check_name, CAST((SELECT count(*) - count(loan_id) FROM clean_surveys) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_surveys.nps_score.not_null' AS check_name, CAST((SELECT count(*) - count(nps_score) FROM clean_surveys) AS BIGINT) AS failures
UNION ALL
SELECT 'loan_performance.loan_id.not_null' AS check_name, CAST((SELECT count(*) - count(loan_id) FROM loan_performance) AS BIGINT) AS failures
UNION ALL
SELECT 'survey_analysis.submission_id.not_null' AS check_name, CAST((SELECT count(*) - count(submission_id) FROM survey_analysis) AS BIGINT) AS failures
UNION ALL
SELECT 'nps_submissions.nps_score.accepted' AS check_name, CAST((SELECT count(*) FROM nps_submissions WHERE nps_score IS NOT NULL AND (nps_score < 0 OR nps_score > 10)) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_surveys.nps_score.accepted' AS check_name, CAST((SELECT count(*) FROM clean_surveys WHERE nps_score IS NOT NULL AND (nps_score < 0 OR nps_score > 10)) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_sales.loan_id.related' AS check_name, CAST((SELECT count(*) FROM clean_sales WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM clean_loans WHERE loan_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'clean_surveys.loan_id.related' AS check_name, CAST((SELECT count(*) FROM clean_surveys WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM clean_loans WHERE loan_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'collections_queue.loan_id.covered' AS check_name, CAST((SELECT count(*) FROM queue_coverage) AS BIGINT) AS failures) q
