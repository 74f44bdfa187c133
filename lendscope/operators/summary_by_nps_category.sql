-- uses: survey_analysis
SELECT nps_category, count(*) AS total_responses, CASE WHEN CAST(count(nps_score) AS HUGEINT) IS NULL OR CAST(count(nps_score) AS HUGEINT) = 0 OR CAST(sum(nps_score) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(sum(nps_score) AS HUGEINT) < 0) <> (CAST(count(nps_score) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(sum(nps_score) AS HUGEINT)) + abs(CAST(count(nps_score) AS HUGEINT))) // (2 * abs(CAST(count(nps_score) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_nps_score,
       CASE WHEN CAST(100 * count(payment_completion_rate) AS HUGEINT) IS NULL OR CAST(100 * count(payment_completion_rate) AS HUGEINT) = 0 OR CAST(sum(CAST(round((payment_completion_rate) * 100) AS HUGEINT)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(sum(CAST(round((payment_completion_rate) * 100) AS HUGEINT)) AS HUGEINT) < 0) <> (CAST(100 * count(payment_completion_rate) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(sum(CAST(round((payment_completion_rate) * 100) AS HUGEINT)) AS HUGEINT)) + abs(CAST(100 * count(payment_completion_rate) AS HUGEINT))) // (2 * abs(CAST(100 * count(payment_completion_rate) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_payment_rate, CAST(avg(days_past_due) AS DOUBLE) AS avg_days_past_due,
       CASE WHEN CAST(100 * count(arrears_amount) AS HUGEINT) IS NULL OR CAST(100 * count(arrears_amount) AS HUGEINT) = 0 OR CAST(sum(CAST(round((arrears_amount) * 100) AS HUGEINT)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(sum(CAST(round((arrears_amount) * 100) AS HUGEINT)) AS HUGEINT) < 0) <> (CAST(100 * count(arrears_amount) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(sum(CAST(round((arrears_amount) * 100) AS HUGEINT)) AS HUGEINT)) + abs(CAST(100 * count(arrears_amount) AS HUGEINT))) // (2 * abs(CAST(100 * count(arrears_amount) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_arrears, CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * sum(CASE WHEN is_delinquent THEN 1 ELSE 0 END) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * sum(CASE WHEN is_delinquent THEN 1 ELSE 0 END) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * sum(CASE WHEN is_delinquent THEN 1 ELSE 0 END) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS delinquency_rate_pct,
       CASE WHEN CAST(count(total_issues_count) AS HUGEINT) IS NULL OR CAST(count(total_issues_count) AS HUGEINT) = 0 OR CAST(sum(total_issues_count) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(sum(total_issues_count) AS HUGEINT) < 0) <> (CAST(count(total_issues_count) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(sum(total_issues_count) AS HUGEINT)) + abs(CAST(count(total_issues_count) AS HUGEINT))) // (2 * abs(CAST(count(total_issues_count) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_issues_per_customer,
       CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * sum(CASE WHEN experienced_payment_delay THEN 1 ELSE 0 END) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * sum(CASE WHEN experienced_payment_delay THEN 1 ELSE 0 END) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * sum(CASE WHEN experienced_payment_delay THEN 1 ELSE 0 END) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS payment_delay_pct,
       CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * sum(CASE WHEN had_support_difficulty THEN 1 ELSE 0 END) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * sum(CASE WHEN had_support_difficulty THEN 1 ELSE 0 END) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * sum(CASE WHEN had_support_difficulty THEN 1 ELSE 0 END) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS support_issue_pct,
       CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * sum(CASE WHEN has_battery_issue THEN 1 ELSE 0 END) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * sum(CASE WHEN has_battery_issue THEN 1 ELSE 0 END) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * sum(CASE WHEN has_battery_issue THEN 1 ELSE 0 END) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS battery_issue_pct,
       CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * sum(CASE WHEN is_happy_with_device THEN 1 ELSE 0 END) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * sum(CASE WHEN is_happy_with_device THEN 1 ELSE 0 END) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * sum(CASE WHEN is_happy_with_device THEN 1 ELSE 0 END) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS device_satisfaction_pct,
       CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * sum(CASE WHEN is_happy_with_service THEN 1 ELSE 0 END) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * sum(CASE WHEN is_happy_with_service THEN 1 ELSE 0 END) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * sum(CASE WHEN is_happy_with_service THEN 1 ELSE 0 END) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS service_satisfaction_pct
FROM survey_analysis GROUP BY nps_category
