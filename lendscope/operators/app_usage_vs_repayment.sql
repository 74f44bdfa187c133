-- uses: survey_analysis
SELECT uses_app, total_issues_count, count(*) AS responses, CASE WHEN CAST(count(nps_score) AS HUGEINT) IS NULL OR CAST(count(nps_score) AS HUGEINT) = 0 OR CAST(sum(nps_score) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(sum(nps_score) AS HUGEINT) < 0) <> (CAST(count(nps_score) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(sum(nps_score) AS HUGEINT)) + abs(CAST(count(nps_score) AS HUGEINT))) // (2 * abs(CAST(count(nps_score) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_score,
       CASE WHEN CAST(100 * count(payment_completion_rate) AS HUGEINT) IS NULL OR CAST(100 * count(payment_completion_rate) AS HUGEINT) = 0 OR CAST(sum(CAST(round((payment_completion_rate) * 100) AS HUGEINT)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(sum(CAST(round((payment_completion_rate) * 100) AS HUGEINT)) AS HUGEINT) < 0) <> (CAST(100 * count(payment_completion_rate) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(sum(CAST(round((payment_completion_rate) * 100) AS HUGEINT)) AS HUGEINT)) + abs(CAST(100 * count(payment_completion_rate) AS HUGEINT))) // (2 * abs(CAST(100 * count(payment_completion_rate) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_completion, CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * sum(CASE WHEN is_delinquent THEN 1 ELSE 0 END) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * sum(CASE WHEN is_delinquent THEN 1 ELSE 0 END) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * sum(CASE WHEN is_delinquent THEN 1 ELSE 0 END) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS delinquent_pct
FROM survey_analysis GROUP BY uses_app, total_issues_count
