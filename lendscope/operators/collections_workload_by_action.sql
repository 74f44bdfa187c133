-- uses: collections_queue_latest_survey
SELECT recommended_action, count(*) AS queue_rows, count(DISTINCT loan_id) AS loans,
       CAST(sum(arrears_amount) AS DECIMAL(38,2)) AS total_arrears,
       CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(sum(collections_priority_score) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(sum(collections_priority_score) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(sum(collections_priority_score) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_priority,
       CAST(sum(CASE WHEN nps_category IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_survey_rows
FROM collections_queue_latest_survey GROUP BY recommended_action
