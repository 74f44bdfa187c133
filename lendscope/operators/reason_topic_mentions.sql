-- uses: reason_topic_flags
SELECT 'battery' AS topic, nps_category, CAST(sum(CASE WHEN battery THEN 1 ELSE 0 END) AS BIGINT) AS responses, count(*) AS responses_with_reason, CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * (sum(CASE WHEN battery THEN 1 ELSE 0 END)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (sum(CASE WHEN battery THEN 1 ELSE 0 END)) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (sum(CASE WHEN battery THEN 1 ELSE 0 END)) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS share_pct FROM reason_topic_flags GROUP BY nps_category
UNION ALL
SELECT 'locking' AS topic, nps_category, CAST(sum(CASE WHEN locking THEN 1 ELSE 0 END) AS BIGINT) AS responses, count(*) AS responses_with_reason, CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * (sum(CASE WHEN locking THEN 1 ELSE 0 END)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (sum(CASE WHEN locking THEN 1 ELSE 0 END)) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (sum(CASE WHEN locking THEN 1 ELSE 0 END)) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS share_pct FROM reason_topic_flags GROUP BY nps_category
UNION ALL
SELECT 'payments' AS topic, nps_category, CAST(sum(CASE WHEN payments THEN 1 ELSE 0 END) AS BIGINT) AS responses, count(*) AS responses_with_reason, CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * (sum(CASE WHEN payments THEN 1 ELSE 0 END)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (sum(CASE WHEN payments THEN 1 ELSE 0 END)) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (sum(CASE WHEN payments THEN 1 ELSE 0 END)) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS share_pct FROM reason_topic_flags GROUP BY nps_category
UNION ALL
SELECT 'service' AS topic, nps_category, CAST(sum(CASE WHEN service THEN 1 ELSE 0 END) AS BIGINT) AS responses, count(*) AS responses_with_reason, CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * (sum(CASE WHEN service THEN 1 ELSE 0 END)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (sum(CASE WHEN service THEN 1 ELSE 0 END)) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (sum(CASE WHEN service THEN 1 ELSE 0 END)) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS share_pct FROM reason_topic_flags GROUP BY nps_category
UNION ALL
SELECT 'device' AS topic, nps_category, CAST(sum(CASE WHEN device THEN 1 ELSE 0 END) AS BIGINT) AS responses, count(*) AS responses_with_reason, CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * (sum(CASE WHEN device THEN 1 ELSE 0 END)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (sum(CASE WHEN device THEN 1 ELSE 0 END)) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (sum(CASE WHEN device THEN 1 ELSE 0 END)) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS share_pct FROM reason_topic_flags GROUP BY nps_category
UNION ALL
SELECT 'app' AS topic, nps_category, CAST(sum(CASE WHEN app THEN 1 ELSE 0 END) AS BIGINT) AS responses, count(*) AS responses_with_reason, CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * (sum(CASE WHEN app THEN 1 ELSE 0 END)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (sum(CASE WHEN app THEN 1 ELSE 0 END)) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (sum(CASE WHEN app THEN 1 ELSE 0 END)) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS share_pct FROM reason_topic_flags GROUP BY nps_category
