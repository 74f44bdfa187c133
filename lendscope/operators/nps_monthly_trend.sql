-- uses: clean_surveys
SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month, count(*) AS responses,
       CAST(sum(CASE WHEN nps_category = 'Promoter' THEN 1 ELSE 0 END) AS BIGINT) AS promoters,
       CAST(sum(CASE WHEN nps_category = 'Passive' THEN 1 ELSE 0 END) AS BIGINT) AS passives,
       CAST(sum(CASE WHEN nps_category = 'Detractor' THEN 1 ELSE 0 END) AS BIGINT) AS detractors,
       CASE WHEN CAST(count(*) AS HUGEINT) IS NULL OR CAST(count(*) AS HUGEINT) = 0 OR CAST(100 * (sum(CASE WHEN nps_category = 'Promoter' THEN 1 ELSE 0 END) - sum(CASE WHEN nps_category = 'Detractor' THEN 1 ELSE 0 END)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (sum(CASE WHEN nps_category = 'Promoter' THEN 1 ELSE 0 END) - sum(CASE WHEN nps_category = 'Detractor' THEN 1 ELSE 0 END)) AS HUGEINT) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (sum(CASE WHEN nps_category = 'Promoter' THEN 1 ELSE 0 END) - sum(CASE WHEN nps_category = 'Detractor' THEN 1 ELSE 0 END)) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 100 END AS nps, CASE WHEN CAST(count(nps_score) AS HUGEINT) IS NULL OR CAST(count(nps_score) AS HUGEINT) = 0 OR CAST(sum(nps_score) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(sum(nps_score) AS HUGEINT) < 0) <> (CAST(count(nps_score) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(sum(nps_score) AS HUGEINT)) + abs(CAST(count(nps_score) AS HUGEINT))) // (2 * abs(CAST(count(nps_score) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_score
FROM clean_surveys WHERE submitted_at IS NOT NULL GROUP BY 1
