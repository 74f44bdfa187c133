-- uses: clean_surveys
SELECT 'nps_submissions' AS check_table, nps_score, count(*) AS occurrences FROM nps_submissions
WHERE nps_score IS NOT NULL AND (nps_score < 0 OR nps_score > 10) GROUP BY nps_score
UNION ALL
SELECT 'clean_surveys', nps_score, count(*) FROM clean_surveys
WHERE nps_score IS NOT NULL AND (nps_score < 0 OR nps_score > 10) GROUP BY nps_score
