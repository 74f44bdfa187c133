-- uses: survey_analysis
SELECT m.measure, coalesce(any_value(r.pairs), 0) AS pairs,
       CASE WHEN count(DISTINCT r.x) > 1 AND count(DISTINCT r.y) > 1 THEN corr(r.x, r.y) END AS pearson,
       CASE WHEN count(DISTINCT r.x) > 1 AND count(DISTINCT r.y) > 1 THEN corr(r.x_rank, r.y_rank) END AS spearman
FROM (VALUES ('days_past_due'), ('arrears_amount'), ('payment_completion_rate')) AS m(measure)
LEFT JOIN (
  SELECT measure, x, y, count(*) OVER (PARTITION BY measure) AS pairs,
         rank() OVER (PARTITION BY measure ORDER BY x) + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS x_rank,
         rank() OVER (PARTITION BY measure ORDER BY y) + (count(*) OVER (PARTITION BY measure, y) - 1) / 2 AS y_rank
  FROM (SELECT 'days_past_due' AS measure, CAST(nps_score AS DOUBLE) AS x, CAST(days_past_due AS DOUBLE) AS y
        FROM survey_analysis
        UNION ALL SELECT 'arrears_amount', nps_score, CAST(arrears_amount AS DOUBLE) FROM survey_analysis
        UNION ALL SELECT 'payment_completion_rate', nps_score, payment_completion_rate FROM survey_analysis)
  WHERE x IS NOT NULL AND y IS NOT NULL) r ON r.measure = m.measure
GROUP BY m.measure
