-- uses: survey_analysis
SELECT customer_segment, channel AS preferred_contact_channel, responses,
       CASE WHEN CAST(sum(responses) OVER (PARTITION BY customer_segment) AS HUGEINT) IS NULL OR CAST(sum(responses) OVER (PARTITION BY customer_segment) AS HUGEINT) = 0 OR CAST(100 * (responses) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (responses) AS HUGEINT) < 0) <> (CAST(sum(responses) OVER (PARTITION BY customer_segment) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (responses) AS HUGEINT)) + abs(CAST(sum(responses) OVER (PARTITION BY customer_segment) AS HUGEINT))) // (2 * abs(CAST(sum(responses) OVER (PARTITION BY customer_segment) AS HUGEINT)))) AS DOUBLE) / 100 END AS share_pct
FROM (SELECT customer_segment, lower(trim(preferred_contact_channel)) AS channel, count(*) AS responses
      FROM survey_analysis GROUP BY 1, 2) c
