-- uses: clean_surveys
SELECT respondent_id, count(*) AS submissions, count(DISTINCT loan_id) AS loans,
       min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at,
       CAST(max(nps_score) - min(nps_score) AS INTEGER) AS score_range
FROM clean_surveys WHERE respondent_id IS NOT NULL GROUP BY respondent_id HAVING count(*) >= 2
