-- uses: 
SELECT submission_id, nps_score,
       CASE WHEN nps_score >= 9 THEN 'Promoter' WHEN nps_score >= 7 THEN 'Passive'
            WHEN nps_score IS NOT NULL THEN 'Detractor' ELSE 'No Response' END AS nps_category
FROM nps_submissions
