-- uses: survey_analysis
SELECT loan_id, nps_category, nps_score, customer_segment, total_issues_count FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY submitted_at IS NOT NULL DESC,
                               submitted_at DESC, submission_id DESC, customer_segment DESC,
                               nps_category DESC, nps_score DESC, total_issues_count DESC) AS rn
  FROM survey_analysis WHERE loan_id IS NOT NULL) t
WHERE rn = 1
