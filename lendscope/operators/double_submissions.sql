-- uses: 
SELECT submission_id, first_value(submission_id) OVER w AS kept_submission_id, respondent_id,
       loan_id, received_at,
       CAST(date_diff('second', first_value(received_at) OVER w, received_at) AS BIGINT) AS seconds_after
FROM (SELECT DISTINCT * FROM nps_submissions) d
WINDOW w AS (PARTITION BY respondent_id, loan_id, submitted_at, nps_score, main_reason, improvement_suggestion, happy_with_device, happy_with_service, payment_delay, support_difficulty, battery_issue, uses_moapp, preferred_channel ORDER BY received_at, submission_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER (PARTITION BY respondent_id, loan_id, submitted_at, nps_score, main_reason, improvement_suggestion, happy_with_device, happy_with_service, payment_delay, support_difficulty, battery_issue, uses_moapp, preferred_channel ORDER BY received_at, submission_id) > 1
