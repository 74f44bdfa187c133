-- uses: 
SELECT submission_id, respondent_id, loan_id,
       CASE WHEN regexp_matches(sub_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$') THEN try_strptime(sub_text, '%Y-%m-%d %H:%M') END
         AS submitted_at,
       nps_score,
       CASE WHEN nps_score >= 9 THEN 'Promoter' WHEN nps_score >= 7 THEN 'Passive'
            ELSE 'Detractor' END AS nps_category,
       main_reason, improvement_suggestion,
       coalesce(lower(happy_with_device) = 'yes', false) AS is_happy_with_device,
       coalesce(lower(happy_with_service) = 'yes', false) AS is_happy_with_service,
       coalesce(lower(payment_delay) = 'yes', false) AS experienced_payment_delay,
       coalesce(lower(support_difficulty) = 'yes', false) AS had_support_difficulty,
       coalesce(lower(battery_issue) = 'yes', false) AS has_battery_issue,
       coalesce(lower(uses_moapp) LIKE '%satisfied%', false) AS uses_app,
       lower(trim(preferred_channel)) AS preferred_contact_channel,
       CAST(CASE WHEN coalesce(lower(payment_delay) = 'yes', false) THEN 1 ELSE 0 END
            + CASE WHEN coalesce(lower(support_difficulty) = 'yes', false) THEN 1 ELSE 0 END
            + CASE WHEN coalesce(lower(battery_issue) = 'yes', false) THEN 1 ELSE 0 END AS INTEGER) AS total_issues_count
FROM (SELECT DISTINCT submission_id, respondent_id,
             CASE WHEN sw THEN submitted_at ELSE loan_id END AS loan_id,
             CASE WHEN sw THEN loan_id ELSE submitted_at END AS sub_text,
             nps_score, main_reason, improvement_suggestion, happy_with_device,
             happy_with_service, payment_delay, support_difficulty, battery_issue, uses_moapp,
             preferred_channel
      FROM (SELECT *, coalesce(regexp_matches(loan_id, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$'), false) AS sw
            FROM nps_submissions) s
      WHERE nps_score IS NOT NULL) t
