-- uses: clean_surveys, loan_performance
SELECT s.submission_id, s.respondent_id, s.loan_id, s.submitted_at, s.nps_score, s.nps_category, s.main_reason, s.improvement_suggestion, s.is_happy_with_device, s.is_happy_with_service, s.uses_app, s.preferred_contact_channel, s.experienced_payment_delay, s.had_support_difficulty, s.has_battery_issue, s.total_issues_count, l.days_past_due, l.delinquency_bucket, l.is_delinquent, l.payment_status,
       l.risk_category, l.loan_status_summary, l.arrears_amount, l.payment_completion_rate,
       l.product_brand, l.product_name, l.price_tier, l.gender, l.age_group, l.income_bracket,
       l.debt_to_income_ratio,
       CAST(date_diff('day', l.sale_date, CAST(s.submitted_at AS DATE)) AS INTEGER)
         AS days_since_purchase,
       CASE WHEN s.nps_category = 'Detractor' AND l.is_delinquent THEN 'At-Risk Customer'
            WHEN s.nps_category = 'Promoter' AND NOT l.is_delinquent THEN 'Healthy Customer'
            WHEN s.nps_category = 'Promoter' AND l.is_delinquent THEN 'Recovery Opportunity'
            WHEN s.nps_category = 'Detractor' AND NOT l.is_delinquent THEN 'Service Issue'
            ELSE 'Standard' END AS customer_segment,
       CAST(2 * s.total_issues_count + CASE WHEN s.nps_category = 'Detractor' THEN 3 ELSE 0 END
            + CASE WHEN l.is_delinquent THEN 2 ELSE 0 END AS INTEGER) AS issue_severity_score
FROM clean_surveys s LEFT JOIN loan_performance l ON l.loan_id = s.loan_id
