-- uses: loan_performance, survey_analysis
SELECT loan_id, snapshot_date, gender, age_group, income_bracket, outstanding_balance,
       arrears_amount, total_paid, total_due_today, payment_completion_rate, days_past_due,
       delinquency_bucket, risk_category, loan_status_summary, product_brand, price_tier,
       nps_category, nps_score, customer_segment, total_issues_count,
       CAST(CASE WHEN days_past_due > 120 THEN 50 WHEN days_past_due > 90 THEN 40
                 WHEN days_past_due > 60 THEN 30 WHEN days_past_due > 30 THEN 20 ELSE 0 END
            + CASE WHEN arrears_amount > 50000 THEN 20 WHEN arrears_amount > 30000 THEN 15
                   WHEN arrears_amount > 10000 THEN 10 ELSE 5 END
            + CASE WHEN nps_category = 'Detractor' THEN 15 WHEN nps_category IS NULL THEN 5
                   ELSE 0 END
            + coalesce(total_issues_count * 3, 0) AS INTEGER) AS collections_priority_score,
       CASE WHEN days_past_due > 120 THEN 'Legal Action'
            WHEN days_past_due > 90 THEN 'Intensive Collections'
            WHEN days_past_due > 60 THEN 'Standard Collections'
            WHEN days_past_due > 30 AND nps_category = 'Detractor' THEN 'Customer Care Escalation'
            WHEN days_past_due > 30 THEN 'Early Collections' ELSE 'Monitor' END
         AS recommended_action,
       CASE WHEN payment_completion_rate > 80 AND nps_category != 'Detractor' THEN 'High'
            WHEN payment_completion_rate > 50 THEN 'Medium'
            WHEN days_past_due < 90 THEN 'Low' ELSE 'Very Low' END AS recovery_probability
FROM (SELECT l.*, n.nps_category, n.nps_score, n.customer_segment, n.total_issues_count
      FROM loan_performance l LEFT JOIN survey_analysis n ON n.loan_id = l.loan_id
      WHERE l.days_past_due > 0
        AND l.loan_status_summary NOT IN ('Closed - Paid', 'Closed - Written Off')) q
ORDER BY collections_priority_score DESC, loan_id
