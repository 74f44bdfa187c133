-- uses: collections_queue_latest_survey
SELECT CAST(row_number() OVER (ORDER BY collections_priority_score DESC NULLS LAST,
         arrears_amount DESC NULLS LAST, days_past_due DESC NULLS LAST, loan_id ASC NULLS LAST,
         recommended_action ASC NULLS LAST, recovery_probability ASC NULLS LAST,
         nps_category ASC NULLS LAST) AS INTEGER) AS rank,
       loan_id, collections_priority_score, arrears_amount, days_past_due, recommended_action,
       recovery_probability, nps_category
FROM collections_queue_latest_survey
ORDER BY rank LIMIT 100
