-- uses: collections_queue
SELECT loan_id, snapshot_date, collections_priority_score, recommended_action,
       recovery_probability, days_past_due, arrears_amount, nps_category
FROM collections_queue ORDER BY collections_priority_score DESC, loan_id
