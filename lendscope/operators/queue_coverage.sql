-- uses: loan_performance, collections_queue
SELECT loan_id, 'Delinquent loan missing from collections dashboard' AS error_message
FROM loan_performance
WHERE is_delinquent AND NOT starts_with(loan_status_summary, 'Closed')
  AND loan_id NOT IN (SELECT loan_id FROM collections_queue WHERE loan_id IS NOT NULL)
