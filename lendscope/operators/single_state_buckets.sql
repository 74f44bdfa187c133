-- uses: credit_state_rows
SELECT loan_id, date, coalesce(CASE WHEN max(days_past_due) <= 0 THEN 'Current' WHEN max(days_past_due) <= 30 THEN '1-30' WHEN max(days_past_due) <= 60 THEN '31-60' WHEN max(days_past_due) <= 90 THEN '61-90' WHEN max(days_past_due) <= 120 THEN '91-120' WHEN max(days_past_due) IS NOT NULL THEN '121+' END, 'Unknown') AS bucket
FROM credit_state_rows GROUP BY loan_id, date HAVING count(*) = 1
