-- uses: 
SELECT loan_id, date AS snapshot_date, versions, first_extracted_at, last_extracted_at,
       CAST((SELECT max(total_paid) FROM credit_snapshots x WHERE x.loan_id = k.loan_id AND x.date = k.date AND x.extracted_at = k.last_extracted_at)
          - (SELECT max(total_paid) FROM credit_snapshots x WHERE x.loan_id = k.loan_id AND x.date = k.date AND x.extracted_at = k.first_extracted_at)
            AS DECIMAL(18,2)) AS paid_change,
       CAST((SELECT max(days_past_due) FROM credit_snapshots x WHERE x.loan_id = k.loan_id AND x.date = k.date AND x.extracted_at = k.last_extracted_at)
          - (SELECT max(days_past_due) FROM credit_snapshots x WHERE x.loan_id = k.loan_id AND x.date = k.date AND x.extracted_at = k.first_extracted_at)
            AS INTEGER) AS dpd_change
FROM (SELECT loan_id, date, count(DISTINCT extracted_at) AS versions,
             min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
      FROM credit_snapshots GROUP BY loan_id, date HAVING count(DISTINCT extracted_at) >= 2) k
