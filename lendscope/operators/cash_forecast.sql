-- uses: clean_loans, collection_efficiency
SELECT CAST(d.week AS INTEGER) AS week, d.delinquency_bucket, d.due_date, d.scheduled, d.still_owed, r.rate AS collection_rate,
       d.scheduled * r.rate AS expected
FROM (SELECT w.week, coalesce(delinquency_bucket, 'Unknown') AS delinquency_bucket,
             max(snapshot_date) + CAST(7 * w.week AS INTEGER) AS due_date,
             sum(greatest(least(weekly_rate, loan_amount - (w.week - 1) * weekly_rate), 0)) AS scheduled,
             sum(greatest(loan_amount - w.week * weekly_rate, 0)) AS still_owed
      FROM clean_loans, (SELECT unnest(range(1, 53)) AS week) w
      WHERE loan_amount IS NOT NULL AND weekly_rate > 0
        AND coalesce(NOT contains(lower(account_status_primary), 'paid off')
                     AND NOT contains(lower(account_status_primary), 'write off'), true)
      GROUP BY w.week, 2) d
LEFT JOIN (SELECT from_bucket, CASE WHEN sum(fell_due) > 0 THEN CAST(sum(received) AS DOUBLE) / CAST(sum(fell_due) AS DOUBLE) END AS rate
           FROM collection_efficiency
           WHERE from_date IN (SELECT DISTINCT from_date FROM collection_efficiency ORDER BY from_date DESC LIMIT 6)
           GROUP BY from_bucket) r ON r.from_bucket = d.delinquency_bucket
