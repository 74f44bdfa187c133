-- uses: credit_state_rows, single_state_buckets, numbered_dates, clean_surveys
SELECT recovery_probability, count(*) AS cases, count(*) FILTER (change > 0) AS paying_cases,
       count(*) FILTER (next_days <= 0) AS cured_cases,
       CAST((20000 * count(*) FILTER (change > 0) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS paying_pct,
       CAST((20000 * count(*) FILTER (next_days <= 0) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS cured_pct,
       coalesce(sum(change), 0) AS received
FROM (SELECT next_days, change,
             CASE WHEN hundredths > 8000 AND nps_category <> 'Detractor' THEN 'High'
                  WHEN hundredths > 5000 THEN 'Medium'
                  WHEN days_past_due < 90 THEN 'Low' ELSE 'Very Low' END AS recovery_probability
      FROM (SELECT a.days_past_due, b.days_past_due AS next_days, b.total_paid - a.total_paid AS change,
                   CASE WHEN a.total_due_today <> 0 THEN
                     round(CAST(a.total_paid * 10000 AS DECIMAL(38, 2)) / a.total_due_today) END AS hundredths,
                   (SELECT max({'at': s.submitted_at, 'id': s.submission_id, 'category': s.nps_category})
                    FROM clean_surveys s
                    WHERE s.loan_id = a.loan_id AND CAST(s.submitted_at AS DATE) <= a.date).category AS nps_category
            FROM credit_state_rows a
            JOIN single_state_buckets k ON k.loan_id = a.loan_id AND k.date = a.date
            JOIN numbered_dates d ON d.date = a.date AND d.n < d.dates
            JOIN numbered_dates e ON e.n = d.n + 1
            LEFT JOIN (SELECT r.* FROM credit_state_rows r
                       JOIN single_state_buckets l ON l.loan_id = r.loan_id AND l.date = r.date) b
              ON b.loan_id = a.loan_id AND b.date = e.date
            WHERE a.days_past_due > 0 AND a.account_status_l2 IS NOT NULL
              AND coalesce(a.balance > 0, true) AND coalesce(a.weekly_rate >= 0, true)
              AND coalesce(NOT contains(lower(a.account_status_l1), 'paid off')
                           AND (contains(lower(a.account_status_l1), 'default')
                                OR NOT contains(lower(a.account_status_l1), 'write off')), true)))
GROUP BY recovery_probability
