-- uses: credit_state_rows, numbered_dates
SELECT s.loan_id, d.n, coalesce(sum(s.balance), 0) AS balance,
       coalesce(bool_or(contains(lower(s.account_status_l1), 'write off')), false) AS lost,
       count(*) AS state_rows, max(s.days_past_due) AS days
FROM credit_state_rows s JOIN numbered_dates d ON d.date = s.date
GROUP BY s.loan_id, d.n
