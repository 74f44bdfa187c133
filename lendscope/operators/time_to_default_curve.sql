-- uses: credit_state_rows
SELECT * FROM (
WITH loans AS (
  SELECT min(sale_date) AS start, max(date) AS last,
         min(date) FILTER (days_past_due > 90 OR contains(lower(account_status_l1), 'default')
                           OR contains(lower(account_status_l1), 'write off')) AS defaulted
  FROM credit_state_rows GROUP BY loan_id),
durations AS (
  SELECT datediff('month', start, coalesce(defaulted, last)) AS months, defaulted IS NOT NULL AS lost
  FROM loans WHERE start IS NOT NULL AND datediff('month', start, coalesce(defaulted, last)) >= 0),
monthly AS (
  SELECT m AS months_on_book, (SELECT count(*) FROM durations WHERE months >= m) AS at_risk,
         (SELECT count(*) FROM durations WHERE months = m AND lost) AS defaults
  FROM (SELECT unnest(range(0, (SELECT max(months) FROM durations) + 1)) AS m))
SELECT CAST(months_on_book AS INTEGER) AS months_on_book, at_risk, defaults,
       product(1 - defaults / at_risk) OVER (ORDER BY months_on_book) AS survival
FROM monthly)
