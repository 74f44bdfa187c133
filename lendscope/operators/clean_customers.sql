-- uses: customer_upsert
SELECT loan_id, gender, date_of_birth, current_age,
       CASE WHEN current_age < 25 THEN '18-24' WHEN current_age < 35 THEN '25-34'
            WHEN current_age < 45 THEN '35-44' WHEN current_age < 55 THEN '45-54'
            ELSE '55+' END AS age_group,
       monthly_income,
       CASE WHEN monthly_income < 30000 THEN 'Low' WHEN monthly_income < 50000 THEN 'Medium'
            WHEN monthly_income < 70000 THEN 'High' ELSE 'Very High' END AS income_bracket
FROM (SELECT loan_id, lower(trim(gender)) AS gender, dob AS date_of_birth,
             CAST(year((SELECT max(date) FROM credit_snapshots)) - year(dob) AS INTEGER) AS current_age, monthly_income
      FROM (SELECT *, CASE WHEN regexp_matches(date_of_birth, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END AS dob FROM customer_upsert) v) c
