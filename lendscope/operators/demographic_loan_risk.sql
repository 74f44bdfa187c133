-- uses: loan_performance
SELECT age_group, income_bracket, count(DISTINCT loan_id) AS loans,
       count(DISTINCT CASE WHEN is_delinquent THEN loan_id END) AS delinquent_loans,
       CASE WHEN CAST(count(DISTINCT loan_id) AS HUGEINT) IS NULL OR CAST(count(DISTINCT loan_id) AS HUGEINT) = 0 OR CAST(100 * (count(DISTINCT CASE WHEN is_delinquent THEN loan_id END)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(100 * (count(DISTINCT CASE WHEN is_delinquent THEN loan_id END)) AS HUGEINT) < 0) <> (CAST(count(DISTINCT loan_id) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(100 * (count(DISTINCT CASE WHEN is_delinquent THEN loan_id END)) AS HUGEINT)) + abs(CAST(count(DISTINCT loan_id) AS HUGEINT))) // (2 * abs(CAST(count(DISTINCT loan_id) AS HUGEINT)))) AS DOUBLE) / 100 END AS delinquent_pct,
       CASE WHEN CAST(100 * count(debt_to_income_ratio) AS HUGEINT) IS NULL OR CAST(100 * count(debt_to_income_ratio) AS HUGEINT) = 0 OR CAST(sum(CAST(round((debt_to_income_ratio) * 100) AS HUGEINT)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(sum(CAST(round((debt_to_income_ratio) * 100) AS HUGEINT)) AS HUGEINT) < 0) <> (CAST(100 * count(debt_to_income_ratio) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(sum(CAST(round((debt_to_income_ratio) * 100) AS HUGEINT)) AS HUGEINT)) + abs(CAST(100 * count(debt_to_income_ratio) AS HUGEINT))) // (2 * abs(CAST(100 * count(debt_to_income_ratio) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_debt_to_income,
       CASE WHEN CAST(100 * count(payment_completion_rate) AS HUGEINT) IS NULL OR CAST(100 * count(payment_completion_rate) AS HUGEINT) = 0 OR CAST(sum(CAST(round((payment_completion_rate) * 100) AS HUGEINT)) AS HUGEINT) IS NULL THEN NULL ELSE CAST((CASE WHEN (CAST(sum(CAST(round((payment_completion_rate) * 100) AS HUGEINT)) AS HUGEINT) < 0) <> (CAST(100 * count(payment_completion_rate) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((200 * abs(CAST(sum(CAST(round((payment_completion_rate) * 100) AS HUGEINT)) AS HUGEINT)) + abs(CAST(100 * count(payment_completion_rate) AS HUGEINT))) // (2 * abs(CAST(100 * count(payment_completion_rate) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_completion
FROM loan_performance GROUP BY age_group, income_bracket
