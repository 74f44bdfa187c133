-- uses: loan_balances, numbered_dates
SELECT d.date AS snapshot_date,
       (SELECT coalesce(sum(balance), 0) FROM loan_balances WHERE n = d.n - 1) AS opening_balance,
       (SELECT coalesce(sum(b.balance), 0) FROM loan_balances b JOIN (SELECT loan_id, min(n) AS n FROM loan_balances GROUP BY loan_id) f ON f.loan_id = b.loan_id
        WHERE b.n = d.n AND f.n = d.n) AS new_loans,
       (SELECT coalesce(sum(b.balance), 0) FROM loan_balances b JOIN (SELECT loan_id, min(n) AS n FROM loan_balances GROUP BY loan_id) f ON f.loan_id = b.loan_id
        LEFT JOIN loan_balances p ON p.loan_id = b.loan_id AND p.n = b.n - 1
        WHERE b.n = d.n AND f.n < d.n AND p.n IS NULL) AS returning_loans,
       (SELECT coalesce(sum(greatest(b.balance - p.balance, 0)), 0) FROM loan_balances b
        JOIN loan_balances p ON p.loan_id = b.loan_id AND p.n = b.n - 1 WHERE b.n = d.n) AS increases,
       (SELECT coalesce(sum(greatest(p.balance - b.balance, 0)), 0) FROM loan_balances b
        JOIN loan_balances p ON p.loan_id = b.loan_id AND p.n = b.n - 1 WHERE b.n = d.n) AS decreases,
       (SELECT coalesce(sum(p.balance), 0) FROM loan_balances p
        LEFT JOIN loan_balances b ON b.loan_id = p.loan_id AND b.n = p.n + 1
        WHERE p.n = d.n - 1 AND b.n IS NULL AND p.lost) AS written_off,
       (SELECT coalesce(sum(p.balance), 0) FROM loan_balances p
        LEFT JOIN loan_balances b ON b.loan_id = p.loan_id AND b.n = p.n + 1
        WHERE p.n = d.n - 1 AND b.n IS NULL AND NOT p.lost) AS other_exits,
       (SELECT coalesce(sum(balance), 0) FROM loan_balances WHERE n = d.n) AS closing_balance
FROM numbered_dates d
