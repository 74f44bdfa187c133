SELECT DISTINCT c.* EXCLUDE (extracted_at), c.extracted_at AS known_from,
       (SELECT min(x.extracted_at) FROM credit_snapshots x
        WHERE x.loan_id = c.loan_id AND x.date = c.date AND x.extracted_at > c.extracted_at) AS known_to
FROM credit_snapshots c
