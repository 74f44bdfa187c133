SELECT date, row_number() OVER (ORDER BY date) AS n, count(*) OVER () AS dates
FROM (SELECT DISTINCT date FROM credit_snapshots WHERE date IS NOT NULL)
