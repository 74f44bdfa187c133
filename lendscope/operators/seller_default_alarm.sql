-- uses: clean_sales
SELECT * FROM (
WITH RECURSIVE months AS (
  SELECT seller_name, month, count(*) AS loans, count(*) FILTER (fpd) AS defaults,
         row_number() OVER (PARTITION BY seller_name ORDER BY month) AS n,
         sum(count(*) FILTER (fpd)) OVER () / sum(count(*)) OVER () AS usual
  FROM (SELECT DISTINCT s.seller_name, CAST(date_trunc('month', s.sale_date) AS DATE) AS month, s.loan_id, c.fpd
        FROM clean_sales s
        JOIN (SELECT loan_id, bool_or(coalesce(contains(lower(account_status_l1), 'first payment default'), false)
                                      OR coalesce(account_status_l2 = 'FPD', false)) AS fpd
              FROM credit_snapshots GROUP BY loan_id) c ON c.loan_id = s.loan_id
        WHERE s.sale_date IS NOT NULL)
  GROUP BY seller_name, month),
scores AS (
  SELECT seller_name, month, loans, defaults, n, greatest(0, defaults - 1.5 * usual * loans) AS score
  FROM months WHERE n = 1
  UNION ALL
  SELECT m.seller_name, m.month, m.loans, m.defaults, m.n,
         greatest(0, CASE WHEN s.score > 5 THEN 0 ELSE s.score END + m.defaults - 1.5 * m.usual * m.loans)
  FROM scores s JOIN months m ON m.seller_name IS NOT DISTINCT FROM s.seller_name AND m.n = s.n + 1)
SELECT seller_name, month, loans, defaults, score, score > 5 AS alarm FROM scores)
