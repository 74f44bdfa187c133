-- uses: clean_surveys
SELECT * FROM (
  WITH RECURSIVE e AS (
    SELECT DISTINCT loan_id, respondent_id FROM clean_surveys
    WHERE loan_id IS NOT NULL AND respondent_id IS NOT NULL),
  ll AS (SELECT DISTINCT a.loan_id AS src, b.loan_id AS dst
         FROM e a JOIN e b ON a.respondent_id = b.respondent_id),
  reach(src, dst) AS (SELECT src, dst FROM ll
                      UNION SELECT r.src, l.dst FROM reach r JOIN ll l ON l.src = r.dst),
  h AS (SELECT src AS loan_id, min(dst) AS household_id FROM reach GROUP BY src)
  SELECT h.loan_id, h.household_id,
         (SELECT count(*) FROM h h2 WHERE h2.household_id = h.household_id) AS household_loans,
         (SELECT count(DISTINCT e.respondent_id) FROM e JOIN h h3 ON h3.loan_id = e.loan_id
          WHERE h3.household_id = h.household_id) AS household_respondents
  FROM h) t
