-- uses: clean_surveys
SELECT nps_category, CAST(rank AS INTEGER) AS rank, word, occurrences, responses FROM (
  SELECT nps_category, word, occurrences, responses,
         row_number() OVER (PARTITION BY nps_category ORDER BY occurrences DESC, word) AS rank
  FROM (SELECT nps_category, word, sum(n) AS occurrences, count(*) AS responses
        FROM (SELECT nps_category, submission_id, word, count(*) AS n
              FROM (SELECT nps_category, submission_id,
                           unnest(regexp_split_to_array(lower(main_reason), '[^\p{L}\p{Nd}]+')) AS word
                    FROM clean_surveys WHERE main_reason IS NOT NULL) w
              WHERE word <> ''
              GROUP BY ALL) r
        GROUP BY nps_category, word) c) k
WHERE rank <= 50
