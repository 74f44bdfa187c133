-- uses: clean_surveys
SELECT * FROM clean_surveys
