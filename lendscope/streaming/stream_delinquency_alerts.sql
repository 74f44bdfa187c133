-- uses: delinquency_threshold_crossings
SELECT * FROM delinquency_threshold_crossings
