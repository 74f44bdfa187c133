-- uses: credit_state_rows
SELECT * FROM credit_state_rows WHERE date = (SELECT max(date) FROM credit_snapshots)
