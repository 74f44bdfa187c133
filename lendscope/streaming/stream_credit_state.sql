-- uses: credit_state_upsert
SELECT * FROM credit_state_upsert
