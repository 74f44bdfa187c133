-- uses: collections_queue
SELECT DISTINCT loan_id FROM collections_queue
