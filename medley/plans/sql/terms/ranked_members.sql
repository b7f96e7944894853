-- Live rows with their rank under their key.
SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY score DESC, candidate_id)::INT AS rank
FROM live_members
