SELECT product, item_id, candidate_id, source, score, rank
FROM ranked_members JOIN key_claims USING (store_key)
WHERE wins
