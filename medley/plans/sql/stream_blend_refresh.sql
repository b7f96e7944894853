SELECT item_id, candidate_id, score, rank
FROM top_candidates_per_item
WHERE product = 'related_songs'
