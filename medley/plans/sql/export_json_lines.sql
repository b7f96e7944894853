SELECT store_key, list(struct_pack(candidate_id, score) ORDER BY rank) AS members
FROM ranked_members
GROUP BY store_key
