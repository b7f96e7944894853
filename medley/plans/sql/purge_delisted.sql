SELECT m.store_key, candidate_id, if(wins, 'delisted_candidate', 'orphan_key') AS reason
FROM served_members m
LEFT JOIN key_claims k ON k.store_key = m.store_key AND wins
ANTI JOIN catalog_items c ON c.entity_class = k.entity_class AND c.item_id = candidate_id
