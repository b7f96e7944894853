WITH asked AS (
    SELECT DISTINCT user_id, product, item_id, key_prefix || item_id AS store_key,
           entity_class = 'song' AND rerank_mode = 2 AS is_personal
    FROM feedback_log JOIN keyed_products USING (source)
    WHERE action = 'request' AND user_id IS NOT NULL
), scored AS (
    SELECT asked.user_id, product, item_id, candidate_id, rank AS old_rank,
           if(is_personal AND isfinite(affinity), score * (1 + affinity), score) AS personal_score
    FROM asked
    JOIN ranked_members USING (store_key)
    LEFT JOIN song_attributes s ON song_id = candidate_id
    LEFT JOIN user_tastes t ON t.user_id = asked.user_id AND t.genre = s.genre
    WHERE rank <= 200
)
SELECT *, row_number() OVER (PARTITION BY user_id, product, item_id
                             ORDER BY personal_score DESC, candidate_id)::INT AS rank
FROM scored
