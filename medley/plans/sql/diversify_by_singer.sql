WITH varied AS (
    SELECT product, item_id, candidate_id, singer_id, rank AS old_rank
    FROM tag_served_sources
    JOIN blend_products USING (product)
    LEFT JOIN song_attributes ON song_id = candidate_id
    WHERE entity_class = 'song'
    QUALIFY singer_id IS NULL
         OR row_number() OVER (PARTITION BY product, item_id, singer_id ORDER BY rank) <= 2
)
SELECT *, row_number() OVER (PARTITION BY product, item_id ORDER BY old_rank)::INT AS rank
FROM varied
QUALIFY rank <= 200
