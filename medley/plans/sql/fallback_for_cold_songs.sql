WITH songs AS (
    SELECT * FROM song_attributes
    WHERE song_id IN (SELECT item_id FROM catalog_items WHERE entity_class = 'song')
), cold AS (
    SELECT * FROM songs
    WHERE song_id NOT IN (SELECT item_id FROM blend_all_products
                          WHERE product = 'related_songs' AND score > 0)
), heard AS (
    SELECT songs.*, count(*) AS listeners FROM songs JOIN listens USING (song_id) GROUP BY ALL
)
SELECT c.song_id AS item_id, h.song_id AS candidate_id,
       if(c.singer_id = h.singer_id, 'singer', 'genre') AS reason, listeners,
       row_number() OVER (PARTITION BY c.song_id
                          ORDER BY reason DESC, listeners DESC, h.song_id)::INT AS rank
FROM cold c
JOIN heard h ON c.song_id <> h.song_id AND (c.singer_id = h.singer_id OR c.genre = h.genre)
QUALIFY rank <= 10
