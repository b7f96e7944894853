WITH pairs AS (
    SELECT item_id, candidate_id, max(score) AS score
    FROM usable_scores JOIN model_registry USING (model_id)
    WHERE model_name = 'colisten'
    GROUP BY ALL
), parents AS (
    SELECT *, count(*) OVER (PARTITION BY entity_class, parent) AS songs
    FROM (SELECT song_id, 'album' AS entity_class, album_id AS parent FROM song_attributes
          UNION ALL
          SELECT song_id, 'singer', singer_id FROM song_attributes)
)
SELECT a.entity_class, a.parent AS item_id, b.parent AS candidate_id,
       count(*) AS song_pairs, sum(score) / any_value(a.songs) AS score
FROM pairs p
JOIN parents a ON a.song_id = p.item_id
JOIN parents b ON b.song_id = p.candidate_id AND b.entity_class = a.entity_class
WHERE a.parent <> b.parent
GROUP BY 1, 2, 3
