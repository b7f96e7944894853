WITH votes AS (
    SELECT user_id, candidate_id, sum(score) AS score, count(*) AS supporting_songs
    FROM listens JOIN tag_served_sources ON item_id = song_id
    WHERE product = 'related_songs' AND rank <= 200
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY user_id
                             ORDER BY round(score, 9) DESC, candidate_id)::INT AS rank
FROM votes ANTI JOIN listens l ON l.user_id = votes.user_id AND song_id = candidate_id
QUALIFY rank <= 20
