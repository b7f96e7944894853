WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS listeners FROM listens
), pairs AS (
    SELECT a.song_id AS item_id, b.song_id AS candidate_id, count(*) AS shared_users,
           count(*) / (any_value(a.listeners + b.listeners) - count(*)) AS score
    FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.song_id <> b.song_id
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, candidate_id)::INT AS rank
FROM pairs
WHERE shared_users >= 2
QUALIFY rank <= 200
