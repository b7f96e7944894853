WITH shares AS (
    SELECT user_id, genre, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
    FROM song_events JOIN song_attributes ON song_id = candidate_id
    WHERE action = 'click' AND user_id IS NOT NULL AND genre IS NOT NULL
      AND event_day BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
    GROUP BY user_id, genre
), merged AS (
    SELECT *, user_id IN (SELECT user_id FROM shares) AS updated
    FROM user_tastes FULL JOIN shares USING (user_id, genre)
)
SELECT user_id, genre,
       if(updated, (if(isfinite(affinity), affinity, 0) + coalesce(share, 0)) / 2, affinity)
           AS affinity,
       updated
FROM merged
