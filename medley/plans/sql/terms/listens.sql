-- Who clicked which song.
SELECT DISTINCT user_id, candidate_id AS song_id
FROM song_events
WHERE action = 'click' AND user_id IS NOT NULL
