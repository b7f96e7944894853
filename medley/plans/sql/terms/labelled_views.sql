-- Views on song pages, and whether their request has a click on the same candidate.
SELECT *, EXISTS (
           SELECT 1 FROM feedback_log c
           WHERE c.action = 'click'
             AND c.request_id = v.request_id AND c.candidate_id = v.candidate_id
       ) AS clicked
FROM song_events v
WHERE action = 'view' AND item_id IS NOT NULL
