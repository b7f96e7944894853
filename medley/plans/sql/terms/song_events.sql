-- Events on a candidate, on pages that a song product answered.
SELECT * FROM logged_events
WHERE candidate_id IS NOT NULL
  AND source IN (SELECT source FROM blend_products WHERE entity_class = 'song')
