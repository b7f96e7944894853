WITH RECURSIVE links AS (
    SELECT product, item_id, candidate_id FROM tag_served_sources WHERE rank <= 10
), mutual AS (
    SELECT * FROM links INTERSECT SELECT product, candidate_id, item_id FROM links
), reach AS (
    SELECT product, item_id AS origin, item_id FROM links
    UNION
    SELECT product, origin, candidate_id FROM reach JOIN mutual USING (product, item_id)
)
SELECT product, origin AS item_id, min(reach.item_id) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY product, origin
