WITH RECURSIVE links AS (
    SELECT * FROM tag_served_sources WHERE rank <= 10
), starts AS (
    SELECT product, item_id
    FROM links JOIN logged_events USING (source, item_id)
    WHERE rank = 1 AND action = 'request'
    GROUP BY product, item_id
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, item_id) = 1
), walk AS (
    SELECT product, item_id, item_id AS start_id, 0 AS hops, NULL::VARCHAR AS previous_id
    FROM starts
    UNION
    SELECT product, candidate_id, start_id, hops + 1, item_id
    FROM walk JOIN links USING (product, item_id)
    WHERE hops < 6
)
SELECT * FROM walk
QUALIFY row_number() OVER (PARTITION BY product, item_id ORDER BY hops, previous_id) = 1
