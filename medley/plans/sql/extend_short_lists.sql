WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY product, item_id) AS length
    FROM tag_served_sources
    WHERE rank <= 10
), paths AS (
    SELECT a.product, a.item_id, b.candidate_id, b.item_id AS via_id, a.score * b.score AS score,
           a.length
    FROM links a JOIN links b ON b.product = a.product AND b.item_id = a.candidate_id
    WHERE a.length < 10 AND b.candidate_id <> a.item_id
), ends AS (
    SELECT * FROM paths ANTI JOIN links USING (product, item_id, candidate_id)
    QUALIFY row_number() OVER (PARTITION BY product, item_id, candidate_id
                               ORDER BY score DESC, via_id) = 1
)
SELECT product, item_id, candidate_id, via_id, score,
       (length + row_number() OVER (PARTITION BY product, item_id
                                    ORDER BY score DESC, candidate_id))::INT AS rank
FROM ends
QUALIFY rank <= 10
