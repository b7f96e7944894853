-- The distinct ids of each well-formed line, ranked.
WITH best AS (
    SELECT line_no, candidate_id, max(score) AS score
    FROM (SELECT line_no, unnest(ids) AS candidate_id, unnest(scores) AS score FROM written_lists)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY score DESC, candidate_id)::INT AS rank
FROM best
