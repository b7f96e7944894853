WITH RECURSIVE links AS (
    SELECT product, item_id, candidate_id,
           score / sum(score) OVER (PARTITION BY product, item_id) AS share
    FROM tag_served_sources
    WHERE rank <= 200
), nodes AS (
    SELECT product, item_id, sum(is_in)::BIGINT AS in_links, min(is_in) = 1 AS is_dead_end,
           count(*) OVER (PARTITION BY product) AS n
    FROM (SELECT product, item_id, 0 AS is_in FROM links
          UNION ALL
          SELECT product, candidate_id, 1 FROM links)
    GROUP BY product, item_id
), walk AS (
    SELECT *, 0 AS step, 1 / n AS centrality FROM nodes
    UNION ALL
    SELECT product, item_id, in_links, is_dead_end, n, step + 1,
           0.15 / n + 0.85 * (coalesce(received, 0)
                              + sum(if(is_dead_end, centrality, 0)) OVER (PARTITION BY product) / n)
    FROM walk
    LEFT JOIN (SELECT product, candidate_id AS item_id, sum(centrality * share) AS received
               FROM walk JOIN links USING (product, item_id)
               GROUP BY product, candidate_id) USING (product, item_id)
    WHERE step < 20
)
SELECT product, item_id, centrality, in_links FROM walk WHERE step = 20
