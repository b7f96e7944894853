WITH shown AS (
    SELECT product, candidate_id AS item_id, count(*) AS times
    FROM tag_served_sources
    WHERE rank <= 10
    GROUP BY ALL
), exposures AS (
    SELECT product, coalesce(times, 0) AS x, count(*) OVER (PARTITION BY product) AS n,
           row_number() OVER (PARTITION BY product ORDER BY coalesce(times, 0)) AS i
    FROM blend_products
    JOIN catalog_items USING (entity_class)
    LEFT JOIN shown USING (product, item_id)
    WHERE product IN (SELECT product FROM shown)
)
SELECT product, n AS catalog_items, count(*) FILTER (x > 0) AS exposed_items,
       max(x) AS max_exposure,
       sum(x) FILTER (i > n - ceil(n / 100)) / nullif(sum(x), 0) AS top_share,
       sum((2 * i - n - 1) * x) / nullif(n * sum(x), 0) AS gini
FROM exposures
GROUP BY product, n
