WITH arm_pages AS (
    SELECT experiment, arm_no, item_id, list(candidate_id ORDER BY rank)[:10] AS page
    FROM tag_served_sources JOIN experiment_arms USING (product)
    GROUP BY ALL
), arms AS (
    SELECT experiment, arm_no, count(item_id) AS items
    FROM experiment_arms LEFT JOIN arm_pages USING (experiment, arm_no)
    GROUP BY ALL
), common AS (
    SELECT experiment, a.arm_no AS arm_a, b.arm_no AS arm_b, count(*) AS n,
           count(*) FILTER (a.page[1] = b.page[1]) AS same_best,
           avg(len(list_intersect(a.page, b.page)) / list_unique(a.page || b.page)) AS mean_overlap
    FROM arm_pages a JOIN arm_pages b USING (experiment, item_id)
    GROUP BY ALL
)
SELECT a.experiment, a.arm_no AS arm_a, b.arm_no AS arm_b, coalesce(n, 0) AS both_items,
       a.items - both_items AS only_a, b.items - both_items AS only_b,
       coalesce(same_best, 0) AS same_best, mean_overlap
FROM arms a
JOIN arms b ON a.experiment = b.experiment AND a.arm_no < b.arm_no
LEFT JOIN common c ON c.experiment = a.experiment AND c.arm_a = a.arm_no AND c.arm_b = b.arm_no
