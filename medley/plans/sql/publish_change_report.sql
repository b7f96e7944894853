WITH compared AS (
    SELECT store_key, count(b.rank) AS old_members, count(a.rank) AS new_members,
           count(a.rank + b.rank) AS common_members,
           any_value(candidate_id) FILTER (b.rank = 1)
               <> any_value(candidate_id) FILTER (a.rank = 1) AS best_changed
    FROM ranked_members b FULL JOIN run_all_products a USING (store_key, candidate_id)
    GROUP BY ALL
)
SELECT store_key,
       CASE WHEN old_members = 0 THEN 'created'
            WHEN new_members = 0 THEN 'deleted'
            WHEN store_key IN (SELECT store_key FROM run_lists) THEN 'replaced'
            ELSE 'kept' END AS outcome,
       old_members, new_members, common_members, best_changed
FROM compared
