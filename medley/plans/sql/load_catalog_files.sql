SELECT entity_class, trim(line, ' ' || chr(9)) AS item_id, count(*) AS line_count
FROM catalog_lines
WHERE item_id <> ''
GROUP BY ALL
