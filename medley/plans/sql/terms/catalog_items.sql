-- The distinct ids of each class.
SELECT DISTINCT entity_class, trim(line, ' ' || chr(9)) AS item_id
FROM catalog_lines
WHERE trim(line, ' ' || chr(9)) <> ''
