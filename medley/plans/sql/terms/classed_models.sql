-- Song, album and singer models with the text that their keys start with.
SELECT *,
       regexp_extract(key_template, '(song|album|singer)id$', 1) AS entity_class,
       regexp_replace(key_template, '(song|album|singer)id$', '') AS key_prefix
FROM model_registry
WHERE regexp_matches(key_template, '(song|album|singer)id$')
