"""Explicit schemas for the input tables. Schemas are never inferred from files."""

TABLE_SCHEMAS = {
    "model_registry": (
        "model_id bigint, model_name string, model_version string, source string,"
        " store_type string, key_template string"
    ),
    "blend_products": (
        "product string, entity_class string, key_template string, source string,"
        " rerank_mode int, run_order int"
    ),
    "blend_weights": "product string, entry_no int, model_id bigint, weight double",
    "experiment_arms": "experiment string, arm_no int, product string, rate string",
    "catalog_lines": "entity_class string, line string",
    "model_scores": (
        "model_id bigint, item_id string, candidate_id string, score double, loaded_at timestamp"
    ),
    "store_dump": (
        "store_key string, store_type string,"
        " members array<struct<member: binary, score: double>>, text_value string"
    ),
    "served_members": "store_key string, candidate_id string, score double, expires_at timestamp",
    "snapshot_lines": "line_no bigint, product string, run_day string, line string",
    "feedback_log": (
        "event_id bigint, request_id bigint, user_id bigint, experiment string, source string,"
        " action string, item_id string, candidate_id string, slot int, play_seconds int,"
        " platform string, event_time timestamp, received_at timestamp"
    ),
    "song_attributes": "song_id string, album_id string, singer_id string, genre string",
    "user_tastes": "user_id bigint, genre string, affinity double",
}
