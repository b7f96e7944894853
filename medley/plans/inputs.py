"""Ingest and validate pipeline inputs: configuration, catalog and model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, is_valid_utf8, lit

from medley.config import (
    VALIDATION_ISSUE_SCHEMA,
    ConfigurationError,
    validate_experiments,
    validate_products,
)
from medley.operators.model_audit import find_models_without_scores
from medley.operators.partitioning import ListLayout
from medley.operators.scores import (
    deduplicate_scores,
    delivery_counts,
    validate_deliveries,
)
from medley.operators.store_lookup import (
    with_model_store_key,
    summarize_lists,
    lookup_lists,
    lookup_strings,
    model_keys,
)
from medley.sources.catalog_files import read_catalog_folder, write_catalog_folder
from medley.sources.file_store import FileStore
from medley.sources.frames import small_frame
from medley.sources.store import (
    ConnectionFactory,
    existing_keys,
    fetch_keys,
    replace_lists,
)
from medley.sources.tables import Tables
from medley.sources.workspace import output_dir, save, stage


def validate_configuration(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the hand-edited configuration to catch typos that would produce empty lists.

    Returns one row per product or experiment issue: unknown classes, models, products or rerank
    codes; invalid or missing weights or rates; models with the wrong class or no scores; and
    duplicate source codes. Issues are also written to ``problems``. With ``strict``, any issue
    then raises ``ConfigurationError``, which can be used to gate a run.
    """
    tables = Tables(spark, data_dir)
    config_issues = validate_products(
        tables.blends, tables.models
    ) + validate_experiments(tables.experiments)
    unscored = find_models_without_scores(tables["model_scores"], tables.blends)
    unscored = unscored.selectExpr(
        "'product' AS kind", "product AS subject", "'no_scores' AS problem"
    )
    issues = (
        small_frame(spark, config_issues, VALIDATION_ISSUE_SCHEMA)
        .unionByName(unscored)
        .distinct()
    )
    issues = save(issues, f"{output_dir(spark, out_dir)}/problems")
    if strict and (rows := issues.collect()):
        raise ConfigurationError(
            ", ".join(sorted(f"{row.subject}: {row.problem}" for row in rows))
        )
    return issues


def ingest_model_scores(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate model scores and deduplicate them by model, item and candidate.

    Rows with an unregistered model, a missing id or no finite score are written to
    ``rejected_scores`` with the rejection reason. The highest valid score for each key is written
    to ``clean_scores``. Returns row counts for each outcome per model.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir(spark, out_dir)
    clean, rejected = validate_deliveries(tables["model_scores"], tables.models)
    clean = save(clean, f"{out_dir}/clean_scores", partition_by=["model_id"])
    return delivery_counts(clean, save(rejected, f"{out_dir}/rejected_scores"))


def load_catalog_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Build the catalog table from text files with one id per line.

    Only leading and trailing spaces and tabs are trimmed from ids; ``line_count`` identifies
    duplicates. Files are read from ``catalog_dir``, or generated from the catalog_lines table if
    it is not set.
    """
    out_dir = output_dir(spark, out_dir)
    if catalog_dir is None:
        lines = Tables(spark, data_dir)["catalog_lines"]
        catalog_dir = write_catalog_folder(lines, f"{out_dir}/catalog_files")
    grouped_ids = read_catalog_folder(spark, catalog_dir).groupBy(
        "entity_class", "item_id"
    )
    return save(grouped_ids.agg(count("*").alias("line_count")), f"{out_dir}/catalog")


def fetch_model_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    connect: ConnectionFactory | None = None,
) -> DataFrame:
    """Copy the models' sorted sets from the store to a table, one row per item and candidate.

    Only catalog items are looked up. Members with invalid UTF-8 or an infinite score are written to
    ``unreadable_members``. With ``connect``, reads a live store instead of the store_dump table.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir(spark, out_dir)
    keys = model_keys(
        tables.catalog, [m for m in tables.models if m.store_type == "zset"]
    )
    store_rows = stage(fetch_keys(keys, connect)) if connect else tables["store_dump"]
    scores, unreadable = lookup_lists(keys.drop("entity_class"), store_rows)
    save(unreadable, f"{out_dir}/unreadable_members")
    return save(scores, f"{out_dir}/fetched_scores")


def fetch_string_values(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    connect: ConnectionFactory | None = None,
) -> DataFrame:
    """Fetch values for models that store a string per item instead of a sorted set.

    Returns one row per string model and catalog item, with the raw text and a ``status`` of found,
    missing or wrong_type. When reading a live store, keys whose values are not valid UTF-8 are
    also written to ``undecodable_values``.
    """
    tables = Tables(spark, data_dir)
    keys = model_keys(
        tables.catalog, [m for m in tables.models if m.store_type == "string"]
    )
    store_rows = stage(fetch_keys(keys, connect)) if connect else tables["store_dump"]
    if connect:
        undecodable = store_rows.filter(~is_valid_utf8("text_value")).select(
            "store_key"
        )
        save(undecodable, f"{output_dir(spark, out_dir)}/undecodable_values")
    return lookup_strings(keys, store_rows).drop("entity_class")


def load_models_into_store(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    connect: ConnectionFactory | None = None,
) -> DataFrame:
    """Load delivered model scores into the store for runs that use it as their source.

    Each list keeps the highest score per candidate and atomically overwrites its key, with no size
    cap or expiry. ``rows_not_loaded`` counts rejected rows by model and reason. Without
    ``connect``, performs a dry run on a copy of store_dump under ``model_store``. Returns one row
    per key with a ``replaced`` flag and the size, score sum and top candidate read from the store.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir(spark, out_dir)
    if connect is None:
        connect = FileStore(spark, f"{out_dir}/model_store").start_from_dump(
            tables["store_dump"]
        )
    keyed_scores = with_model_store_key(tables["model_scores"], tables.models)
    rejected_groups = keyed_scores.filter("reason IS NOT NULL").groupBy(
        "model_id", "reason"
    )
    save(rejected_groups.agg(count("*").alias("rows")), f"{out_dir}/rows_not_loaded")

    layout = ListLayout.of(keyed_scores, "store_key")
    valid_scores = keyed_scores.filter("reason IS NULL")
    members = stage(
        layout.apply(valid_scores, lambda df: deduplicate_scores(df, "store_key"))
    )
    list_keys = stage(members.select("store_key", "model_id", "item_id").distinct())
    replaced_keys = stage(
        existing_keys(list_keys, connect).withColumn("replaced", lit(True))
    )
    replace_lists(
        members.withColumn("expires_at", lit(None).cast("timestamp")), connect
    )

    summaries = stage(summarize_lists(fetch_keys(list_keys, connect)))
    flagged_keys = list_keys.join(replaced_keys, "store_key", "left").fillna(
        {"replaced": False}
    )
    return flagged_keys.join(summaries, "store_key", "left")
