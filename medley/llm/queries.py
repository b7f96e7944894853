"""Queries that run the corpus operators on a data directory with production parameters.

Each query takes a SparkSession and the data directory, and returns a DataFrame.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    crc32,
    format_string,
    lit,
    sha2,
    sort_array,
    struct,
)

from medley.llm import quality
from medley.llm.decontamination import find_leaks
from medley.llm.documents import read_table, utf8
from medley.llm.language import fit_language_model, identify_language
from medley.llm.line_dedup import drop_repeated_lines
from medley.llm.neighbours import find_nearest_neighbours
from medley.llm.packing import pack_documents
from medley.llm.sharding import assign_shards
from medley.llm.simhash import find_near_duplicate_groups
from medley.llm.url_filter import Rule, filter_urls

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
NUM_NEIGHBOURS = 20
QUERY_SPACING = 20
NUM_SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"

# Log2 bucket of the document length. Language and source are excluded to avoid biasing the model.
QUALITY_METADATA = ("floor(log2(coalesce(n_chars, length(text))))",)

REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum overlap and leaked benchmark item ids."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy(struct("doc_id").alias("id")).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    doc_ids = documents.select(struct("doc_id").alias("id"))
    return doc_ids.join(leaks_by_doc, "id", "left").selectExpr(
        "id.doc_id",
        "overlap IS NOT NULL AS contaminated",
        "coalesce(overlap, 0) AS overlap",
        "coalesce(item_ids, array()) AS item_ids",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts and its cleaned text's SHA-256."""
    cleaned_df = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), with_counts=True
    )
    checksum = sha2(utf8(), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", checksum)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block decision and the matching rule, unless the model decided."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours of embeddings whose id is a multiple of ``QUERY_SPACING``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_SPACING == 0)
    return find_nearest_neighbours(embeddings, queries, NUM_NEIGHBOURS).matches


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, with a held-out flag for evaluation."""
    score = train_quality_model(spark, data_dir).score().alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(5, 0), score
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path()
    )
    return with_checksum(pieces).drop("token_ids")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by byte size, so adding a shard requires a full reassignment.
    """
    return assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    ).selectExpr(
        *("doc_id", "size", "crc32 AS text_crc32", "'bytes' AS law"),
        *("shard", "slot", "int(NULL) AS grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was rejected for a low margin."""
    documents = read_table(spark, data_dir, "documents")
    documents = documents.select("doc_id", "text", "lang", _is_held_out(3, 1))
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_language(documents.drop("lang"), model).selectExpr(
        *("doc_id", "held_out", "best_language AS lang_pred", "score"),
        *("margin", "language <> best_language AS rejected"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", "quality", _is_held_out(5, 0)
    )
    documents = read_table(spark, data_dir, "documents")
    return quality.fit_quality_model(
        documents, labels.filter("NOT held_out"), QUALITY_METADATA
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.selectExpr(
        *("doc_id", "start", "length", "crc32(token_ids) AS ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "token_ids"),
    )


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    """Flag rows held out from training by the CRC32 of their id. Null ids are always held out."""
    fold = crc32(col("doc_id").cast("string")) % num_folds
    return coalesce(fold == holdout_fold, lit(True)).alias("held_out")
