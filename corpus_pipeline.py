"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir). Every stage but the last preserves the input schema,
including extra columns; the last returns the packed segments. Null text is treated as empty,
long texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from medley.llm import quality
from medley.llm.decontamination import drop_contaminated, find_leaks
from medley.llm.documents import read_table
from medley.llm.line_dedup import drop_repeated_lines
from medley.llm.packing import pack_documents
from medley.llm.queries import train_quality_model, get_tokenizer_path, with_checksum
from medley.llm.simhash import drop_near_duplicates
from medley.sources.workspace import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out blank and low-quality documents. Exact duplicates are kept or dropped together."""
    return docs.filter(train_quality_model(spark, sf_dir).score() >= quality.THRESHOLD)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``. No rows are dropped."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate near-identical, identical and blank texts, keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, whether copied, quoted or paraphrased."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning segments with token ids and checksums."""
    return with_checksum(pack_documents(docs, get_tokenizer_path()))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
