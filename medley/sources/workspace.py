"""Output and staging directories on storage shared by all executors."""

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from medley.sources.files import Folder


def shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on one machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="medley-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new path under the shared directory."""
    return out_dir or _new_dir(spark, "output")


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet as a new version under ``path`` and return the written data."""
    with Folder(df.sparkSession, path).new_version() as version_path:
        return _write(df, version_path, partition_by)


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table saved under ``path``."""
    return spark.read.parquet(latest_version_path(spark, path))


def latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest complete version under ``path``."""
    version_path = Folder(spark, path).newest_version()
    if version_path is None:
        raise FileNotFoundError(f"nothing was completely written under {path}")
    return version_path


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet under the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also
    gives the planner accurate size statistics and allows column pruning downstream.
    """
    return _write(df, _new_dir(df.sparkSession, "stage"))


def _write(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def _new_dir(spark: SparkSession, prefix: str) -> str:
    return f"{shared_dir(spark)}/medley-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"
