"""Song embeddings from matrix factorization of implicit feedback."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from medley.operators.joins import spread_join
from medley.operators.ranking import top_k
from medley.sources.workspace import stage


def fit_song_vectors(
    history_df: DataFrame, dimensions: int, iterations: int, seed: int = 0
) -> DataFrame:
    """Fit implicit ALS (Hu, Koren and Volinsky, ICDM 2008) and return (song_id, vector) rows."""
    history_df = stage(history_df)
    song_index_df = stage(_index_distinct_values(history_df, "song_id", "song_no"))
    ratings_df = spread_join(history_df, song_index_df, ["song_id"])
    ratings_df = spread_join(
        ratings_df,
        _index_distinct_values(history_df, "user_id", "user_no"),
        ["user_id"],
    )
    if history_df.isEmpty():
        return song_index_df.selectExpr(
            "song_id", "CAST(NULL AS array<float>) AS vector"
        )
    # The factor shuffle grows quadratically with the block count, so scale blocks to the input size.
    num_blocks = len(history_df.inputFiles())
    model = ALS(
        userCol="user_no",
        itemCol="song_no",
        implicitPrefs=True,
        alpha=20.0,
        regParam=0.5,
        rank=dimensions,
        maxIter=iterations,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=5,
        seed=seed,
    ).fit(ratings_df.withColumn("rating", lit(1.0)))
    factors_df = model.itemFactors.selectExpr("id AS song_no", "features AS vector")
    return song_index_df.join(factors_df, "song_no").drop("song_no")


def _index_distinct_values(df: DataFrame, input_col: str, index_col: str) -> DataFrame:
    """Assign consecutive indices to a column's distinct values, since ALS requires integer ids."""
    distinct_df = df.select(input_col).distinct().withColumn("all", lit(0))
    return top_k(distinct_df, ["all"], None, [input_col], index_col).drop("all")
