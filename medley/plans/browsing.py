"""Graph analysis of the item-to-item links in served lists."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from medley.defaults import LIST_CAP, PAGE_SIZE, RUN_AT
from medley.operators import graph
from medley.plans.shared import served_lists
from medley.sources.tables import Tables
from medley.sources.workspace import stage


def candidate_centrality(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    cap: int = LIST_CAP,
    steps: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank over each product's served lists to find the items autoplay tends to reach.

    Edges are weighted by score, and each product's values sum to 1.
    """
    return graph.compute_pagerank(
        served_lists(Tables(spark, data_dir), run_at, cap), steps, damping
    )


def similar_item_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Cluster items that appear on each other's first page to find potential stations.

    Clusters are the connected components of these mutual links. Every item with a list is labeled
    with the smallest id in its cluster and the cluster size.
    """
    return graph.find_mutual_clusters(
        served_lists(Tables(spark, data_dir), run_at, page_size)
    )


def browse_distance(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    page_size: int = PAGE_SIZE,
    max_hops: int = 6,
) -> DataFrame:
    """Measure catalog reachability per product using shortest paths over first-page links.

    Paths start at the product's most requested item that has a list. Returns every item within
    ``max_hops``, with its distance and its predecessor on a shortest path.
    """
    tables = Tables(spark, data_dir)
    edges = served_lists(tables, run_at, page_size)
    edges = stage(edges.select("product", "source", "item_id", "candidate_id"))
    return graph.shortest_paths(
        edges, graph.get_most_requested_items(edges, tables["feedback_log"]), max_hops
    )
