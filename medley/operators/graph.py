"""Graph algorithms over served lists, with an edge from each item to each of its candidates.

Edges are (product, item_id, candidate_id, score) rows from capped lists, so out-degree is small
but in-degree is unbounded. Each product has its own graph, and all are processed together. Long
iterations are checkpointed to the shared folder, so losing an executor recomputes only a few steps.
"""

from collections import defaultdict
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    struct,
)

from medley.operators.events import deduplicate_events
from medley.operators.joins import spread_join
from medley.operators.partitioning import repartition_for_rows, union_all
from medley.sources.frames import small_frame
from medley.sources.workspace import stage

_NODE_KEY = ["item_id", "product"]

_STEPS_PER_STAGE = 5


def compute_pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each node's score-weighted PageRank and in-degree (``in_links``).

    Each iteration distributes the teleport and dangling-node mass uniformly over a graph. That mass
    propagates the same way whichever iteration adds it, so a uniform vector is propagated once,
    with one join and sum per hop, and the teleport amounts are then derived from its totals.
    """
    if iterations < 1:
        raise ValueError("centrality needs at least one step")
    weight = col("score") / F.sum("score").over(Window.partitionBy(*_NODE_KEY))
    edges = stage(
        edges.select(*_NODE_KEY, "candidate_id", (weight * damping).alias("rate"))
    )
    endpoints = edges.selectExpr(
        "stack(2, item_id, 0, candidate_id, 1) AS (item_id, n)", "product"
    )
    nodes = endpoints.groupBy(*_NODE_KEY).agg(F.sum("n").alias("in_links"))
    mass_by_hop = mass = stage(nodes.selectExpr("*", "1D AS value", "0 AS hops"))

    # Identical filters let Spark compute each hop once for both the output and the next hop.
    edges = edges.filter(
        "item_id IS NOT NULL AND candidate_id IS NOT NULL AND product IS NOT NULL"
    )
    edges = repartition_for_rows(edges, _NODE_KEY, edges.count())
    for hop_batch in batched(range(1, iterations + 1), _STEPS_PER_STAGE):
        hop_results = []
        for hops in hop_batch:
            mass = _propagate_once(edges, mass)
            # Hide the shared keys in a struct, or each task of the union would read from every hop.
            packed = mass.select(struct(*_NODE_KEY).alias("node"), "value")
            hop_results.append(packed.withColumn("hops", lit(hops)))
        staged = stage(union_all(hop_results))
        staged = staged.select("node.*", "value", "hops")
        mass_by_hop = mass_by_hop.unionByName(staged, allowMissingColumns=True)
        mass = staged.filter(col("hops") == hop_batch[-1])

    totals = defaultdict(lambda: [0.0] * (iterations + 1))
    for product, hops, total in (
        mass_by_hop.groupBy("product", "hops").sum("value").collect()
    ):
        totals[product][hops] = total
    amounts = [
        (product, _compute_teleport_amounts(totals[product])) for product in totals
    ]
    amounts = small_frame(
        edges.sparkSession, amounts, "product string, amounts array<double>"
    )
    return (
        repartition_for_rows(mass_by_hop, _NODE_KEY, mass_by_hop.count())
        .join(broadcast(amounts), "product")
        .groupBy("product", "item_id")
        .agg(
            expr("sum(value * amounts[hops]) AS centrality"),
            expr("sum(in_links) in_links"),
        )
    )


def find_mutual_clusters(edges: DataFrame) -> DataFrame:
    """Cluster items by mutual edges, returning each item's cluster size and smallest member id."""
    edges = stage(edges.select(*_NODE_KEY, "candidate_id"))
    reverse_edges = edges.toDF("candidate_id", "product", "item_id")
    mutual = edges.filter("item_id <> candidate_id").join(
        reverse_edges, edges.columns, "left_semi"
    )
    items = (
        edges.select(*_NODE_KEY)
        .distinct()
        .join(connected_components(mutual), _NODE_KEY, "left")
        .withColumn("component", coalesce("component", "item_id"))
    )
    clusters = items.groupBy("component", "product").agg(
        F.min("item_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered = spread_join(items, clusters, ["component", "product"])
    return clustered.select("product", "item_id", "cluster_id", "cluster_size")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``, identified by a member's id. Edges must be symmetric.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every node merges into the
    neighbour with the lowest hash until no edges remain. Each round shrinks the graph by a constant
    factor, so even a long chain takes only a logarithmic number of rounds.
    """
    edges = stage(edges.select(*_NODE_KEY, "candidate_id"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = _min_hash_neighbour(edges, seed=len(mappings))
        mappings.append(mapping)
        edges = stage(_contract_graph(edges, mapping))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        next_labels = labels.selectExpr(
            "item_id AS component", "product", "component AS later"
        )
        labels = spread_join(
            mapping, next_labels, ["component", "product"], "left"
        ).selectExpr(*_NODE_KEY, "coalesce(later, component) AS component")
    return labels


def get_most_requested_items(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return each product's most requested item in ``edges``, which must include ``source``."""
    requests = deduplicate_events(
        events.filter("action = 'request'"), "item_id", "source"
    )
    counts = requests.groupBy("item_id", "source").agg(count("*").alias("requests"))
    requested = (
        edges.select(*_NODE_KEY, "source")
        .distinct()
        .join(counts, ["item_id", "source"])
    )
    top_item = expr("min(struct(-requests, item_id)).item_id AS item_id")
    return requested.groupBy("product").agg(top_item)


def shortest_paths(
    edges: DataFrame, start_nodes: DataFrame, max_hops: int
) -> DataFrame:
    """Return the nodes within ``max_hops`` of each product's start node, with predecessors."""
    neighbours = edges.groupBy(*_NODE_KEY).agg(
        collect_list("candidate_id").alias("neighbours")
    )
    reached = start_nodes.selectExpr(
        *_NODE_KEY,
        "item_id AS start_id",
        "struct(0 AS hops, string(NULL) AS previous_id) AS path",
    )
    # Each node emits its current path, followed by a path one hop longer for each neighbour.
    targets = "posexplode(concat(array(item_id), coalesce(neighbours, array()))) AS (place, target)"
    path = "if(place = 0, path, struct(path.hops + 1 AS hops, item_id AS previous_id))"
    for hop in range(1, max_hops + 1):
        reached = (
            reached.join(neighbours, _NODE_KEY, "left")
            .selectExpr(*_NODE_KEY, "start_id", "path", targets)
            .groupBy("target", "product", "start_id")
            .agg(expr(f"min({path}) AS path"))
            .withColumnRenamed("target", "item_id")
        )
        if hop % (2 * _STEPS_PER_STAGE) == 0:
            reached = stage(reached)
    return reached.select("product", "item_id", "start_id", "path.*")


def _propagate_once(edges: DataFrame, mass: DataFrame) -> DataFrame:
    inflows = edges.join(mass, _NODE_KEY).groupBy(
        col("candidate_id").alias("item_id"), "product"
    )
    return inflows.agg(expr("sum(rate * value) AS value"))


def _compute_teleport_amounts(totals: list[float]) -> list[float]:
    """Return each iteration's per-node teleport mass, latest first, such that ranks sum to 1.

    ``totals[i]`` is the mass remaining after an all-ones vector is propagated for ``i`` hops.
    """
    amounts = []
    for _ in totals:
        propagated_mass = sum(
            amount * total for amount, total in zip(amounts, totals[1:])
        )
        amounts.insert(0, (1 - propagated_mass) / totals[0])
    return amounts


def _min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def hash_key(column: str) -> str:
        return f"struct(xxhash64({seed}, {column}) AS draw, {column} AS id)"

    label = expr(
        f"least({hash_key('item_id')}, min({hash_key('candidate_id')})).id AS component"
    )
    return edges.groupBy(*_NODE_KEY).agg(label)


def _contract_graph(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    # Each pass relabels one endpoint and reverses the edge, so two passes relabel both.
    for _ in range(2):
        edges = spread_join(edges, mapping, _NODE_KEY).selectExpr(
            "candidate_id AS item_id", "product", "component AS candidate_id"
        )
    return edges.filter("item_id <> candidate_id").distinct()
