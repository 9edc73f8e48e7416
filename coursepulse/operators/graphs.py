"""Graph algorithms built on iterative joins. Each iteration is checkpointed to shared storage."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from coursepulse.operators.groups import aggregate_by_group
from coursepulse.operators.joins import broadcast_if_small
from coursepulse.sources.folders import checkpoint_to_shared_storage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given undirected edges (`a`, `b`), label each `node` with the minimum node of its `component`.

    The minimum nodes themselves are omitted. Uses the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge
    count never grows, and each iteration roughly halves the length of a path.
    """
    links_df = _links(edges_df, F.greatest("a", "b"), F.least("a", "b"))
    while True:
        links_df = checkpoint_to_shared_storage(links_df.distinct())
        if _is_star_forest(links_df):
            return links_df.toDF("node", "component")
        links_df = _small_star(_large_star(links_df))


def _links(df: DataFrame, high: Column, low: Column) -> DataFrame:
    return df.select(high.alias("high"), low.alias("low")).where("high != low")


def _min_neighbours(links_df: DataFrame) -> DataFrame:
    return aggregate_by_group(links_df, ["high"], lowest=F.min("low"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its minimum neighbour."""
    joined_df = links_df.join(
        _min_neighbours(links_df).toDF("low", "lowest"), "low", "left"
    )
    return _links(joined_df, F.col("high"), F.coalesce("lowest", "low"))


def _small_star(links_df: DataFrame) -> DataFrame:
    """Reconnect each node's lower neighbours to its minimum neighbour."""
    joined_df = links_df.join(_min_neighbours(links_df), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _links(joined_df, new_high, F.col("lowest"))


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints_df = links_df.selectExpr("stack(2, high, 1, low, 0) as (node, is_high)")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("ends")
    )
    return degrees_df.where("is_high = 1 and ends > 1").isEmpty()


def find_ancestors(parents_df: DataFrame) -> DataFrame:
    """Return each `node`, `ancestor` and shortest `distance`, given (`node`, `parent`) rows.

    A node is its own ancestor at distance 0, and traversal stops at parents missing from `node`.
    Each iteration doubles the distance covered; cycles terminate once fully traversed.
    """
    nodes_df = parents_df.select(F.col("node").alias("parent"))
    self_pairs_df = parents_df.selectExpr("node", "node as ancestor", "0 as distance")
    edges_df = parents_df.join(nodes_df, "parent", "semi").where("node != parent")
    closure_df = checkpoint_to_shared_storage(
        self_pairs_df.union(edges_df.select("node", "parent", F.lit(1)))
    )
    max_distance = 1
    while not (
        frontier_df := closure_df.where(F.col("distance") == max_distance)
    ).isEmpty():
        joined_df = frontier_df.select("node", F.col("ancestor").alias("via")).join(
            closure_df.toDF("via", "ancestor", "distance"), "via"
        )
        extended_df = joined_df.select(
            "node", "ancestor", F.col("distance") + max_distance
        )
        min_distance = F.min("distance").alias("distance")
        closure_df = checkpoint_to_shared_storage(
            closure_df.union(extended_df).groupBy("node", "ancestor").agg(min_distance)
        )
        max_distance *= 2
    return closure_df


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute a weighted PageRank `score` per `node` from (`source`, `target`, `weight`) edges.

    A score is the sum of incoming contributions plus a uniform base score, which covers random
    jumps and the mass of dangling nodes. Because scores sum to 1, the base score follows from the
    mass that was not propagated, so each iteration only has to process the edges.
    """
    node_count = max(nodes_df.count(), 1)
    edges_df = checkpoint_to_shared_storage(edges_df)
    out_weights_df = aggregate_by_group(edges_df, ["source"], outgoing=F.sum("weight"))
    transition_prob = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    transitions_df = checkpoint_to_shared_storage(
        edges_df.join(out_weights_df, "source").select(
            "source", "target", transition_prob
        )
    )

    base_score = 1 / node_count
    inflows_df = nodes_df.select("node", F.lit(0.0).alias("inflow")).limit(0)
    for _ in range(0 if transitions_df.isEmpty() else iterations):
        sources_df = broadcast_if_small(
            inflows_df.withColumnRenamed("node", "source"), node_count
        )
        inflow = F.sum(F.col("share") * _score(base_score)).alias("inflow")
        observation = Observation()
        inflows_df = checkpoint_to_shared_storage(
            transitions_df.join(sources_df, "source", "left")
            .groupBy(F.col("target").alias("node"))
            .agg(inflow)
            .observe(observation, F.sum("inflow").alias("total"))
        )
        base_score = (1 - observation.get["total"]) / node_count
    return nodes_df.join(inflows_df, "node", "left").select(
        "node", _score(base_score).alias("score")
    )


def _score(base_score: float) -> Column:
    return F.coalesce("inflow", F.lit(0.0)) + base_score
