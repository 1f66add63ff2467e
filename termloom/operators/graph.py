"""Iterative graph algorithms over edge tables."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from termloom.operators.skew import KeyCounts, Lookup
from termloom.runtime import materialize, materialize_with_metrics, temporary_table


def page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank for a fixed number of iterations and return ``node, value, n_inbound``.

    ``links`` has ``source, target``. The nodes are the distinct sources, so a dangling node is
    listed with a null target. Duplicate links, self-loops and links to unknown nodes are ignored.

    A node's rank is the damped sum of its inbound contributions plus a base rank shared by all
    nodes. Ranks sum to 1, so the base rank is derived from the total contributions, which also
    redistributes the rank of dangling nodes. Each iteration is thus one join and one aggregation.
    """
    if iterations < 1:
        raise ValueError("there must be at least one iteration")
    nodes = Lookup.of(links.selectExpr("source AS node").dropna().distinct())
    distinct_links = (
        links.filter("source != target")
        .selectExpr("source AS node", "target")
        .distinct()
    )
    edges = materialize(
        nodes.renamed(node="target").join(distinct_links, "target", "left_semi")
    )
    out_degrees = KeyCounts.of(edges, "node")
    edges = materialize(
        out_degrees.with_counts(edges).withColumnRenamed("count", "n_outbound")
    )

    base_rank = uniform_rank = 1 / max(nodes.n_rows, 1)
    edge_state = edges.withColumn("received", lit(0.0))
    with out_degrees.joining(edges, "left", iterations) as join_edges:
        for _ in range(iterations):
            contributions, metrics = materialize_with_metrics(
                _sum_contributions(edge_state, base_rank, damping),
                total=F.sum("received"),
            )
            base_rank = (1 - damping * (metrics["total"] or 0.0)) * uniform_rank
            edge_state = join_edges(contributions.select("node", "received"))
    rank = base_rank + damping * col("received")
    ranked = nodes.table.join(contributions, "node", "left").fillna(
        0, ["received", "n_inbound"]
    )
    return ranked.select("node", rank.alias("value"), "n_inbound")


def connected_components(edges: DataFrame) -> Lookup:
    """Return ``node, component`` labels for an undirected graph of ``a, b`` edges.

    The label is an arbitrary member of the component. Each pass contracts the graph by merging
    every node into a nearby one with a low hash. Reseeding the hash per pass shrinks any graph by a
    constant factor on average, so even long chains take a logarithmic number of passes (randomized
    contraction, after Bögeholz, Brand and Todor, 2020).
    """
    leaders_by_pass: list[Lookup] = []
    remaining_edges = edges.select("a", "b")
    with ExitStack() as stack:
        while not leaders_by_pass or not remaining_edges.isEmpty():
            leaders_by_pass.append(
                _select_leaders(remaining_edges, seed=len(leaders_by_pass))
            )
            remaining_edges = stack.enter_context(
                temporary_table(_contract_edges(remaining_edges, leaders_by_pass[-1]))
            )

    labels = leaders_by_pass.pop()
    for leaders in reversed(leaders_by_pass):
        final_labels = labels.renamed(component="final").renamed(node="component")
        resolved = final_labels.join(leaders.table, "component", "left")
        labels = Lookup.of(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def _sum_contributions(edges: DataFrame, base_rank: float, damping: float) -> DataFrame:
    """Sum inbound contributions per ``node``, given each edge source's previous ``received``."""
    weight_sum = F.sum(1 / col("n_outbound"))
    propagated_rank = F.sum(expr("coalesce(received, 0) / n_outbound"))
    return edges.groupBy(col("target").alias("node")).agg(
        (base_rank * weight_sum + damping * propagated_rank).alias("received"),
        count("*").alias("n_inbound"),
    )


def _select_leaders(edges: DataFrame, seed: int) -> Lookup:
    """Map each ``node`` to its min-hash neighbour, or to that neighbour's own if it hashes lower.

    Looking two hops ahead contracts a star in a single pass, just like a clique.
    """
    min_neighbours = Lookup.of(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .groupBy("node")
        .agg(expr(f"min(struct(xxhash64({seed}, other) AS hash, other)) AS lowest"))
        .select("node", "lowest.*")
    )
    second_hop = min_neighbours.renamed(hash="next_hash", other="next").renamed(
        node="other"
    )
    leader = "if(next_hash < hash, next, other) AS component"
    return Lookup.of(
        second_hop.join(min_neighbours.table, "other").selectExpr("node", leader)
    )


def _contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace each edge's endpoints with their leaders, and drop self-loops and duplicates."""
    for endpoint in "ab":
        joined = leaders.renamed(node=endpoint).join(edges, endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return canonical_edges.distinct()
