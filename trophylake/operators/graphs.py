"""Graph algorithms implemented as iterative joins and aggregations.

Edges are ``(scope, source, target)`` rows, with a ``weight`` where needed; each scope is a separate graph.
A high-degree node's neighbourhood is never materialised in full: its edges are partially aggregated or split
across join tasks and lists. State is checkpointed between iterations, and only a count or a residual is collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    struct,
)

from trophylake.operators.joins import lookup
from trophylake.runtime import checkpoint, get_shuffle_partitions

_NODE_KEY = ("scope", "node")
_MAX_ITERATIONS = 200
# Approximate maximum number of arcs (directed edges) per adjacency list row.
_LIST_ARCS = 10_000


def _alias_for_endpoint(endpoint: str, nodes_df: DataFrame, *columns: str) -> DataFrame:
    """Select node attributes, aliasing ``node`` for a join on the edge column ``endpoint``."""
    return nodes_df.selectExpr("scope", f"node AS {endpoint}", *columns)


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "scope",
        "stack(2, source, target, target, source) AS (node, neighbour)",
        "weight",
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(scope, node, component)``, omitting each component's smallest node, which serves as its ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond". The edge count never grows, and even long chains converge in few iterations.
    """

    def get_min_neighbours(links_df: DataFrame) -> DataFrame:
        # Force a sort-merge join: this grows with the graph, whatever Spark estimates for edges from a small table.
        return (
            links_df.groupBy(*_NODE_KEY)
            .agg(F.min("component").alias("lowest"))
            .hint("merge")
        )

    def has_converged(links_df: DataFrame) -> bool:
        endpoints_df = links_df.selectExpr(
            "scope", "stack(2, node, 1, component, 0) AS (node, n_parents)"
        )
        degrees_df = endpoints_df.groupBy(*_NODE_KEY).agg(
            F.sum("n_parents").alias("n_parents"), count("*").alias("n_links")
        )
        return degrees_df.where("n_parents > 0 AND n_links > 1").isEmpty()

    links_df = edges_df.where("source != target").selectExpr(
        "scope",
        "greatest(source, target) AS node",
        "least(source, target) AS component",
    )
    links_df = checkpoint(links_df.distinct())
    while not has_converged(links_df):
        large_star_df = lookup(
            links_df,
            _alias_for_endpoint("component", get_min_neighbours(links_df), "lowest"),
            ["scope", "component"],
            "left",
        ).selectExpr(*_NODE_KEY, "coalesce(lowest, component) AS component")
        small_star_df = lookup(
            large_star_df, get_min_neighbours(large_star_df), _NODE_KEY
        ).selectExpr(
            "scope",
            "if(component = lowest, node, component) AS node",
            "lowest AS component",
        )
        links_df = checkpoint(small_star_df.distinct())
    return links_df


def with_component(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component`` to rows with a ``scope`` and ``node``; an isolated node is its own component."""
    joined_df = lookup(nodes_df, connected_components(edges_df), _NODE_KEY, "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def _build_transition_probabilities(
    nodes_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Return each node's transition probability, ``share``, per ``target``. Zero-share self-loops retain all nodes."""
    out_weights_df = edges_df.groupBy("scope", "source").agg(
        F.sum("weight").alias("out_weight")
    )
    out_edges_df = lookup(edges_df, out_weights_df, ["scope", "source"])
    transitions_df = out_edges_df.selectExpr(
        "scope", "source AS node", "target", "weight / out_weight AS share"
    )
    return transitions_df.union(nodes_df.selectExpr(*_NODE_KEY, "node", "0D"))


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    steps_per_check: int = 6,
) -> DataFrame:
    """Compute weighted PageRank as ``(scope, node, score)``; each scope's scores sum to 1.

    The rank of dangling nodes is dropped instead of redistributed uniformly. Teleportation is uniform too, so this
    only scales the scores, which are normalised at the end. Edges are partitioned once; each step shuffles only
    scores. Iteration stops when no score's relative change exceeds ``tolerance``; each step multiplies the
    error by at most ``damping``.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            f"PageRank converges for a damping from 0 to below 1, not {damping}"
        )
    n_partitions = get_shuffle_partitions(edges_df.sparkSession)
    transitions_df = (
        checkpoint(_build_transition_probabilities(nodes_df, edges_df))
        .repartition(n_partitions, *_NODE_KEY)
        .persist()
    )

    def propagate_scores(scores_df: DataFrame) -> DataFrame:
        return (
            transitions_df.join(scores_df.hint("shuffle_hash"), list(_NODE_KEY))
            .groupBy("scope", "target")
            .agg(expr(f"{damping}D * sum(share * score) + 1 - {damping}D"))
            .toDF(*_NODE_KEY, "score")
        )

    scores_df, exceeds_tolerance = (
        transitions_df.where("share = 0")
        .selectExpr(*_NODE_KEY, "1D AS score")
        .distinct(),
        True,
    )
    while exceeds_tolerance:
        for _ in range(steps_per_check - 1):
            scores_df = propagate_scores(scores_df)
        comparison_df = checkpoint(
            propagate_scores(scores_df).join(
                scores_df.withColumnRenamed("score", "before"), list(_NODE_KEY)
            )
        )
        scores_df = comparison_df.drop("before")
        exceeds_tolerance = not comparison_df.where(
            f"abs(score - before) > score * {tolerance}"
        ).isEmpty()
    transitions_df.unpersist()
    totals_df = scores_df.groupBy("scope").agg(F.sum("score").alias("total"))
    return lookup(scores_df, totals_df, ["scope"]).selectExpr(
        *_NODE_KEY, "score / total AS score"
    )


def modularity(edges_df: DataFrame, communities_df: DataFrame) -> DataFrame:
    """Compute ``modularity`` per scope for the ``(scope, node, community)`` assignments of an undirected graph."""
    for endpoint in ("source", "target"):
        edges_df = lookup(
            edges_df,
            _alias_for_endpoint(
                endpoint, communities_df, f"community AS at_{endpoint}"
            ),
            ["scope", endpoint],
        )
    endpoints_sql = (
        "stack(2, at_source, at_target, at_target, at_source) AS (community, other)"
    )
    return (
        edges_df.selectExpr("scope", endpoints_sql, "weight")
        .groupBy("scope", "community")
        .agg(
            expr("double(sum(weight)) AS volume"),
            expr("sum(if(community = other, weight, 0)) AS inside"),
        )
        .groupBy("scope")
        .agg(
            expr(
                "sum(inside) / sum(volume) - sum(volume * volume) / pow(sum(volume), 2) AS modularity"
            )
        )
    )


def _build_adjacency_lists(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Collect the incoming ``arcs`` of each ``neighbour``, so an iteration joins a row per node instead of per arc."""
    # A zero-weight self-loop lets a node keep its current label.
    arcs_df = lookup(
        _symmetrize_edges(edges_df).union(nodes_df.selectExpr(*_NODE_KEY, "node", "0")),
        nodes_df,
        _NODE_KEY,
    )
    hubs_df = _alias_for_endpoint(
        "neighbour",
        nodes_df.where(f"degree > {_LIST_ARCS}"),
        f"ceil(degree / {_LIST_ARCS}) AS n_lists",
    )
    return (
        arcs_df.join(broadcast(hubs_df), ["scope", "neighbour"], "left")
        .groupBy(
            "scope",
            "neighbour",
            "total",
            expr("pmod(xxhash64(node), coalesce(n_lists, 1)) AS list_no"),
        )
        .agg(collect_list(struct("node", "strength", "weight")).alias("arcs"))
        .drop("list_no")
    )


def _find_best_moves(labels_df: DataFrame, adjacency_df: DataFrame) -> DataFrame:
    """Return each node's current ``label``, its ``best`` candidate label and the modularity ``gain`` of moving."""
    volumes_df = labels_df.groupBy("scope", "label").agg(
        F.sum("strength").alias("volume")
    )
    neighbour_labels_df = _alias_for_endpoint(
        "neighbour",
        lookup(labels_df, volumes_df, ["scope", "label"]),
        "label",
        "volume",
    )
    modularity_delta_sql = (
        "2 * (pull - strength * ((volume - if(is_own, strength, 0)) / total)) / total"
    )
    return (
        lookup(adjacency_df, neighbour_labels_df, ["scope", "neighbour"])
        .select("scope", "neighbour", "total", "label", "volume", inline("arcs"))
        .groupBy(*_NODE_KEY, "strength", "total", "label", "volume")
        .agg(F.sum("weight").alias("pull"), expr("bool_or(node = neighbour) AS is_own"))
        .withColumn("worth", expr(modularity_delta_sql))
        .groupBy(*_NODE_KEY, "strength")
        .agg(
            expr("max(label) FILTER (WHERE is_own) AS label"),
            expr("max(struct(worth, is_own, label)).label AS best"),
            expr("max(worth) - max(worth) FILTER (WHERE is_own) AS gain"),
        )
    )


def _run_local_moving(
    edges_df: DataFrame, tolerance: float, move_percent: int
) -> DataFrame:
    """Run local moving from singleton communities to convergence and return ``(scope, node, strength, label)``."""
    strengths_df = (
        _symmetrize_edges(edges_df)
        .groupBy(*_NODE_KEY)
        .agg(F.sum("weight").alias("strength"), count("*").alias("degree"))
    )
    totals_df = strengths_df.groupBy("scope").agg(
        expr("double(sum(strength)) AS total")
    )
    nodes_df = checkpoint(lookup(strengths_df, totals_df, ["scope"]))
    adjacency_df = checkpoint(_build_adjacency_lists(edges_df, nodes_df))
    labels_df = nodes_df.selectExpr(*_NODE_KEY, "strength", "node AS label")
    for iteration in range(_MAX_ITERATIONS):
        moves_df = checkpoint(_find_best_moves(labels_df, adjacency_df))
        if (
            moves_df.groupBy("scope")
            .agg(F.sum("gain").alias("gain"))
            .where(col("gain") > tolerance)
            .isEmpty()
        ):
            return labels_df
        can_move_sql = f"pmod(xxhash64(node, {iteration}), 100) < {move_percent}"
        labels_df = moves_df.selectExpr(
            *_NODE_KEY, "strength", f"if({can_move_sql}, best, label) AS label"
        )
    raise RuntimeError(f"The communities did not settle in {_MAX_ITERATIONS} sweeps")


def detect_communities(
    edges_df: DataFrame, tolerance: float = 0.005, move_percent: int = 70
) -> DataFrame:
    """Find connected communities in an undirected graph as ``(scope, node, strength, community, modularity)``.

    In each iteration, nodes move to the neighbouring community with the highest modularity gain, as in the
    first phase of the Louvain method. Updates are synchronous, so only a hash-sampled subset moves each time;
    otherwise neighbours would swap labels forever. Iteration stops when the total gain of all moves is at most
    ``tolerance`` in every scope. A community's ID is its smallest node.
    """
    labels_df = _run_local_moving(edges_df, tolerance, move_percent)
    labelled_edges_df = lookup(
        edges_df, _alias_for_endpoint("source", labels_df, "label"), ["scope", "source"]
    )
    internal_edges_df = lookup(
        labelled_edges_df,
        _alias_for_endpoint("target", labels_df, "label"),
        ["scope", "target", "label"],
        "semi",
    )
    nodes_df = labels_df.select(*_NODE_KEY, "strength")
    communities_df = with_component(nodes_df, internal_edges_df).withColumnRenamed(
        "component", "community"
    )
    scores_df = checkpoint(modularity(edges_df, communities_df))

    # Fall back to connected components where synchronous moves scored worse than a single community would.
    failed_scopes_df = scores_df.where("modularity < 0")
    if not failed_scopes_df.isEmpty():
        fallback_df = with_component(
            *(
                lookup(df, failed_scopes_df, ["scope"], "semi")
                for df in (nodes_df, edges_df)
            )
        )
        communities_df = lookup(
            communities_df, failed_scopes_df, ["scope"], "anti"
        ).union(fallback_df)
        scores_df = modularity(edges_df, communities_df)
    return lookup(communities_df, scores_df, ["scope"])
