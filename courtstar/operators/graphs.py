"""Connected components and shortest-path distances."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named, stacked
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.sources.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the minimum reachable node id.

    ``edges`` has two columns of node ids. Each component's minimum node is omitted from the
    result. Alternates large-star and small-star steps (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014); the iteration count is logarithmic in the length of a chain.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    pairs = edges.select(
        *named(high=F.greatest(*edges.columns), low=F.least(*edges.columns))
    )
    links = checkpointer.advance(pairs.filter("high != low").distinct())
    steps = itertools.cycle([_small_star, _large_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        rewired = next(steps)(links.rows).groupBy("high", "low")
        links = checkpointer.advance(
            rewired.agg(F.bool_or("moved").alias("moved")), moves=F.count_if("moved")
        )
        unchanged_steps = 0 if links.figures["moves"] else unchanged_steps + 1
    return links.rows.select(*named(node="high", component="low"))


def _with_lowest_neighbour(links: DataFrame, node_col: str) -> DataFrame:
    """Add ``lowest``, the minimum lower-id neighbour of ``node_col``, or null if it has none."""
    min_neighbours = links.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    return join_lookups(
        links, Lookup(min_neighbours, node_col), spread_by=["high", "low"]
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to its minimum neighbour."""
    return _with_lowest_neighbour(links, "low").select(
        "high", *named(low=F.coalesce("lowest", "low"), moved=F.isnotnull("lowest"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum among them."""
    moved = F.col("low") != F.col("lowest")
    high = F.when(moved, F.col("low")).otherwise(F.col("high"))
    rewired = named(high=high, low="lowest", moved=moved)
    return _with_lowest_neighbour(links, "high").select(*rewired)


def compute_root_distances(edges: DataFrame) -> DataFrame:
    """Return the ``distance`` from the nearest root to each ``node`` of each directed ``graph``.

    ``edges`` has columns ``graph``, ``source``, ``target`` and ``root``, which flags the source
    as a root. Unreachable nodes get a null distance.

    Each node tracks its incoming paths as a ``source`` and a length in ``steps``, where a null
    source represents the roots. Every iteration relaxes all paths. If a path's source has only one
    other incoming path, the two are concatenated (pointer jumping), doubling its length. Chains
    and the cycles along them thus converge in O(log n) iterations, and the path count never grows.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    null = F.lit(None)
    initial_paths = [
        ("source", null, F.when(F.col("root"), 0)),
        ("target", null, null),
        ("target", "source", F.lit(1)),
    ]
    candidates = edges.select(
        "graph", stacked(["node", "source", "steps"], initial_paths)
    ).withColumns({"steps": F.col("steps").cast("bigint"), "known": F.lit(False)})
    is_root_path = F.isnull("source")
    min_steps = F.min("steps")
    improved = ~min_steps.eqNullSafe(F.min(F.when(F.col("known"), F.col("steps"))))
    aggregations = named(steps=min_steps, improved=improved)
    while True:
        # Prune cycles, which are never shortest paths, and paths too long for an int distance.
        valid_paths = candidates.filter(
            "source IS NULL OR source != node AND steps < 2147483647"
        )
        paths = checkpointer.advance(
            valid_paths.groupBy("graph", "node", "source").agg(*aggregations),
            nearer=F.count_if(is_root_path & F.col("improved")),
        )
        distances = paths.rows.drop("improved").filter(is_root_path)
        if not paths.figures["nearer"]:
            return distances.select(
                "graph", "node", F.col("steps").cast("int").alias("distance")
            )
        extended = _extend(paths.rows).withColumn("known", F.lit(False))
        candidates = extended.unionByName(distances.withColumn("known", F.lit(True)))


def _extend(paths: DataFrame) -> DataFrame:
    """For each node-to-node path, emit a path from the roots and the original or extended path."""
    incoming_path = F.when(F.isnotnull("source"), F.struct("source", "steps"))
    sources = paths.groupBy("graph", F.col("node").alias("via")).agg(
        F.min(F.when(F.isnull("source"), F.col("steps"))).alias("distance"),
        *named(
            ways_in=F.count("source"),
            first=F.min(incoming_path),
            last=F.max(incoming_path),
        ),
    )
    node_paths = paths.filter("source IS NOT NULL").withColumnRenamed("source", "via")
    joined = join_lookups(
        node_paths, Lookup(sources, ["graph", "via"]), spread_by=["node"]
    )

    first_forms_cycle = F.equal_null("first.source", "node")
    last_forms_cycle = F.equal_null("last.source", "node")
    can_bypass = (
        F.col("ways_in") - (first_forms_cycle | last_forms_cycle).cast("int") <= 1
    )
    prefix = (
        F.when(~can_bypass, F.struct(*named(source="via", steps=F.lit(0))))
        .when(first_forms_cycle, F.col("last"))
        .otherwise(F.col("first"))
    )
    steps = F.col("steps")
    candidates = [
        (prefix["source"], steps + prefix["steps"]),
        (F.lit(None), steps + F.col("distance")),
    ]
    return joined.select("graph", "node", stacked(["source", "steps"], candidates))
