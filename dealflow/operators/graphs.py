"""Graph traversals whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to shared storage, so query plans stay short and losing an executor recomputes
only one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.operators.joins import enrich, join_required
from dealflow.operators.rows import conform, union_tables
from dealflow.sources.scratch import materialize


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find each node's root by following ``parent`` until it is null or unknown.

    ``nodes`` has a unique ``node``, its ``parent`` and a ``label``. Returns ``node``, ``root``, ``hops`` and
    ``top_label``, the non-null label closest to the root. The last three are null if the path enters a cycle.

    Uses pointer jumping: each iteration doubles the length of the unfinished paths. An acyclic path has a node
    at every depth, so if an iteration finishes no path, all remaining paths lead into cycles.
    """
    parents = conform(nodes, parent="node", _parent_label="label", _known=F.lit(True))
    has_parent = F.col("_known").isNotNull()
    paths = materialize(
        conform(
            enrich(nodes, parents, "parent", salt_nulls_by="node"),
            "node",
            root=F.when(has_parent, F.col("parent")).otherwise(F.col("node")),
            hops=has_parent.cast("long"),
            top_label=F.coalesce("_parent_label", "label"),
            finished=~has_parent,
        )
    )
    finished = paths.filter("finished")
    unfinished = paths.filter("NOT finished")
    previous_count = None
    remaining_count = unfinished.count()
    while remaining_count not in (0, previous_count):
        paths = materialize(
            _extend_paths(unfinished, union_tables(finished, unfinished))
        )
        finished = union_tables(finished, paths.filter("finished"))
        unfinished = paths.filter("NOT finished")
        previous_count = remaining_count
        remaining_count = unfinished.count()
    return union_tables(finished.drop("finished"), unfinished.select("node"))


def _extend_paths(unfinished: DataFrame, paths: DataFrame) -> DataFrame:
    ancestor_paths = conform(
        paths, "finished", root="node", _root="root", _hops="hops", _label="top_label"
    )
    return conform(
        join_required(unfinished.drop("finished"), ancestor_paths, "root"),
        "node",
        root="_root",
        hops=F.col("hops") + F.col("_hops"),
        top_label=F.coalesce("_label", "top_label"),
        finished="finished",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edges (``node``, ``neighbour``) a ``component``, identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the node with the
    lowest hash among itself and its neighbours, which shrinks any graph by a constant factor on average.
    Components contracted to a single node drop out of later iterations. Neighbours are only ever aggregated,
    so high-degree nodes are safe. A self-loop only declares the node.
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_find_min_neighbours(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = conform(components, component="node", _final="component")
        components = conform(
            enrich(mapping, resolved, "component"),
            "node",
            component=F.coalesce("_final", "component"),
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("name"),
        )

    endpoints = edges.select(
        F.explode(F.array("node", "neighbour")).alias("node"),
        F.least(sort_key("node"), sort_key("neighbour")).alias("lower_end"),
    )
    return endpoints.groupBy("node").agg(F.min("lower_end")["name"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_edges = enrich(edges, conform(mapping, "node", _from="component"), "node")
    mapped_edges = enrich(
        mapped_edges, conform(mapping, neighbour="node", _to="component"), "neighbour"
    )
    cross_edges = mapped_edges.filter(F.col("_from") != F.col("_to"))
    return conform(
        cross_edges, node=F.least("_from", "_to"), neighbour=F.greatest("_from", "_to")
    ).distinct()
