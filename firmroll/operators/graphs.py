"""Connected components and pointer chain resolution, in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.operators.skew import KeyCounts
from firmroll.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node of its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020) until no edge is left: every node merges into the neighbour with the smallest
    hash, which shrinks any graph by a constant factor. Each seed is used for two iterations, because
    the second collapses every star that the first has re-centred on its minimum node.

    Both sides of every join come straight from a shuffle, so adaptive query execution can split
    partitions skewed by a high-degree node.
    """
    leader_mappings = []
    edges = materialize(edges.filter("a <> b").select("a", "b"))
    while not edges.isEmpty():
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings) // 2))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
    if not leader_mappings:
        return edges.selectExpr("a AS node", "b AS component")

    labels = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        labelled = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = labelled.selectExpr("node", "coalesce(component, leader) AS component")
    return materialize(labels)


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Return the chain ``end`` and its distance in ``hops`` for each ``node`` with a ``target``.

    A chain ends at a node that has no pointer. Both columns are null if the chain enters a cycle.
    Uses pointer jumping, which doubles the distance covered in each iteration. It is safe to stop
    once an iteration resolves no path: any longer chain would have a suffix that had just resolved.
    """
    paths = materialize(
        pointers.selectExpr("node", "target AS end", "1L AS hops", "false AS done")
    )
    previous_pending_count = None
    while True:
        pending = paths.filter("NOT done")
        key_counts = KeyCounts(pending, ["node"], ["end"])
        if key_counts.total in (0, previous_pending_count):
            break
        successors = paths.selectExpr(
            "node AS end", "struct(end, hops, done) AS onward"
        )
        extended = key_counts.join(pending, successors, ["end"]).selectExpr(
            "node",
            "coalesce(onward.end, end) AS end",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.done, true) AS done",
        )
        paths = materialize(paths.filter("done").unionByName(extended))
        previous_pending_count = key_counts.total
    return paths.selectExpr(
        "node", "if(done, end, NULL) AS end", "if(done, hops, NULL) AS hops"
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's ``leader``: the node with the smallest hash among it and its neighbours."""
    min_endpoint = f"least(struct(xxhash64({seed}, a), a AS id), struct(xxhash64({seed}, b), b AS id))"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint, other_endpoint in ("ab", "ba"):
        endpoint_leaders = leaders.withColumnRenamed("node", endpoint)
        edges = edges.join(endpoint_leaders, endpoint).selectExpr(
            f"leader AS {endpoint}", other_endpoint
        )
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
