"""Resolve the roots of a parent-child hierarchy of any depth, which may contain cycles."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from martforge.operators.skew import salted_join
from martforge.workspace import materialize, create_scratch_folder


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``(id, root_id, depth)`` for every node that reaches a root, given ``(id, parent_id)`` edges.

    A root has a null parent. Nodes in a cycle, or leading into one, are excluded.

    Uses pointer jumping: each iteration points every unresolved node at its ancestor's ancestor, so a chain of
    length n takes about log2(n) iterations. The unresolved node nearest to a root is always resolved next, so an
    iteration that resolves nothing means that only cycles remain. Each iteration is materialized to shared
    storage to truncate the lineage, and the join is salted where many nodes share an ancestor.
    """
    state = edges.selectExpr(
        "id",
        "coalesce(parent_id, id) AS ancestor",
        "CAST(parent_id IS NOT NULL AS BIGINT) AS depth",
        "parent_id IS NULL AS settled",
    )
    resolved: list[DataFrame] = []
    with create_scratch_folder(edges.sparkSession, "ancestry") as folder:
        for iteration in count():
            state = materialize(state, f"{folder.path}/pass-{iteration}")
            resolved.append(state.where("settled"))
            resolved_count, unresolved_count = state.selectExpr(
                "count_if(settled)", "count_if(NOT settled)"
            ).first()
            if not resolved_count or not unresolved_count:
                break
            all_nodes = reduce(DataFrame.union, resolved[:-1], state)
            ancestors = all_nodes.selectExpr(
                "id AS ancestor", "struct(ancestor, depth, settled) AS above"
            )
            unresolved = state.where("NOT settled")
            state = salted_join(
                unresolved,
                ancestors,
                "ancestor",
                unresolved.groupBy("ancestor").count(),
                ["id"],
            )
            state = state.selectExpr(
                "id", "above.ancestor", "depth + above.depth AS depth", "above.settled"
            )
        return materialize(
            reduce(DataFrame.union, resolved).selectExpr(
                "id", "ancestor AS root_id", "depth"
            )
        )
