"""Explain random forest predictions with per-feature contributions.

Each split on the decision path from root to leaf changes the node's late rate, and that change is
attributed to the split feature. Averaged over the trees, the contributions sum exactly to the
item's late probability minus the forest's base rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderloom.models.forest import LateRiskModel
from orderloom.models.trees import Tree, read_trees, sum_over_leaves
from orderloom.runtime.scaling import with_optimization_barrier


def with_contributions(model: LateRiskModel, items: DataFrame) -> DataFrame:
    """Add ``late_probability``, ``base_rate`` and an ``<input>_credit`` contribution per input.

    The columns are null for items that cannot be scored. Leaf values are summed within each row,
    so no shuffle is needed.
    """
    inputs = model.encoder.inputs
    output_cols = [
        "late_probability",
        "base_rate",
        *(f"{name}_credit" for name in inputs.columns),
    ]
    trees = read_trees(items.sparkSession, model.forest)
    values_by_tree = _leaf_contributions(model, trees)
    sums = sum_over_leaves(trees, values_by_tree, model.encoder)
    encoded = model.encoder.transform(items)
    summed = encoded.select(
        *items.columns, F.when(inputs.is_scorable, sums).alias("sums")
    )
    means = {
        name: F.col("sums")[i] / len(values_by_tree)
        for i, name in enumerate(output_cols)
    }
    return with_optimization_barrier(summed).withColumns(means).drop("sums")


def top_reasons(model: LateRiskModel, items: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each item's largest positive risk contributions, with the input names and values.

    Every item is included. An item with a missing input or no positive contribution gets a single
    row with a null reason.
    """
    input_cols = model.encoder.inputs.columns
    contributions = [
        F.struct(
            F.col(f"{name}_credit").alias("risk_added"),
            F.lit(name).alias("input_name"),
            F.col(name).cast("string").alias("input_value"),
        )
        for name in input_cols
    ]
    top_contributions = F.slice(
        F.sort_array(F.array(*contributions), asc=False), 1, top_n
    )
    top_positive = F.filter(top_contributions, lambda reason: reason["risk_added"] > 0)
    explained = with_contributions(model, items.select("order_item_id", *input_cols))
    return explained.select(
        "*", F.posexplode_outer(top_positive).alias("at", "reason")
    ).select(
        "order_item_id",
        "late_probability",
        "base_rate",
        (F.col("at") + 1).alias("place"),
        "reason.input_name",
        "reason.input_value",
        "reason.risk_added",
    )


def _leaf_contributions(
    model: LateRiskModel, trees: Sequence[Tree]
) -> list[dict[int, list[float]]]:
    """For each tree, map leaf ids to the leaf's late rate, the root's, and the contributions."""
    input_cols = model.encoder.inputs.columns
    slot_inputs = model.encoder.slot_inputs()
    return [
        {
            leaf.id: [
                leaf.late_rate,
                nodes[0].late_rate,
                *(contributions.get(name, 0) for name in input_cols),
            ]
            for leaf, contributions in _iter_leaves(nodes, slot_inputs, nodes[0], {})
        }
        for nodes in trees
    ]


def _iter_leaves(
    nodes: Tree,
    slot_inputs: Sequence[str],
    node: Row,
    contributions: Mapping[str, float],
) -> Iterator[tuple[Row, Mapping[str, float]]]:
    """Yield each leaf under ``node`` with the contributions accumulated along its path."""
    if node.left < 0:
        yield node, contributions
        return
    name = slot_inputs[node.slot]
    for child in (nodes[node.left], nodes[node.right]):
        contribution = contributions.get(name, 0.0) + child.late_rate - node.late_rate
        yield from _iter_leaves(
            nodes, slot_inputs, child, {**contributions, name: contribution}
        )
