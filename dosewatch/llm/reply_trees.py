"""Select conversations from reply trees using only built-in Spark operations.

A message is a row of (`tree_id`, `message_id`, `parent_id`, `role`, `text`, `score`). Paths are
resolved by self-joins with pointer doubling, so depth d takes log2(d) joins. Those joins carry only
ids and scores; texts are joined once, for the selected paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs
from dosewatch.sources.scratch import materialize


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert (`conv_id`, `turn`, `role`, `text`) rows to messages linked to the previous turn.

    Duplicate rows are kept as separate turns. Null turns sort last; ties break on role, then text.
    """
    order_by = "turn NULLS LAST, role NULLS LAST, text NULLS LAST"
    numbered = conversations.selectExpr(
        "conv_id AS tree_id",
        f"row_number() OVER (PARTITION BY conv_id ORDER BY {order_by}) AS message_id",
        "role",
        "text",
    )
    return numbered.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the turns of each tree's top `branches` root-to-leaf paths, or of all paths if None.

    Returns (`tree_id`, `branch`, `path_score`, `position`, `role`, `text`). Branches are ranked
    from 1 by mean message score, with ties broken by the smaller leaf id. Positions start from 0
    at the root.

    Null and NaN scores are excluded from the mean, and a path with no scores ranks last. A message
    whose parent is null or missing is a root. Messages with a null tree id or message id, and those
    in or below a cycle, are dropped. Rows are deduplicated on both ids, keeping the highest score.
    Null roles and texts become empty strings. Other columns are ignored; empty input returns no rows.
    """
    messages = materialize(_deduplicate_messages(messages))
    ancestors = _find_leaf_ancestors(messages)
    scored = ancestors.join(
        messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"]
    )
    # Sum as decimals so that floating-point summation order cannot affect ties.
    mean_expr = "double(try_avg(try_cast(score AS decimal(30, 10))))"
    paths = scored.groupBy("tree_id", "leaf").agg(
        *exprs(
            f"{mean_expr} AS path_score",
            "max(height) AS depth",
            "any(is_root) AS is_rooted",
        )
    )
    order_by = "path_score DESC NULLS LAST, leaf"
    ranked = paths.filter("is_rooted").selectExpr(
        "*", f"row_number() OVER (PARTITION BY tree_id ORDER BY {order_by}) AS branch"
    )
    selected = ranked if branches is None else ranked.filter(f"branch <= {branches}")
    turns = ancestors.join(selected, ["tree_id", "leaf"]).join(
        messages, ["tree_id", "message_id"]
    )
    return turns.selectExpr(
        "tree_id", "branch", "path_score", "depth - height AS position", "role", "text"
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    cleaned = messages.filter(
        "tree_id IS NOT NULL AND message_id IS NOT NULL"
    ).selectExpr(
        "tree_id",
        "message_id",
        "parent_id",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        "nanvl(double(score), NULL) AS score",
    )
    order_by = "score DESC, parent_id, role, text"
    rank = F.expr(
        f"row_number() OVER (PARTITION BY tree_id, message_id ORDER BY {order_by})"
    )
    return cleaned.withColumn("rank", rank).filter("rank = 1").drop("rank")


def _find_leaf_ancestors(messages: DataFrame) -> DataFrame:
    """Pair each `leaf` with itself and each of its ancestors, `height` levels above it.

    Before each join, `ancestors` covers all heights below `stride`, and `jumps` maps each message
    to its ancestor `stride` levels up. The join advances both by one jump, doubling the stride.
    """
    initial = materialize(_init_traversal(messages))
    ancestors = initial.filter("NOT is_jump")
    jumps = initial.filter("is_jump")
    stride, previous_count = 1, None
    # The jump count drops with every join, until it is zero or all jumps lead into cycles.
    while (jump_count := jumps.count()) not in (0, previous_count):
        jump_targets = jumps.selectExpr(
            "tree_id",
            "origin AS message_id",
            "message_id AS above",
            "is_root AS above_is_root",
        )
        advanced = materialize(
            ancestors.union(jumps)
            .join(jump_targets, ["tree_id", "message_id"])
            .selectExpr(
                "tree_id",
                "origin",
                "above AS message_id",
                "above_is_root AS is_root",
                f"height + {stride} AS height",
                "is_jump",
            )
        )
        ancestors = ancestors.union(advanced.filter("NOT is_jump"))
        jumps = advanced.filter("is_jump")
        stride, previous_count = 2 * stride, jump_count
    return ancestors.withColumnRenamed("origin", "leaf").drop("is_jump")


def _init_traversal(messages: DataFrame) -> DataFrame:
    """Build a row of height 0 for each leaf, and a jump from each non-root message to its parent."""
    ids = messages.select("tree_id", "message_id", "parent_id")
    parent_lookup = ids.selectExpr(
        "tree_id", "message_id AS parent_id", "true AS has_parent"
    )
    nodes = materialize(
        ids.join(parent_lookup, ["tree_id", "parent_id"], "left").selectExpr(
            "tree_id", "message_id", "parent_id", "has_parent IS NULL AS is_root"
        )
    )
    parent_ids = nodes.selectExpr("tree_id", "parent_id AS message_id").distinct()
    leaves = nodes.join(parent_ids, ["tree_id", "message_id"], "left_anti").selectExpr(
        "tree_id",
        "message_id AS origin",
        "message_id",
        "is_root",
        "0L AS height",
        "false AS is_jump",
    )
    replies = nodes.selectExpr(
        "tree_id", "message_id AS origin", "parent_id AS message_id"
    )
    jumps = replies.join(nodes, ["tree_id", "message_id"]).selectExpr(
        "tree_id", "origin", "message_id", "is_root", "1L AS height", "true AS is_jump"
    )
    return leaves.union(jumps)
