"""Convert reply trees into training conversations.

Self-joins enumerate every root-to-leaf path by pointer jumping. Each join doubles the distance
covered, so a thread a thousand replies deep takes ten joins, and a message drops out once its root
is within that distance. Only ids are shuffled, and skewed keys (messages with many replies) are
split across tasks. Texts are joined in only for the selected paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    desc_nulls_last,
    inline,
    length,
    lit,
    make_valid_utf8,
    nullif,
    row_number,
    sort_array,
    struct,
    when,
)

from hazardlake.llm.chat_template import (
    TURN_END,
    escape_control_strings,
    format_turn_header,
)
from hazardlake.operators.skew import lookup_join, salted_join
from hazardlake.session import checkpoint, checkpoint_and_coalesce

_MESSAGE_KEY = ["tree_id", "message_id"]
_BRANCH_KEY = ["tree_id", "leaf_id"]


def _string_or_empty(name: str) -> Column:
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def turns_to_trees(turns: DataFrame) -> DataFrame:
    """Convert turns (``conv_id``, ``turn``, ``role``, ``text``) into linear reply trees.

    Null turn numbers sort last, and ties are broken by role and text. Duplicate rows are kept as
    separate turns.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    turn_number = row_number().over(turn_window)
    return turns.select(
        "conv_id", "turn", _string_or_empty("role"), _string_or_empty("text")
    ).select(
        col("conv_id").alias("tree_id"),
        turn_number.alias("message_id"),
        nullif(turn_number - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    id_cols = (col(name).cast("bigint") for name in (*_MESSAGE_KEY, "parent_id"))
    # Decimal sums are order-independent, so branches with equal scores tie exactly.
    score = col("score").try_cast("decimal(28,12)").alias("score")
    return checkpoint(
        messages.select(
            *id_cols, score, _string_or_empty("role"), _string_or_empty("text")
        )
        .dropna(subset=_MESSAGE_KEY)
        .groupBy(*_MESSAGE_KEY)
        .agg(F.max(struct("score", "parent_id", "role", "text")).alias("best"))
        .select(*_MESSAGE_KEY, "best.*")
    )


def _jump_to_ancestors(
    frontier: DataFrame, jumps: DataFrame, distance: int
) -> DataFrame:
    """Advance each row to its ancestor ``distance`` levels up, also retaining the input path rows."""
    ancestors = jumps.select("tree_id", "origin", "message_id").toDF(
        *_MESSAGE_KEY, "above"
    )
    advanced = struct(
        col("above").alias("message_id"), (col("steps") + distance).alias("steps")
    )
    retained = when(col("steps").isNotNull(), struct("message_id", "steps"))
    exploded = inline(array(advanced, retained))
    joined = lookup_join(frontier, ancestors, _MESSAGE_KEY, ["origin"])
    return joined.select("tree_id", "origin", exploded).dropna(subset=["message_id"])


def find_root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Return each ``leaf_id`` with every ``message_id`` on its path and its distance in ``steps``.

    Expects deduplicated messages. Orphans are roots; leaves below a cycle have no root or path.
    """
    ids = messages.select(*_MESSAGE_KEY)
    replies = messages.select(
        "tree_id",
        col("parent_id").alias("message_id"),
        col("message_id").alias("origin"),
    ).dropna()
    leaves = ids.join(replies.select(*_MESSAGE_KEY).distinct(), _MESSAGE_KEY, "anti")
    # Union paths and jump pointers so that one join extends both. Jump rows have null steps.
    paths = leaves.withColumns(
        {"origin": col("message_id"), "steps": lit(0).cast("bigint")}
    )
    jumps = lookup_join(replies, ids, _MESSAGE_KEY, ["origin"], "semi")
    frontier = checkpoint_and_coalesce(
        paths.unionByName(jumps, allowMissingColumns=True)
    )
    paths = frontier.filter("steps = 0")
    distance = 1
    jump_count = None
    while True:
        jumps = frontier.filter("steps is null")
        # Each pass drops the jumps that reached a root; an unchanged count means only cycles remain.
        previous_count = jump_count
        jump_count = jumps.count()
        if jump_count in (0, previous_count):
            break
        frontier = checkpoint_and_coalesce(
            _jump_to_ancestors(frontier, jumps, distance)
        )
        paths = paths.unionByName(frontier.filter(col("steps") >= distance))
        distance = 2 * distance
    if jump_count:
        paths = paths.join(
            jumps.select("tree_id", "origin"), ["tree_id", "origin"], "anti"
        )
    return paths.select(
        "tree_id", col("origin").alias("leaf_id"), "message_id", "steps"
    )


def _select_top_branches(
    paths: DataFrame, messages: DataFrame, top_k: int
) -> DataFrame:
    scored = lookup_join(
        paths, messages.select(*_MESSAGE_KEY, "score"), _MESSAGE_KEY, ["leaf_id"]
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc_nulls_last("score"), "leaf_id"
    )
    return checkpoint_and_coalesce(
        scored.groupBy(*_BRANCH_KEY)
        .agg(avg("score").alias("score"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_k)
    )


def _format_conversations(turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    """Aggregate ``turns`` into one ChatML row per branch, keeping its ``rank`` and ``score``."""
    body = escape_control_strings(col("text"))
    turns = turns.withColumns(
        {
            "size": length(body),
            "text": concat(format_turn_header(col("role")), body, lit(TURN_END)),
        }
    )
    branch_window = Window.partitionBy(*_BRANCH_KEY).orderBy(desc("steps"))
    turns = turns.withColumn(
        "end", F.sum(length("text")).over(branch_window) - len(TURN_END)
    )
    span = struct((col("end") - col("size")).alias("start"), "end")
    sorted_turns = sort_array(collect_list(struct("end", "text")))
    loss_spans = sort_array(collect_list(when(col("role").isin(*loss_roles), span)))
    return turns.groupBy(
        *_BRANCH_KEY, "rank", col("score").cast("double").alias("score")
    ).agg(
        count("*").alias("n_turns"),
        array_join(sorted_turns["text"], "").alias("text"),
        loss_spans.alias("loss_spans"),
    )


def format_branches(
    messages: DataFrame, branches: int = 1, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format the top-scoring ``branches`` of each tree as one conversation per branch.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Branches are ranked by mean message score, ignoring nulls; unscored branches rank last, and
    ties go to the smaller leaf id. The output has ``tree_id``, ``leaf_id``, ``rank``, ``score``,
    ``n_turns``, the ChatML ``text``, and ``loss_spans``: the ``start`` and ``end`` code point
    offsets of each message body whose role is in ``loss_roles``.

    Null roles and texts become empty strings, and texts are not truncated. Rows with a null tree or
    message id are dropped; the rest are deduplicated on those ids, keeping the highest score. A
    message with a missing parent is a root, and cycles produce no branches. Other columns are
    ignored, and empty input produces no rows.
    """
    messages = _deduplicate_messages(messages)
    nodes = checkpoint_and_coalesce(messages.drop("role", "text"))
    paths = find_root_to_leaf_paths(nodes)
    top_paths = checkpoint_and_coalesce(
        paths.join(_select_top_branches(paths, nodes, branches), _BRANCH_KEY)
    )
    turns = salted_join(
        top_paths,
        messages.select(*_MESSAGE_KEY, "role", "text"),
        _MESSAGE_KEY,
        ["leaf_id"],
    )
    return _format_conversations(turns, loss_roles)
