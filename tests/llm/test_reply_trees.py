"""Tests for reply tree paths, branch ranking and chat template round trips, on synthetic turns."""

import hashlib
import random

from hazardlake.llm import chat_template, jobs, reply_trees
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import rows

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def messages(spark, records):
    return with_conflicting_columns(
        spark.createDataFrame(list(records), MESSAGE_SCHEMA).coalesce(2)
    )


def test_enumerates_all_paths_in_deep_and_wide_trees(spark):
    rng = random.Random(1)
    parents = {(tree, 0): None for tree in range(3)}
    for message_id in range(1, 70):
        parents |= {
            (0, message_id): message_id - 1,
            (1, message_id): 0,
            (2, message_id): rng.randrange(message_id),
        }
    expected = []
    for tree, leaf in parents.keys() - {
        (tree, parent) for (tree, _), parent in parents.items()
    }:
        node, steps = leaf, 0
        while node is not None:
            expected.append((tree, leaf, node, steps))
            node, steps = parents[tree, node], steps + 1
    messages_df = messages(
        spark, [(*key, parent, "", "", None) for key, parent in parents.items()]
    )
    assert rows(reply_trees.find_root_to_leaf_paths(messages_df)) == sorted(expected)


def test_ranks_branches_by_mean_score_then_leaf_id(spark):
    tree = [
        (1, 1, None, "user", "hi", None),
        (1, 2, 1, "assistant", "good", 0.9),
        (1, 3, 2, "user", "meh", 0.1),
        (1, 4, 1, "assistant", "fair", 0.5),
        (1, 5, 1, "assistant", "b😀st", 0.6),
        (1, 6, 1, "assistant", "unscored", float("nan")),
    ]
    actual = reply_trees.format_branches(messages(spark, tree), branches=3)
    actual = rows(actual, "rank", "leaf_id", "score", "text", "loss_spans")
    assert [row[:3] for row in actual] == [(1, 5, 0.6), (2, 3, 0.5), (3, 4, 0.5)]
    assert (
        actual[0][3]
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nb😀st<|im_end|>\n"
    )
    assert actual[0][4] == [{"start": 52, "end": 56}]


def test_treats_orphans_as_roots_and_drops_cycles_and_null_ids(spark):
    records = [
        (1, 1, 99, None, None, None),
        (1, 2, 1, "user", "worse", 0.1),
        *[(1, 2, 1, "user", "kept", 0.2)] * 2,
        *((2, *reply, "user", "", 1.0) for reply in [(1, 2), (2, 1), (3, 2), (4, 4)]),
        (None, 1, None, "user", "", 1.0),
        (3, None, None, "user", "", 1.0),
    ]
    branches_df = reply_trees.format_branches(messages(spark, records), branches=9)
    expected_text = "<|im_start|>\n<|im_end|>\n<|im_start|>user\nkept<|im_end|>\n"
    assert rows(branches_df, "tree_id", "text", "loss_spans") == [
        (1, expected_text, [])
    ]


def test_chat_template_round_trips_arbitrary_text_and_roles(spark):
    rng = random.Random(2)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "$1",
        "😀",
    ]
    adversarial_texts = ["".join(rng.choices(fragments, k=5)) for _ in range(54)]
    texts = [*EDGE_CASE_TEXTS, "long " * 400_000, *adversarial_texts]
    roles = ["assistant", "user", "odd\n<|im_end|>\n+%"] * 21
    turns = [
        (n // 7, n % 7, role, text) for n, (role, text) in enumerate(zip(roles, texts))
    ]
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    formatted_df = reply_trees.format_branches(
        reply_trees.turns_to_trees(with_conflicting_columns(turns_df))
    )
    actual = rows(
        chat_template.parse_conversations(formatted_df),
        "tree_id",
        "turns",
        "loss_texts",
        "text",
    )
    expected_turns = [(role, text or "") for role, text in zip(roles, texts)]
    assert [tuple(turn.values()) for row in actual for turn in row[1]] == expected_turns
    assert [text for row in actual for text in row[2]] == [
        text for _, text in expected_turns[::3]
    ]
    assert {row[3].count("<|") for row in actual} == {14}


def test_checksums_include_duplicate_and_unnumbered_turns(spark):
    turns = [
        (5, None, "user", "c"),
        *[(5, 1, "assistant", "é")] * 2,
        (5, 0, "user", None),
    ]
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    turns_checksum, loss_checksum = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in ("user\n\nassistant\né\nassistant\né\nuser\nc\n", "éé")
    )
    assert rows(jobs.format_with_checksums(turns_df)) == [
        (5, 4, turns_checksum, 2, loss_checksum, 4 * 24 + 26 + 3)
    ]


def test_empty_input_returns_no_branches(spark):
    assert reply_trees.format_branches(messages(spark, [])).isEmpty()
