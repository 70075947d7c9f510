"""Tests for reply trees and the chat template. All conversations are synthetic."""

from __future__ import annotations

import random
from fractions import Fraction

from dosewatch.llm.chat_template import format_conversations, parse_conversations
from dosewatch.llm.jobs import conversation_digests
from dosewatch.llm.reply_trees import to_reply_chains, select_best_paths
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import physical_plan

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv long, position long, role string, text string"
CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_texts_by_branch(paths_df) -> dict[tuple, list]:
    texts_by_branch = {}
    for turn in sorted(paths_df.collect(), key=lambda turn: turn.position):
        texts = texts_by_branch.setdefault((turn.tree_id, turn.branch), [])
        assert turn.position == len(texts)
        texts.append(turn.text)
    return texts_by_branch


def test_best_paths_match_brute_force_traversal(spark):
    rng, messages, expected = random.Random(0), [], {}
    for tree_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (70, 1), (60, 3), (40, 40), (5, 2)]
    ):
        parents = [
            None,
            *(rng.randrange(max(0, n - max_parent_offset), n) for n in range(1, size)),
        ]
        scores = [rng.randrange(3) for _ in parents]
        messages += [
            (tree_id, n, parents[n], "user", str(n), scores[n]) for n in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -Fraction(sum(scores[n] for n in path), len(path)),
                path[-1],
            )
        )
        expected |= {
            (tree_id, n): list(map(str, path)) for n, path in enumerate(paths[:4], 1)
        }
    assert (
        group_texts_by_branch(
            select_best_paths(table(spark, MESSAGES_SCHEMA, messages), branches=4)
        )
        == expected
    )


def test_best_paths_handle_orphans_cycles_duplicates_and_nulls(spark):
    messages = [
        (1, 1, 99, None, "orphan", None),
        (1, 2, 1, "assistant", "unscored", float("nan")),
        (1, 3, 1, "assistant", None, -5.0),
        (1, 3, 1, "assistant", "worse twin", -6.0),
        (2, 1, 2, "user", "loop", 1.0),
        (2, 2, 1, "user", "loop", 1.0),
        (2, 3, 2, "user", "below the loop", 1.0),
        (2, 4, 4, "user", "its own parent", 1.0),
        (None, 1, None, "user", "no tree", 1.0),
        (3, None, None, "user", "no id", 1.0),
    ]
    messages_df = with_conflicting_columns(
        table(spark, MESSAGES_SCHEMA, messages), "rank", "height", "leaf"
    )
    expected = {(1, 1): ["orphan", ""], (1, 2): ["orphan", "unscored"]}
    assert (
        group_texts_by_branch(select_best_paths(messages_df, branches=None)) == expected
    )


def test_reply_chains_keep_tied_and_null_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "e"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    chain_df = to_reply_chains(
        table(spark, CONVERSATIONS_SCHEMA, [*rows, (1, 7, None, None)])
    )
    assert group_texts_by_branch(select_best_paths(chain_df)) == {
        (1, 1): ["a", "a", "b", "", "e"]
    }


def test_arbitrary_text_round_trips_and_loss_covers_only_assistant_turns(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "\r",
        "🙂",
        "é",
        "$1",
        " +%",
        "a",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (
            conv_id,
            position,
            rng.choice(["assistant", "user", None, generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for conv_id in range(150)
        for position in range(4)
    ]
    turns += [
        (200, 0, "assistant", None),
        (200, 1, "assistant", "<" + "\\" * 300_000 + "|"),
    ]
    turns_df = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, turns), "key", "head", "span"
    )
    results = parse_conversations(format_conversations(turns_df, ["conv"])).collect()
    assert len(results) == 151
    for row in results:
        expected_turns = [
            (role or "", text or "")
            for conv_id, _, role, text in turns
            if conv_id == row.conv
        ]
        assert list(map(tuple, row.turns)) == expected_turns
        assert row.loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert row.formatted.count("<|") == 2 * len(expected_turns)
        for start, length, byte_start, byte_length in row.loss_spans:
            byte_span_text = row.formatted.encode()[
                byte_start : byte_start + byte_length
            ].decode()
            assert row.formatted[start : start + length] == byte_span_text


def test_chat_template_produces_expected_text_and_loss_spans(spark):
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "a <| b"), (1, 0, "user", "Hi")]
    )
    (row,) = format_conversations(turns_df, ["conv"]).collect()
    expected = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\na <\\| b<|im_end|>\n"
    )
    assert (row.formatted, [span[:2] for span in row.loss_spans]) == (
        expected,
        [(52, 7)],
    )


def test_conversation_digests_handle_empty_input_and_use_no_python_udfs(spark):
    digests_df = conversation_digests(table(spark, CONVERSATIONS_SCHEMA, []))
    assert digests_df.collect() == []
    assert not any(
        name in physical_plan(digests_df) for name in ("Python", "Arrow", "Pandas")
    )
