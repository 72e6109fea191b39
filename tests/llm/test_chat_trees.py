"""Tests for chat templates and prefix trees. All conversations are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymill.llm.chat_template import ChatTemplate, TurnTokenizer
from tallymill.llm.chat_trees import build_prefix_trees, decode_conversations
from tallymill.sources.tables import create_local_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    "</s>",
    "[INST]",
    "<|role|>",
    "<|text|>",
    "<",
    "/s>",
    "|>",
    "\\",
    "<\\/s>",
    "\n",
    "é",
]


def table(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return create_local_table(spark, random.Random(0).sample(rows, len(rows)), SCHEMA)


def make_branching_conversations(count: int) -> dict[int, list[tuple]]:
    rng = random.Random(1)
    roles = ["system", "user", "assistant", "user", "assistant"]
    return {
        conv_id: [
            (role, rng.choice(["aa", "b", "aa"])) for role in roles[: rng.randint(1, 5)]
        ]
        for conv_id in range(count)
    }


@given(st.lists(st.tuples(*[st.lists(st.sampled_from(FRAGMENTS)).map("".join)] * 2)))
def test_escapes_special_tokens_in_content(turns):
    template = ChatTemplate()
    tokenizer = TurnTokenizer(ChatTemplate(), BYTE_VOCAB)
    formatted = "".join(tokenizer.decode(tokenizer.encode(*turn)[0]) for turn in turns)
    assert template.parse(formatted) == turns
    assert formatted.count("</s>") == len(turns) and "[INST]" not in formatted


def test_turns_attend_to_own_prefix_and_shared_prefixes_are_deduplicated(spark):
    conversations = make_branching_conversations(120)
    tokenizer = TurnTokenizer(ChatTemplate(), BYTE_VOCAB)
    prefixes = [
        tuple(t[: n + 1]) for t in conversations.values() for n in range(len(t))
    ]
    actual = []
    for tree in build_prefix_trees(table(spark, conversations), BYTE_VOCAB).collect():
        assert [node.start for node in tree.nodes] == [
            0,
            *(node.end for node in tree.nodes[:-1]),
        ]
        for node in tree.nodes:
            context_indices = [
                i
                for segment in (*node.ancestors, node)
                for i in range(segment.start, segment.end)
            ]
            assert [tree.position_ids[i] for i in context_indices] == list(
                range(len(context_indices))
            )
            actual.append(
                ([tree.token_ids[i] for i in context_indices], node.n_conversations)
            )
    expected = [
        (
            [token for turn in prefix for token in tokenizer.encode(*turn)[0]],
            prefixes.count(prefix),
        )
        for prefix in set(prefixes)
    ]
    assert sorted(actual) == sorted(expected)


def test_splits_skewed_prefix_into_bounded_trees_without_data_loss(spark):
    conversations = make_branching_conversations(300) | {
        conv_id: [("system", "aa")] for conv_id in range(300, 600)
    }
    trees_df = build_prefix_trees(
        table(spark, conversations), BYTE_VOCAB, max_tokens=90, group_size=10
    )
    assert all(
        len(t.token_ids) <= 90 and len(t.conversations) <= 40
        for t in trees_df.collect()
    )
    assert_rows_equal(
        decode_conversations(trees_df, BYTE_VOCAB).select("conv_id", "turns"),
        conversations.items(),
    )


def test_dirty_rows_decode_in_deterministic_order_with_loss_on_assistant_turns(spark):
    long_text = "x" * 50_000 + " " * 50_000 + "</s>😀"
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", "b\\"),
        (1, 5, "assistant", "a"),
    ]
    rows += [(1, 5, "assistant", "a"), (1, -1, None, None), (None, 0, "user", "lost")]
    rows += [(2, 0, "assistant", long_text), (3, 0, "user", "")]
    trees_df = build_prefix_trees(
        with_conflicting_columns(create_local_table(spark, rows, SCHEMA)), BYTE_VOCAB
    )
    assistant_turns = [("assistant", text) for text in ("a", "a", "b\\")]
    expected = [(1, [("", ""), *assistant_turns, ("user", "last")], "aab\\")]
    expected += [(2, [("assistant", long_text)], long_text), (3, [("user", "")], "")]
    assert_rows_equal(
        decode_conversations(trees_df, BYTE_VOCAB).select(
            "conv_id", "turns", "loss_text"
        ),
        expected,
    )


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(divider="\n")
