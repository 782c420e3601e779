"""Tests for building and round-tripping prefix-target examples. Inline dialogues are synthetic."""

from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col

from curbline.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    expand_conversations,
    masked_text,
)
from curbline.llm.queries import audit_chat_examples, read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal, get_data_dir, create_df, get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIALOGUE = [
    (1, 3, "assistant", "</s>B"),
    (1, 0, "user", "🙂?"),
    (1, 1, "assistant", "A"),
    (1, 2, "user", None),
    (1, 4, "user", "bye"),
    (2, 0, "user", "anyone?"),
]
RENDERED_FIRST_EXCHANGE = "<s>user<|sep|>🙂?</s><s>assistant<|sep|>A</s>"
RENDERED_TWO_EXCHANGES = (
    RENDERED_FIRST_EXCHANGE + r"<s>user<|sep|></s><s>assistant<|sep|><\/s>B</s>"
)


def expected_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        replies = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (transcript, replies)]
        yield conv_id, len(turns), digests[0], len(replies), digests[1]


def test_builds_one_example_per_reply_with_history_and_loss_mask(spark):
    examples_df = expand_conversations(create_df(spark, TURNS_SCHEMA, DIALOGUE))
    assert_rows_equal(
        examples_df,
        [
            (1, 0, RENDERED_FIRST_EXCHANGE, True, 39, 40),
            (1, 1, RENDERED_TWO_EXCHANGES, True, 81, 87),
        ],
    )
    assert "Python" not in get_physical_plan(examples_df)


def test_optionally_keeps_unanswered_turns_and_trains_on_end_marker(spark):
    turns_df = create_df(spark, TURNS_SCHEMA, DIALOGUE)
    examples_df = expand_conversations(
        turns_df, keep_unanswered=True, train_turn_end=True
    )
    assert_rows_equal(
        examples_df.select("conv_id", "example_no", "has_reply", masked_text()),
        [
            (1, 0, True, "A</s>"),
            (1, 1, True, "</s>B</s>"),
            (1, 2, False, ""),
            (2, 0, False, ""),
        ],
    )


def test_escapes_all_control_tokens_reversibly(spark):
    fragments = ["<", "\\", "/s>", "s>", "[", "INST]", "|sep|>", "$1", "\n"]
    texts_df = create_df(
        spark, "text string", zip(map("".join, product(fragments, repeat=4)))
    )
    escaped_col = DEFAULT_TEMPLATE.escape(col("text"))
    round_trip_df = texts_df.select(
        "*", escaped_col, DEFAULT_TEMPLATE.unescape(escaped_col)
    )
    for text, escaped, unescaped in round_trip_df.collect():
        assert unescaped == text
        assert not any(control in escaped for control in DEFAULT_TEMPLATE.controls)
        if not any(
            control in text.replace("\\", "") for control in DEFAULT_TEMPLATE.controls
        ):
            assert escaped == text


def test_rejects_template_with_overlapping_markers():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="<<s>")


@pytest.mark.parametrize("longest", [151, 601])
def test_edge_case_and_long_conversations_round_trip(spark, longest):
    rows = [
        *DIALOGUE,
        *((3, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
        *(
            (4, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(longest)
        ),
        (5, None, "assistant", "last"),
        (5, 1, "user", "tie"),
        (5, 1, "assistant", "twice"),
        (5, 1, "assistant", "twice"),
        (5, 0, None, "ends in </"),
        (None, 0, "tool<|sep|></s>", r"<\/s>[INST] <s>assistant<|sep|>"),
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, rows), "end", "cuts", "rendered"
    )
    audit_df = audit_chat_examples(turns_df).drop("formatted_chars", "n_examples")
    assert_rows_equal(audit_df, expected_audit(rows))


def test_stored_conversations_round_trip(spark):
    turns_df = read_corpus_table(spark, get_data_dir("sf0.01"), "conversations")
    audit_df = audit_chat_examples(turns_df).drop("formatted_chars", "n_examples")
    assert_rows_equal(audit_df, expected_audit(turns_df.collect()))


def test_empty_input_returns_no_rows(spark):
    assert audit_chat_examples(create_df(spark, TURNS_SCHEMA, [])).isEmpty()
