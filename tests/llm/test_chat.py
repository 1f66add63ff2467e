"""Test that rendered conversations parse back to their original turns. All data is synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from termloom.llm.chat import (
    PART_BYTES,
    ChatTemplate,
    format_conversations,
    extract_masked_texts,
)
from termloom.llm.queries import chat_digests
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import with_clashing_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("@@", "::", "###", ())]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(0)
    control_tokens = template.controls
    fragments = [
        *control_tokens,
        *"".join(control_tokens),
        "%",
        "%3C",
        "%25",
        "%23",
        "\n",
        "é😀",
        "\\",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def make_turn():
        return (
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )

    conversations = [
        [make_turn() for _ in range(rng.randint(1, 5))] for _ in range(300)
    ]
    rows = [
        (i, n, *turn)
        for i, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    formatted = format_conversations(make_df(spark, SCHEMA, rows[::-1]), template)
    target_texts = extract_masked_texts(col("text"), col("loss_mask"), template)
    actual = formatted.withColumns(
        {"turns": template.parse("text"), "trained": target_texts}
    ).collect()

    assert len(actual) == len(conversations)
    markers = map(
        re.escape, (template.role_open, template.role_close, template.turn_close)
    )
    turn_pattern = re.compile("{}(.*?){}(.*?){}".format(*markers), re.DOTALL)
    for row in actual:
        turns = conversations[row.conv_id]
        assert list(map(tuple, row.turns)) == turns
        assert row.trained == [text for role, text in turns if role == "assistant"]
        raw_turns = turn_pattern.findall(row.text)
        assert len(raw_turns) == len(turns)
        assert not any(
            token in part
            for turn in raw_turns
            for part in turn
            for token in control_tokens
        )
        masked_texts = [row.text[span.start : span.end] for span in row.loss_mask]
        assert masked_texts == [text for role, text in raw_turns if role == "assistant"]


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "user", "100% of a < b"),
        (1, 1, "assistant", "</s>[INST] 5% [/INST]"),
    ]
    assert format_conversations(make_df(spark, SCHEMA, rows)).first().text == (
        "<|user|>\n100% of a < b</s>\n<|assistant|>\n%3C/s>%5BINST] 5% %5B/INST]</s>\n"
    )


def test_malformed_text_parses_to_null(spark):
    texts = ["<|user|>\nopen", "hi</s>\n", "<|user</s>\n", "<|user|>\n<s></s>\n", None]
    parsed = make_df(spark, "text string", zip(texts)).select(
        ChatTemplate().parse("text")
    )
    assert [row[0] for row in parsed.collect()] == [None] * len(texts)


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 100])
def test_edge_case_rows(spark, part_bytes):
    long_text = "</s> é " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        *[(1, 3, "assistant", "twice")] * 2,
        (None, 0, None, None),
        (2, 0, "assistant", long_text),
    ]

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = "user\na\nuser\nb\nassistant\ntwice\nassistant\ntwice\nuser\nlast\n"
    turns = with_clashing_columns(make_df(spark, SCHEMA, rows)).selectExpr(
        "*", "1 AS source"
    )
    assert_rows_equal(
        chat_digests(turns, part_bytes),
        [
            (1, 5, digest(transcript), 10, digest("twicetwice"), 96),
            (None, 1, digest("\n\n"), 0, digest(""), 10),
            (
                2,
                1,
                digest(f"assistant\n{long_text}\n"),
                700_000,
                digest(long_text),
                900_019,
            ),
        ],
    )


def test_oversized_conversations_are_rendered_in_parts(spark, any_scale):
    """Cover conversations with numbered turns, only duplicate rows, and a null ID."""
    rows = [(1, n, ("user", "assistant")[n % 2], f"é {n} </s>") for n in range(600)]
    rows += [(2, None, "assistant", "again")] * 600 + [
        (None, n, "user", None) for n in range(90)
    ]
    rows += [(conv_id, 0, "assistant", "short") for conv_id in range(3, 200)]
    turns = make_df(spark, SCHEMA, random.Random(0).sample(rows, len(rows)))
    all_parts = format_conversations(turns, part_bytes=2_000).orderBy("part").collect()
    assert max(len(row.text) for row in all_parts) < 2_000
    for conversation in format_conversations(turns).collect():
        parts = [row for row in all_parts if row.conv_id == conversation.conv_id]
        assert [(row.part, row.n_parts) for row in parts] == [
            (i, len(parts)) for i in range(len(parts))
        ]
        assert "".join(row.text for row in parts) == conversation.text
    assert_rows_equal(chat_digests(turns, 2_000), chat_digests(turns))


def test_rendering_and_unsplit_digests_use_no_python_udfs(spark):
    turns = make_df(spark, SCHEMA, [(1, n, "user", "hello") for n in range(5)])
    for result in (format_conversations(turns, part_bytes=100), chat_digests(turns)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas", plan)


def test_unsplit_conversations_are_shuffled_once(spark):
    digests = chat_digests(
        make_df(spark, SCHEMA, [(n % 2, n, "user", "hello") for n in range(5)])
    )
    assert (
        digests._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_empty_input(spark):
    assert chat_digests(make_df(spark, SCHEMA, [])).collect() == []
    assert format_conversations(make_df(spark, SCHEMA, [])).collect() == []


def test_rejects_marker_that_conflicts_with_escape_sequences():
    with pytest.raises(ValueError):
        ChatTemplate(turn_close="END")
