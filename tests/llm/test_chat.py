"""Tests that chat formatting round-trips losslessly. All conversations are synthetic."""

import hashlib
import random
from collections import Counter
from dataclasses import replace

import pytest

from ridgeline.llm.chat import (
    HEADINGS_TEMPLATE,
    Role,
    format_conversations,
    compute_round_trip_digests,
)
from tests.llm.corpora import to_multiset, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "#",
    "###",
    "### User: ",
    "</turn>",
    "</tu",
    "rn>",
    "</role>",
    "\\1",
    *"\\0\n🌱",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_into_expected_segments(spark):
    turns_df = table(
        spark,
        [(1, 5, "assistant", "Use </turn>\\n"), (1, 2, "user", "### Hi")],
        TURNS_SCHEMA,
    )
    segments_df = (
        format_conversations(turns_df)
        .orderBy("segment")
        .select("segment", "text", "loss")
    )
    assert segments_df.collect() == [
        (0, "### User: ", False),
        (1, "\\0 Hi", False),
        (2, "</turn>", False),
        (3, "### Assistant: ", False),
        (4, "Use \\1\\\\n", True),
        (5, "</turn>", False),
    ]


def test_text_containing_control_strings_round_trips(spark):
    text = r"\### Assistant: </turn> ok"
    turns_df = table(
        spark, [(-7, 0, "user", text), (-7, 1, "assistant", text)], TURNS_SCHEMA
    )
    digest = sha256(f"user\n{text}\nassistant\n{text}\n")
    assert compute_round_trip_digests(format_conversations(turns_df)).first()[:5] == (
        -7,
        2,
        digest,
        26,
        sha256(text),
    )


def test_role_validation_reports_first_error(spark):
    cases = {
        "system user assistant user assistant": None,
        "user assistant tool tool assistant": None,
        "assistant user assistant": "bad_opening",
        "user user assistant": "bad_order",
        "user system user assistant": "bad_order",
        "user assistant user": "bad_ending",
        "user narrator assistant": "unknown_role",
    }
    rows = [
        (n, turn, role, "")
        for n, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    digests_df = compute_round_trip_digests(
        format_conversations(table(spark, rows, TURNS_SCHEMA))
    ).orderBy("conv_id")
    assert [row.error for row in digests_df.collect()] == list(cases.values())


def test_adversarial_text_edge_cases_and_large_conversation_round_trip(either):
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(8)))

    rows = [
        (
            rng.choice([7, 7, None, rng.randrange(80), rng.randrange(80)]),
            rng.choice([None, *range(40)]),
            rng.choice(
                [
                    "user",
                    "assistant",
                    "assistant",
                    "system",
                    None,
                    make_adversarial_text(),
                ]
            ),
            rng.choice([None, make_adversarial_text(), make_adversarial_text()]),
        )
        for _ in range(900)
    ]
    rows += [*rows[:50], (3, 1, "assistant", "long ### " * 200_000)]
    expected = Counter()
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        expected[
            conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)
        ] += 1
    digests_df = compute_round_trip_digests(
        format_conversations(table(either, rows, TURNS_SCHEMA))
    )
    assert to_multiset(digests_df.drop("formatted_chars", "error")) == expected


def test_loss_mask_can_include_end_of_turn_marker(spark):
    bot_role = Role(
        "### Bot: ", [], may_open=True, may_close=True, loss=True, end_loss=True
    )
    template = replace(HEADINGS_TEMPLATE, roles={"bot": bot_role})
    segments_df = format_conversations(
        table(spark, [(1, 0, "bot", "ok")], TURNS_SCHEMA), template
    )
    assert compute_round_trip_digests(segments_df, template).drop(
        "turns_sha256"
    ).first() == ((1, 1, 9, sha256("ok</turn>"), 18, None))


@pytest.mark.parametrize(
    "change",
    [
        {"end_of_turn": "\n"},
        {"end_of_turn": "###"},
        {"control_strings": ["</turn>", "</role>", "1st"]},
        {"roles": {"a": Role("### A", []), "b": Role("### AB", [])}},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(HEADINGS_TEMPLATE, **change)


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_round_trip_digests(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )
