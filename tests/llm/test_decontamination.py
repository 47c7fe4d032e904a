"""Tests for benchmark matching against a reference edit distance. All items are synthetic."""

import random
from collections import Counter

import pytest

from ridgeline.llm import decontamination
from ridgeline.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_benchmark_matches,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    make_docs_df,
    apply_random_edits,
    make_edge_case_rows,
    plain_words,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def distances(pattern, text, free_start=True):
    """Return the minimum edit distance from `pattern` to a substring of `text` per end offset."""
    column = list(range(len(pattern) + 1))
    end_distances = [column[-1]]
    for end, symbol in enumerate(text, 1):
        previous = column
        column = [0 if free_start else end]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_symbol != symbol),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        end_distances.append(column[-1])
    return end_distances


@pytest.mark.parametrize("size", [1, 2, 7, 64, 65, 150])
def test_bit_parallel_distance_matches_dynamic_programming(size):
    rng = random.Random(size)
    for _ in range(30):
        pattern, text = rng.choices(range(3), k=size), rng.choices(
            range(4), k=rng.randrange(90)
        )
        expected = min(
            (distance, end) for end, distance in enumerate(distances(pattern, text))
        )
        assert decontamination.find_best_match_end(pattern, text) == expected


@pytest.mark.parametrize("block_bytes", [700, 10**6])
def test_finds_all_pairs_within_threshold_with_correct_distance(spark, block_bytes):
    rng = random.Random(0)
    items = {
        n: generate_text(n, rng.randint(6, 40), vocabulary=6 if n % 2 else 500)
        for n in range(12)
    }
    items |= {0: generate_text(0, 1), 2: generate_text(2, 4), 4: generate_text(4, 5)}
    texts = {
        n: " ".join(
            [
                generate_text(-n, n % 20, 6),
                apply_random_edits(items[n % 12], rng.randrange(9), rng),
                generate_text(n, n % 7, 6),
            ]
        )
        for n in range(150)
    }
    words = {doc_id: plain_words(text) for doc_id, text in texts.items()}
    expected = {
        (doc_id, item_id): min_distance
        for doc_id in texts
        for item_id, item_text in items.items()
        if (min_distance := min(distances(item_text.split(), words[doc_id])))
        <= len(item_text.split()) // 5
    }
    docs_df = make_docs_df(spark, texts.items())
    benchmark_df = table(spark, items.items(), ITEMS_SCHEMA)
    matches = (
        find_benchmark_matches(docs_df, benchmark_df, block_bytes=block_bytes)
        .orderBy("distance")
        .collect()
    )
    assert {(m.doc_id, m.item_id): m.distance for m in reversed(matches)} == expected
    assert 40 < len(expected) < 150
    for m in matches:
        passage = words[m.doc_id][m.start : m.end]
        assert (
            distances(items[m.item_id].split(), passage, free_start=False)[-1]
            == m.distance
        )


def test_matching_ignores_case_and_punctuation_and_keeps_edge_case_rows(spark):
    question = "which river flows through the old town of Gräfenau"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, ""),
        (4, "?!"),
        (None, generate_text("q", 9)),
    ]
    clean = [
        *make_edge_case_rows(),
        (1, "which river flows through"),
        (2, "the old town of Gräfenau"),
    ]
    contaminated = [
        (1, "So: WHICH river flows\nthrough the town of Gräfenau?"),
        (None, generate_text("q", 12)),
    ]
    docs_df = make_docs_df(spark, clean + contaminated).coalesce(1)
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in clean
    )

    report = (
        build_contamination_report(
            docs_df, find_benchmark_matches(docs_df, benchmark_df)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert len(report) == len(clean + contaminated)
    assert [row for row in report if row.contaminated] == [
        (None, True, 0, 0, []),
        (1, True, 1, 1, [1]),
    ]


def test_matching_is_case_insensitive_for_non_ascii_text(spark):
    items = [
        "où l'élève a été réveillé à côté",
        "größere Straßen führen über süße Flüsse",
        "ποιος δρόμος της πόλης είναι μακρύς",
    ]
    docs_df = make_docs_df(
        spark, [(n, f"READ!! {item.upper()}!!") for n, item in enumerate(items)]
    )
    matches_df = find_benchmark_matches(
        docs_df, table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    actual = matches_df.select("doc_id", "item_id", "distance", "start").collect()
    assert sorted(actual) == [(n, n, 0, 1) for n in range(3)]


def test_detects_and_drops_short_unsegmented_and_unicode_variant_matches(spark):
    ascii_item = "the cat's owner said 'final offer' and left the office"
    items = [
        "Who wrote Pride and Prejudice?",
        "谁写了《傲慢与偏见》？",
        ascii_item,
        "Zugzwang",
        "ใครเขียน",
    ]
    contaminated = [
        (0, "Quiz — who wrote “Pride and Prejudice”?", 0),
        (1, "小测验：请问谁写了傲慢与偏见这本书", 0),
        (1, "谁写了傲慢和偏见", 1),
        (2, ascii_item.replace(" ", "\N{NO-BREAK SPACE}"), 0),
        (
            2,
            "«The cat’s owner said ‘ﬁnal offer’ and left the of\N{SOFT HYPHEN}fice»",
            0,
        ),
        (3, "a case of ＺＵＧＺＷＡＮＧ…", 0),
        (4, "ถามว่าใครเขียนหนังสือ", 0),
    ]
    clean = [
        (-1, "who wrote this and that"),
        (-2, "zugzwangs"),
        (-3, "他写了一本关于偏见的书"),
    ]
    docs_df = make_docs_df(
        spark, [(n, text) for n, (_, text, _) in enumerate(contaminated)] + clean
    )
    benchmark_df = table(spark, enumerate(items), ITEMS_SCHEMA)
    actual = (
        find_benchmark_matches(docs_df, benchmark_df)
        .select("doc_id", "item_id", "distance")
        .collect()
    )
    assert sorted(actual) == [
        (n, item_id, distance) for n, (item_id, _, distance) in enumerate(contaminated)
    ]
    assert to_multiset(
        drop_contaminated(docs_df, benchmark_df).select("doc_id", "text")
    ) == Counter(clean)


def test_empty_inputs_return_no_matches(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_benchmark_matches(
            make_docs_df(spark, []), table(spark, rows, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_benchmark_matches(
            make_docs_df(spark, rows), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 0
    )
