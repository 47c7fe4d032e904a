"""Test spelling variant detection against an all-pairs comparison, on synthetic words and typos."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from ridgeline.llm import queries, spelling
from ridgeline.llm.spelling import group_variants, extract_words, find_one_edit_pairs
from tests.llm.corpora import (
    to_multiset,
    make_docs_df,
    lower,
    make_edge_case_rows,
    table,
)

WORD_COUNTS_SCHEMA = "word string, n long"


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    deletion_positions = range(len(longer)) if len(longer) == len(shorter) + 1 else []
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in deletion_positions
    )


def brute_force_corrections(counts):
    neighbours = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        corrections[word] = (
            best if candidates and counts[best] >= 5 * counts[word] else None
        )

    def find_root(word):
        return word if corrections[word] is None else find_root(corrections[word])

    return Counter(
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    )


def make_dense_word_counts():
    rng = random.Random(0)
    spellings = [
        "".join(rng.choices("aaabbé🌱￮", k=rng.randrange(11))) for _ in range(700)
    ]
    edits = product(spellings[:60], (0, 4, 9), (0, 1))
    spellings += [
        f"{word[:pos]}b{word[pos + n_replaced :]}" for word, pos, n_replaced in edits
    ]
    return {word: 5 ** rng.randrange(6) for word in spellings}


@pytest.mark.parametrize(
    ("session", "crowd"), [("spark", 10**6), ("spark", 1), ("strained", 12)]
)
def test_groups_match_brute_force_across_block_size_limits(request, session, crowd):
    counts = make_dense_word_counts()
    words_df = table(
        request.getfixturevalue(session), counts.items(), WORD_COUNTS_SCHEMA
    )
    assert to_multiset(
        group_variants(words_df, crowd=crowd)
    ) == brute_force_corrections(counts)


def test_corrections_resolve_to_root_and_break_ties_alphabetically(spark):
    rows = [
        ("recieve", 5),
        ("receve", 5),
        ("receive", 20),
        ("receive", 5),
        ("recede", 25),
    ]
    rows += [
        ("received", 125),
        ("deceived", 624),
        (None, 9),
        ("receiver", None),
        ("receives", 0),
    ]
    assert sorted(group_variants(table(spark, rows, WORD_COUNTS_SCHEMA)).collect()) == [
        ("deceived", None, "deceived", 624, 1, None),
        ("recede", None, "recede", 25, 1, None),
        ("receive", "received", "received", 25, 2, 125),
        ("received", None, "received", 125, 2, None),
        ("receve", "recede", "recede", 5, 3, 25),
        ("recieve", None, "recieve", 5, 1, None),
    ]


def test_very_long_words_are_compared_without_truncation(spark):
    half = "ab" * 150_000
    rows = [(f"{half}{middle}{half}", 1) for middle in ("", "é", "x", "xy")]
    pairs = find_one_edit_pairs(table(spark, rows, WORD_COUNTS_SCHEMA)).collect()
    middles = sorted((row.word.strip("ab"), row.other.strip("ab")) for row in pairs)
    assert middles == [("", "x"), ("", "é"), ("x", "xy"), ("x", "é")]


def test_block_size_is_bounded_for_words_with_common_suffix(spark, monkeypatch):
    max_block_sizes = []
    original_verify = spelling._verified

    def verify_spy(signatures_df):
        max_block_sizes.append(
            signatures_df.groupBy("signature").count().agg({"count": "max"}).first()[0]
            or 0
        )
        return original_verify(signatures_df)

    monkeypatch.setattr(spelling, "_verified", verify_spy)
    rows = [
        ("".join(letters) + "ations", 1) for letters in product("bcdfghkl", repeat=4)
    ]
    assert (
        find_one_edit_pairs(table(spark, rows, WORD_COUNTS_SCHEMA)).count()
        == len(rows) * 4 * 7 // 2
    )
    assert max(max_block_sizes) <= 100


def test_word_extraction_and_counts_handle_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        *[(1, "Élégance, ÉLÉGANCE×ELEGANCE2elegance_Elegant")] * 25,
    ]
    rows += [(2, "elegace œuvres " * 5), (3, "elegances " * 4)]
    tokens = [
        (n, word)
        for n, text in rows
        for word in re.findall("[a-z\xc0-\xff]+", lower(text))
    ]
    words_df = extract_words(make_docs_df(spark, rows))
    assert to_multiset(words_df) == Counter(tokens)
    counts = Counter(word for _, word in tokens)
    eligible_counts = {
        word: n for word, n in counts.items() if n >= 5 and len(word) >= 6
    }
    assert to_multiset(
        queries.find_spelling_variants(words_df)
    ) == brute_force_corrections(eligible_counts)


def test_empty_input_returns_no_rows_and_invalid_ratio_raises(spark):
    assert (
        queries.find_spelling_variants(extract_words(make_docs_df(spark, []))).count()
        == 0
    )
    with pytest.raises(ValueError, match="ratio"):
        group_variants(table(spark, [], WORD_COUNTS_SCHEMA), ratio=1)
