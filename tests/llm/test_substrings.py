"""Test substring deduplication against a brute-force index of all word n-grams."""

import random
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest

from ridgeline.llm import buckets, substrings
from ridgeline.llm.corpus import select_text_rows
from ridgeline.llm.substrings import remove_duplicate_substrings, dedup_substrings
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    make_docs_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    spaced_words,
    table,
)

PASSAGE = generate_text("passage", 60)


def brute_force_deduplicate(rows, window):
    def get_ngrams(words):
        return [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]

    ranked_docs = [
        (2**63 if doc_id is None else doc_id, spaced_words(text))
        for doc_id, text in rows
    ]
    min_rank = {}
    for rank, words in sorted(ranked_docs, reverse=True):
        min_rank.update(dict.fromkeys(get_ngrams(words), rank))
    expected = Counter()
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        duplicate_starts = [
            n for n, ngram in enumerate(get_ngrams(words)) if min_rank[ngram] < rank
        ]
        removed_positions = {
            n + offset for n in duplicate_starts for offset in range(window)
        }
        deduped_text = " ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), deduped_text] += 1
    return expected


def run_deduplication(docs_df, **options):
    rows = dedup_substrings(docs_df, **options).toArrow().to_pylist()
    for row in rows:
        assert (
            sum(span["end"] - span["start"] for span in row["removed"])
            == row["n_removed"]
        )
    return Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            " ".join(spaced_words(row["text"])),
        )
        for row in rows
    )


def make_duplicate_heavy_corpus():
    """Build rows where a third share a passage; the rest are near-duplicates or highly repetitive."""
    rng = random.Random(1)
    texts = [
        f"{generate_text(n, 20)} {PASSAGE}\n{generate_text(-n, 5)}" for n in range(120)
    ]
    texts += [
        apply_random_edits(generate_text(f"base{n % 9}", 90), n % 5, rng)
        for n in range(120)
    ]
    texts += [generate_text(n, rng.randrange(60), vocabulary=2) for n in range(100)]
    texts += ["la " * rng.randrange(400) for _ in range(20)]
    rng.shuffle(texts)
    return [*enumerate(texts), (7, PASSAGE.replace(" ", "\t ")), (None, PASSAGE)]


@pytest.mark.parametrize("bucket_words", [6_000, substrings.BUCKET_WORDS])
def test_matches_brute_force_with_and_without_key_splitting(spark, bucket_words):
    rows = (
        make_duplicate_heavy_corpus()
        + make_edge_case_rows()
        + [(9100, generate_text("long", 400))]
    )
    assert run_deduplication(
        make_docs_df(spark, rows), bucket_words=bucket_words
    ) == brute_force_deduplicate(rows, 13)


@pytest.mark.parametrize("window", [1, 4, 50])
def test_multi_hop_routing_matches_brute_force_across_window_sizes(
    spark, monkeypatch, window
):
    monkeypatch.setattr(buckets, "FAN_OUT", 4)
    rows = make_duplicate_heavy_corpus()
    actual = run_deduplication(
        make_docs_df(spark, rows), window=window, bucket_words=2_000
    )
    assert actual == brute_force_deduplicate(rows, window)


def test_handles_skew_from_heavily_repeated_ngrams(either):
    rows = [(n, f"{generate_text(n, 15)} " + "la di " * 400) for n in range(12)]
    docs_df = make_docs_df(either, rows)
    assert run_deduplication(docs_df, bucket_words=600) == brute_force_deduplicate(
        rows, 13
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(
            [(n, generate_text("same", 13)) for n in range(2000)], id="many ids"
        ),
        pytest.param(
            [(7, generate_text("same", 13) + " " * n) for n in range(2000)], id="one id"
        ),
        pytest.param([(7, "la " * (2000 * 64 + 12))], id="one text"),
    ],
)
def test_hot_key_is_distributed_across_buckets(spark, rows):
    texts_df = select_text_rows(make_docs_df(spark, rows))

    def count_rows(bucket: pa.Table) -> pa.Table:
        return pa.table({"n": [len(bucket)]})

    extract_super_kmers = partial(substrings._super_kmers, 13)
    sizes_df = buckets.apply_in_buckets(
        texts_df,
        extract_super_kmers,
        substrings._SUPER_KMER_SCHEMA,
        128,
        count_rows,
        "n long",
    )
    sizes = sizes_df.toArrow()["n"].to_pylist()
    assert sum(sizes) == 2000 and max(sizes) < 200


def test_removal_preserves_whitespace_and_schema_and_drops_emptied_documents(spark):
    rows = [
        (1, PASSAGE, 7),
        (2, f" Dear\treader,\n{PASSAGE}\n\nGood  bye.", 7),
        (3, PASSAGE.upper(), None),
        (4, f"{PASSAGE} ", 7),
        (5, None, None),
        (6, " ".join(PASSAGE.split()[:12]), 7),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, n_chars int")
    deduped_df = remove_duplicate_substrings(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [rows[0], (2, " Dear\treader,\nGood  bye.", 24), rows[2], *rows[4:]]
    assert to_multiset(deduped_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(make_docs_df(spark, [])).count() == 0
