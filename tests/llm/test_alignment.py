"""Tests for token alignment against a brute-force reference that maps each byte to its tokens."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridgeline.llm import alignment, queries
from ridgeline.llm.tokens import tokenizer_path
from ridgeline.runtime.scratch import checkpoint
from ridgeline.runtime.session import MAX_BROADCAST_BYTES
from tests.llm.corpora import (
    to_multiset,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
)

TOKENIZER_PATHS = tokenizer_path(queries.BYTE_BPE_FILE), tokenizer_path(
    queries.SENTENCEPIECE_FILE
)
A = Tokenizer.from_file(TOKENIZER_PATHS[0])
B = SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])
A.encode_special_tokens = True

PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
PARTS = [*"   \n\t\0.,'é瓦🌱\xa0\u2003"]
PARTS += ["'s", "the", "Tokenization", "2024", "<|endoftext|>", "<s>"]


@cache
def a_bytes(token):
    return bytes(
        n if n < 256 else NON_PRINTABLE_BYTES[n - 256]
        for n in map(ord, A.id_to_token(token))
    )


@cache
def b_bytes(token):
    piece = B.id_to_piece(token)
    return (
        bytes.fromhex(piece[3:5])
        if B.is_byte(token)
        else piece.replace("▁", " ").encode()
    )


@cache
def links_of(text):
    """Return (group, A position, B position, A id, B id) for each token pair sharing a byte."""
    a_ids = A.encode(f" {text or ''}", add_special_tokens=False).ids
    b_ids = B.encode(text or "")
    token_bytes = [list(map(a_bytes, a_ids)), list(map(b_bytes, b_ids))]
    if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return []
    a_ends, b_ends = (set(accumulate(map(len, side))) for side in token_bytes)
    byte_to_token = [
        [n for n, token in enumerate(side) for _ in token] for side in token_bytes
    ]
    group_ids = accumulate(
        int(pos in a_ends and pos in b_ends) for pos in range(len(byte_to_token[0]))
    )
    return [
        (group, i, j, a_ids[i], b_ids[j])
        for group, i, j in sorted(set(zip(group_ids, *byte_to_token)))
    ]


def brute_force_summaries(rows):
    pair_counts = Counter(
        pair for _, text in rows for pair in {link[3:] for link in links_of(text)}
    )
    max_counts = defaultdict(int)
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)

    def summarise_links(links):
        groups = [list(members) for _, members in groupby(links, lambda link: link[0])]
        group_tokens = [
            [{m[side]: m[side + 2] for m in group} for side in (1, 2)]
            for group in groups
        ]
        serialised = ";".join(
            "|".join(",".join(map(str, s.values())) for s in sides)
            for sides in group_tokens
        )
        return (
            *(len({link[field] for link in links}) for field in (1, 2, 0)),
            len(links),
            sum(pair_counts[link[3:]] == max_counts[link[3]] for link in links),
            sum(pair_counts[link[3:]] for link in links),
            hashlib.sha256(serialised.encode()).hexdigest() if links else "",
        )

    return Counter((doc_id, *summarise_links(links_of(text))) for doc_id, text in rows)


def make_alignment_edge_cases():
    rng = random.Random(0)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(25))) for _ in range(400)]
    return list(
        enumerate([*texts, "a▁b", " ", "<0x41>", generate_text("plain", 500, 40)])
    )


def compute_summaries(docs_df, **options):
    aligned_df = checkpoint(
        alignment.align_tokens(docs_df, *TOKENIZER_PATHS, **options)
    )
    return alignment.summarise_alignments(
        aligned_df, checkpoint(alignment.count_token_pairs(aligned_df))
    )


def test_summaries_match_brute_force_with_edge_cases_and_small_cache(spark):
    rows = (
        make_alignment_edge_cases()
        + make_edge_case_rows()
        + make_alignment_edge_cases()[:50]
    )
    actual_df = compute_summaries(
        make_docs_df(spark, rows).coalesce(1), memo_bytes=40_000
    )
    assert to_multiset(actual_df) == brute_force_summaries(rows)


@pytest.mark.parametrize("broadcast_bytes", [0, 4000])
def test_summaries_match_brute_force_when_pairs_exceed_broadcast_limit(
    spark, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES, broadcast_bytes)
    rows = make_alignment_edge_cases()
    assert to_multiset(
        compute_summaries(make_docs_df(session, rows).coalesce(2))
    ) == brute_force_summaries(rows)


def test_links_match_overlapping_token_pairs(spark):
    rows = make_alignment_edge_cases()
    links_df = alignment.explode_token_links(
        alignment.align_tokens(make_docs_df(spark, rows).coalesce(1), *TOKENIZER_PATHS)
    )
    assert to_multiset(links_df) == Counter(
        (doc_id, *link) for doc_id, text in rows for link in links_of(text)
    )
    assert links_of("a▁b") == [] and len(links_of("<|endoftext|>")) > 1


def test_window_alignments_are_cached(monkeypatch):
    with open(TOKENIZER_PATHS[0], encoding="utf-8") as a_file, open(
        TOKENIZER_PATHS[1], "rb"
    ) as b_file:
        aligner = alignment._Aligner(
            a_file.read(), b_file.read(), alignment.CACHE_BYTES
        )
    cache_misses = []
    compute_alignments = aligner._work_out
    monkeypatch.setattr(
        aligner,
        "_work_out",
        lambda a, b: cache_misses.append(len(a[0])) or compute_alignments(a, b),
    )
    for texts in (["to be or not to be", "not to be"], ["be or bee"]):
        aligner.align(*aligner.tokenise(pa.array(texts)))
    assert cache_misses == [4, 1]


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_summaries(list(zip(sample["doc_id"], sample["text"])))
    links_of.cache_clear()
    assert to_multiset(queries.token_alignments(spark, sample_dir)) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_returns_zero_counts(spark, rows):
    assert to_multiset(compute_summaries(make_docs_df(spark, rows))) == Counter(
        (doc_id, *[0] * 6, "") for doc_id, _ in rows
    )
