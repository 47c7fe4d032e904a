"""Tests for sequence packing: lossless token id round trips and placement rules on small inputs."""

import random
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridgeline.llm import tokens
from ridgeline.llm.packing import Packer, assemble_sequences, pack_documents
from tests.llm.corpora import (
    to_multiset,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_CHARS = [*"  \n\n\t\r\x1c\x85\u00a0\u2003'.,-$aZ07éßж瓦🌱\u0301"]
EDGE_CASE_CHARS += ["'s", "'re", "the", "<|endoftext|>"]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_cached_segment_ids_match_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 50_000)
    tokenizer_json = Path(tokens.tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = tokens.Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    for batch_size in (0, 1, 1, 3000, 3000):
        texts = [
            "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(20)))
            for _ in range(batch_size)
        ] or [""]
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        counts, ids = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_bpe_merges_match_reference_tokenizer_for_vocabulary_and_token_pairs():
    tokenizer_json = Path(tokens.tokenizer_path(BYTE_LEVEL_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    encoder = tokens.Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    decoded_tokens = reference.decode_batch(
        [[n] for n in range(reference.get_vocab_size())]
    )
    shuffled = random.Random(0).sample(decoded_tokens, len(decoded_tokens))
    texts = [
        *decoded_tokens,
        *(a + b.strip() for a, b in zip(decoded_tokens, shuffled)),
    ]
    texts += [f"a{chr(n)}b {chr(n)}{chr(n)} 1" for n in range(0x300)]
    expected = reference.encode_batch(texts, add_special_tokens=False)
    assert encoder._merger is not None
    assert encoder.encode(pa.array(texts))[1].tolist() == [
        n for e in expected for n in e.ids
    ]


def test_assigns_piece_by_lowest_cost_rather_than_most_free_space():
    def assign_pieces(attention_cost):
        placements = Packer(20, attention_cost).assign([5, 12, 4, 5, 5])
        return [(length, sequence_id) for _, _, length, sequence_id, _ in placements]

    assert assign_pieces(0.0) == [(12, 0), (5, 1), (5, 1), (5, 1), (4, 0)]
    assert assign_pieces(1.0) == [(12, 0), (5, 1), (5, 1), (5, 1), (4, 1)]


def test_splits_oversized_piece_across_gaps_unless_below_min_cut():
    assert Packer(10, min_cut=3).assign([7, 7, 6])[2:] == [
        (2, 0, 3, 0, 7),
        (2, 3, 3, 1, 7),
    ]
    assert Packer(10, min_cut=4).assign([7, 7, 6])[2:] == [(2, 0, 6, 2, 0)]


@pytest.mark.parametrize("seed", range(20))
def test_placement_matches_brute_force(seed):
    rng = random.Random(seed)
    packer = Packer(32, rng.choice([0, 0.125, 1]), min_cut=rng.randint(1, 6))
    lengths = [rng.randint(1, 32) for _ in range(60)]
    sequences, expected = [[] for _ in range(-(-sum(lengths) // 32))], []
    queue = [(length, piece_id, 0) for piece_id, length in enumerate(lengths)]
    while queue:
        queue.sort(key=lambda entry: (-entry[0], entry[1]))
        length, piece_id, start = queue.pop(0)
        states = [
            (sum(map(packer.cost, s)), n, 32 - sum(s)) for n, s in enumerate(sequences)
        ]
        least_full = min(states, key=lambda state: (-state[2], state))
        _, sequence_id, free_space = min(
            (state for state in states if state[2] >= length), default=least_full
        )
        if free_space < min(length, packer.min_cut):
            sequence_id, free_space, sequences = len(sequences), 32, [*sequences, []]
        if free_space < length:
            queue.append((length - free_space, piece_id, start + free_space))
        expected.append(
            (piece_id, start, min(length, free_space), sequence_id, 32 - free_space)
        )
        sequences[sequence_id].append(min(length, free_space))
    assert packer.assign(lengths) == expected


def test_encoder_returns_same_ids_without_tiktoken(monkeypatch):
    tokenizer_json = Path(tokens.tokenizer_path(BYTE_LEVEL_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    texts = pa.array([generate_text(1, 50), "".join(EDGE_CASE_CHARS)])
    expected = tokens.Encoder(tokenizer_json).encode(texts)[1].tolist()
    monkeypatch.setitem(sys.modules, "tiktoken", None)
    fallback_encoder = tokens.Encoder(tokenizer_json)
    assert (
        fallback_encoder._merger is None
        and fallback_encoder.encode(texts)[1].tolist() == expected
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return [
        (n, generate_text(n, int(rng.lognormvariate(5, 1)))) for n in range(300)
    ] + make_edge_case_rows()


def run_packing(docs_df):
    return pack_documents(
        docs_df,
        tokens.tokenizer_path(BYTE_LEVEL_TOKENIZER),
        end_id=1,
        shard_bytes=200_000,
    )


def test_packs_each_token_once_into_contiguous_nearly_full_sequences(spark, rows):
    pieces = (
        run_packing(make_docs_df(spark, rows))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    reference = Tokenizer.from_file(tokens.tokenizer_path(BYTE_LEVEL_TOKENIZER))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), pos, token) for pos, token in enumerate(ids))

    actual, seq_lengths = Counter(), defaultdict(int)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.offset, piece.length) == (
            seq_lengths[piece.sequence_id],
            len(ids),
        )
        seq_lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(ids, piece.start)
        )
    assert actual == expected
    assert max(seq_lengths.values()) == 2048 and sum(
        seq_lengths.values()
    ) > 0.98 * 2048 * len(seq_lengths)


def test_packing_is_independent_of_partitioning(spark, rows):
    docs_df = make_docs_df(spark, rows)
    assert to_multiset(run_packing(docs_df.coalesce(1))) == to_multiset(
        run_packing(docs_df.repartition(3, "text"))
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def make_piece(sequence_id, offset, *ids):
        return sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes()

    pieces_df = spark.createDataFrame(
        [make_piece(0, 2, 7), make_piece(0, 0, 5, 6), make_piece(1, 0, 8, 9)],
        "sequence_id long, offset long, length long, ids binary",
    )
    sequences = (
        assemble_sequences(pieces_df, 300, Packer(6, 1.0))
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), row.lengths, row.cost)
        for row in sequences
    ] == [
        ([5, 6, 7, 300, 300, 300], [2, 1], 8),
        ([8, 9], [2], 6),
    ]


def test_empty_input_returns_no_rows(spark):
    pieces_df = run_packing(make_docs_df(spark, []))
    assert pieces_df.count() == assemble_sequences(pieces_df, pad_id=0).count() == 0
