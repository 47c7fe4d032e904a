"""Tests for the attention and unigram models against reference scores and numerical gradients."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from ridgeline.llm import attention, queries, unigrams
from ridgeline.llm.attention import BOUNDARY_ID, Architecture, Network
from ridgeline.llm.language_model import (
    LanguageModel,
    TrainingSchedule,
    score_tokens,
    tokenise,
    train_language_model,
)
from ridgeline.llm.tokens import tokenizer_path
from ridgeline.runtime.scratch import checkpoint
from ridgeline.runtime.session import MAX_BROADCAST_BYTES
from tests.compare import assert_tables_equal, run_sql, to_sorted_tuples
from tests.llm.corpora import (
    make_docs_df,
    lower,
    make_edge_case_rows,
    generate_text,
    spaced_words,
)

TOKENIZER_PATH = tokenizer_path(queries.BYTE_BPE_FILE)
TINY_ARCHITECTURE = Architecture(width=4, window=5, stride=3, branches=3)


@pytest.fixture(
    params=[(np.exp, 1.0), (np.exp2, math.log(2))], ids=["base_e", "base_2"]
)
def either_base(request, monkeypatch):
    """Run the test with both `exp` and `exp2`, since the one selected depends on the CPU."""
    monkeypatch.setattr(attention, "_fastest_power", lambda: request.param)


def make_random_model(vocab_size=20):
    rng = np.random.default_rng(0)
    model = LanguageModel.from_counts(
        TINY_ARCHITECTURE, rng.integers(0, 50, vocab_size), texts=7
    )
    return replace(model, weights=rng.normal(size=len(model.weights)))


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def predict_next_token_probs(model, ids):
    """Return next-token probabilities given `ids` (end of text last), without batching or masking."""
    arch = model.shape
    layers = model.shape.layers(model.weights)
    context_len = arch.window - arch.stride + len(ids) % arch.stride + 1
    context = layers.embedding[
        ([BOUNDARY_ID] * arch.window + list(model.symbol[ids]))[-context_len:]
    ]
    attn_weights = softmax(
        context @ (context[-1] @ layers.query) + layers.distance[:context_len][::-1]
    )
    hidden = np.append(
        1, np.tanh(context[-1] + attn_weights @ context @ layers.value)[1:]
    )
    leaf_probs = [softmax(hidden @ leaf) for leaf in layers.leaf]
    symbol_probs = (softmax(hidden @ layers.branch)[:, None] * leaf_probs).ravel()
    return np.append(
        symbol_probs[model.symbol] * np.exp(model.log_share), symbol_probs[BOUNDARY_ID]
    )


def test_windowed_scores_match_token_by_token_reference(either_base):
    model = make_random_model()
    rng = np.random.default_rng(1)
    sequences = [
        rng.integers(0, 20, length) for length in (0, 1, 2, 3, 4, 0, 6, 17, 5000)
    ]
    expected = []
    for ids in sequences:
        probs = [predict_next_token_probs(model, ids[:n]) for n in range(len(ids) + 1)]
        assert np.sum(probs, 1) == pytest.approx(1)
        expected.append(
            sum(math.log10(p[target]) for p, target in zip(probs, [*ids, -1]))
        )
    actual = model.log10_chances(
        np.array(list(map(len, sequences))), np.concatenate(sequences)
    )
    assert actual == pytest.approx(expected)


def test_backpropagation_matches_numerical_gradients(either_base):
    weights = make_random_model().weights
    windows = TINY_ARCHITECTURE.windows(
        np.array([11, 0, 4]), np.random.default_rng(2).integers(1, 9, 15)
    )

    def compute_loss(params):
        return -Network(TINY_ARCHITECTURE, params).log_chances(windows).sum() / (15 + 3)

    steps = np.eye(len(weights)) * 1e-6
    expected = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in steps
    ]
    assert Network(TINY_ARCHITECTURE, weights).gradient(windows) == pytest.approx(
        expected, abs=1e-7
    )


def test_gradient_accumulation_matches_full_batch_gradient(monkeypatch):
    network = Network(TINY_ARCHITECTURE, make_random_model().weights)
    windows = TINY_ARCHITECTURE.windows(
        np.array([200, 0, 31]), np.random.default_rng(3).integers(1, 9, 231)
    )
    full_batch_gradient = network.gradient(windows)
    monkeypatch.setattr(attention, "_TOKENS_AT_ONCE", 20)
    assert len(windows.runs()) > 10
    assert network.gradient(windows) == pytest.approx(full_batch_gradient)


def test_scores_stay_finite_and_causal_when_weights_cause_overflow(either_base):
    weights = make_random_model().weights.astype(np.float32)
    layers = TINY_ARCHITECTURE.layers(weights)
    for matrix in (layers.query, layers.branch, layers.leaf):
        matrix *= 500
    symbols = np.random.default_rng(4).integers(1, 9, 300)
    altered_symbols = np.append(symbols[:151], 9 - symbols[151:])
    log_probs, altered_log_probs = (
        Network(TINY_ARCHITECTURE, weights)
        .log_chances(TINY_ARCHITECTURE.windows(np.array([300]), sequence))
        .ravel()
        for sequence in (symbols, altered_symbols)
    )
    assert np.isfinite(log_probs).all() and (log_probs <= 0).all()
    assert log_probs[:151] == pytest.approx(altered_log_probs[:151])


def test_preserves_token_ids_wider_than_16_bits(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({str(n): n for n in range(70_000)}, unk_token="0")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(tokenizer_file := str(tmp_path / "numbers.json"))
    tokenised_df = tokenise(make_docs_df(spark, [(1, "7 65536 69999")]), tokenizer_file)
    assert np.frombuffer(tokenised_df.first().ids, "<u4").tolist() == [
        7,
        65_536,
        69_999,
    ]
    model = train_language_model(
        tokenised_df, tokenizer_file, schedule=TrainingSchedule(lessons=1)
    )
    assert score_tokens(tokenised_df, model).first().n_subwords == 3


def generate_copy_task(seed, faithful=True):
    """Generate clauses that end by repeating an earlier word, which requires attention to predict."""
    rng = random.Random(seed)
    colours = ["red", "green", "blue", "black"]
    sources = rng.choices(colours, k=30)
    targets = sources if faithful else rng.sample(sources, len(sources))
    return "".join(
        f" so {source} is just {target}" for source, target in zip(sources, targets)
    )


def test_training_learns_copy_task_and_is_independent_of_partitioning(spark):
    tokenised_df = tokenise(
        make_docs_df(spark, [(n, generate_copy_task(n)) for n in range(1200)]),
        TOKENIZER_PATH,
    )
    options = Architecture(window=8, stride=4), TrainingSchedule(
        lessons=3, shard_tokens=40_000
    )
    model = train_language_model(tokenised_df, TOKENIZER_PATH, *options)
    repartitioned_model = train_language_model(
        tokenised_df.repartition(5), TOKENIZER_PATH, *options
    )
    assert (model.weights == repartitioned_model.weights).all()

    held_out_df = make_docs_df(
        spark,
        [(0, generate_copy_task(-1)), (1, generate_copy_task(-1, faithful=False))],
    )
    copied, shuffled = (
        score_tokens(tokenise(held_out_df, TOKENIZER_PATH), model)
        .orderBy("doc_id")
        .collect()
    )
    # 30 random choices among 4 words score about -18 (log10); without attention there would be 60 choices.
    assert -27 < copied.score < -17 and shuffled.score < copied.score - 15


def test_trains_on_and_scores_edge_case_rows(spark):
    tokenised_df = tokenise(make_docs_df(spark, make_edge_case_rows()), TOKENIZER_PATH)
    model = train_language_model(
        tokenised_df, TOKENIZER_PATH, schedule=TrainingSchedule(lessons=2, steps=20)
    )
    scored_rows = score_tokens(tokenised_df, model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    scores = {row.doc_id: row.score for row in scored_rows}
    assert (
        scores[9001]
        == scores[9002]
        == pytest.approx(math.log10(predict_next_token_probs(model, [])[-1]))
    )


def test_empty_training_set_yields_uniform_distribution(spark):
    empty_df = tokenise(make_docs_df(spark, []), TOKENIZER_PATH)
    model = train_language_model(
        empty_df, TOKENIZER_PATH, schedule=TrainingSchedule(lessons=1)
    )
    scored_row = score_tokens(
        tokenise(make_docs_df(spark, [(1, "two words")]), TOKENIZER_PATH), model
    ).first()
    assert scored_row.score == pytest.approx(-3 * math.log10(50_257 + 1))
    assert score_tokens(empty_df, model).count() == 0


@pytest.mark.parametrize("broadcast_bytes", [0, 4000, 2**25])
def test_unigram_scores_match_laplace_smoothing_formula(spark, broadcast_bytes):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES, broadcast_bytes)
    rows = [
        (n, generate_text(n, n, 3 * n + 1).title()) for n in range(60)
    ] + make_edge_case_rows()
    doc_tokens = [(doc_id, [*spaced_words(lower(text)), None]) for doc_id, text in rows]
    frequencies = Counter(token for _, tokens in doc_tokens[::2] for token in tokens)
    total = frequencies.total() + len(frequencies) + 1
    expected = [
        (
            doc_id,
            len(tokens),
            sum(map(bool, counts)),
            sum(math.log10((c + 1) / total) for c in counts),
        )
        for doc_id, tokens in doc_tokens
        for counts in [[frequencies[token] for token in tokens]]
    ]
    counts = unigrams.count_words(make_docs_df(session, rows[::2]))
    actual_df = unigrams.score_words(make_docs_df(session, rows), counts).drop(
        "text_key"
    )
    assert_tables_equal(actual_df, session.createDataFrame(expected, actual_df.schema))
    assert (counts.tokens, counts.distinct_tokens) == (
        frequencies.total(),
        len(frequencies),
    )


def test_empty_training_set_leaves_all_words_out_of_vocabulary(spark):
    counts = unigrams.count_words(make_docs_df(spark, []))
    actual_df = unigrams.score_words(make_docs_df(spark, [(1, "a b")]), counts).drop(
        "text_key"
    )
    assert to_sorted_tuples(actual_df) == [(1, 3, 0, 0.0)]
    assert unigrams.score_words(make_docs_df(spark, []), counts).count() == 0


def test_query_matches_sql_and_excludes_held_out_fold_from_training(
    spark, sample_dir, tmp_path
):
    scores_df = checkpoint(queries.language_model_scores(spark, sample_dir))
    sql = (Path(queries.__file__).parent / "sql" / "word_count_scores.sql").read_text()
    assert_tables_equal(
        scores_df.drop("score", "n_subwords"), run_sql(sample_dir, sql, ["documents"])
    )
    score_per_subword = (
        scores_df.where("held_out")
        .selectExpr("sum(score) / sum(n_subwords)")
        .first()[0]
    )
    # A subword unigram baseline scores about -2.5.
    assert score_per_subword > -2.0

    sample_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in sample_pdf["doc_id"]
    ]
    sample_pdf.loc[is_held_out, "text"] = "something else"
    sample_pdf.to_parquet(tmp_path / "documents.parquet")
    before, after = (
        df.where("NOT held_out").orderBy("doc_id").toPandas()["score"].tolist()
        for df in (scores_df, queries.language_model_scores(spark, str(tmp_path)))
    )
    assert after == pytest.approx(before)
