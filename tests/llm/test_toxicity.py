"""Test the CRF against brute-force enumeration, and toxicity scoring on synthetic insults."""

import random
import re
from collections import Counter
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from ridgeline.llm import crf, toxicity
from ridgeline.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    make_docs_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
)

INSULTS = ["grox", "blörk", "snivvet", "dunderwump"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("length", [1, 2, 3, 8, 11])
@pytest.mark.parametrize("cohesion", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(length, cohesion):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 3, length)
    is_start = np.append(True, rng.random(length - 1) < 0.3)
    tags = np.array(list(product([0, 1], repeat=length)))
    pairs = tags[:, 1:] * tags[:, :-1] * ~is_start[1:]
    weights = np.exp(tags @ scores + cohesion * pairs.sum(1))
    unary, pairwise = crf.marginals(scores, is_start, cohesion)
    assert unary == pytest.approx(weights @ tags / weights.sum())
    assert pairwise == pytest.approx(weights @ pairs / weights.sum())


def test_marginals_do_not_overflow_on_a_long_sequence():
    scores = np.repeat([80.0, -80.0], 100_000)
    unary, _ = crf.marginals(scores, np.arange(len(scores)) == 0, 8.0)
    assert np.allclose(unary, scores > 0, atol=1e-6)


def test_crf_learns_to_tag_ambiguous_token_from_context():
    neutral, toxic, ambiguous = range(3)
    tokens = np.array([neutral, ambiguous, neutral, toxic, ambiguous, neutral] * 50)
    tags = np.array([0, 0, 0, 1, 1, 0] * 50, bool)
    is_start = np.arange(300) % 6 == 0
    weights, bias, cohesion = crf.fit(tokens[None], is_start, tags, penalty=0.05)
    assert cohesion > 1
    assert (
        (crf.marginals(weights[tokens] + bias, is_start, cohesion)[0] > 0.5) == tags
    ).all()


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for n in range(400):
        words = generate_text(n, rng.randint(20, 200), vocabulary=3000).split()
        for _ in range(3 if n % 5 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((n, " ".join(words)))
    toxic_text = f"{generate_text('rant', 60)} grox blörk"
    near_duplicates = [
        (1000 + n, apply_random_edits(toxic_text, 1, rng)) for n in range(40)
    ]
    labels = [(n, int(n % 5 == 0 or n >= 1000)) for n, _ in rows + near_duplicates]
    labels += [(0, 0), (1, None), (None, 1), (9001, 0), (9009, 0), (77777, 1)]
    docs_df = make_docs_df(spark, rows + near_duplicates + make_edge_case_rows())
    return train_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))


def test_toxic_spans_use_code_point_offsets(spark, model):
    text = f"Ünï 🌱 {generate_text('a', 30, 3000)}, BLÖRK grox! {generate_text('b', 30, 3000)} snivvet"
    actual = score_toxicity(
        make_docs_df(spark, [(0, "瓦片"), (1, text)]).coalesce(1), model
    ).collect()[1]
    assert actual.score > 0.9
    assert [text[span.start : span.end] for span in actual.spans] == [
        "BLÖRK grox",
        "snivvet",
    ]


@pytest.mark.parametrize(
    "text", ["w1 Grox, snivvet w2 dunderwumps; w4 é blörk", "w5 w6", "grox"]
)
def test_score_and_spans_match_brute_force_enumeration(model, text):
    tagger = model.tagger
    words = list(re.finditer(r"\w+", text.lower()))
    weights = dict(zip(tagger.features.to_pylist(), tagger.weights))
    features = [[word[0], *(f"{n}:{word[0][:n]}" for n in (3, 5, 7))] for word in words]
    scores = [
        tagger.bias + sum(weights.get(name, 0) for name in names) for names in features
    ]
    tags = np.array(list(product([0, 1], repeat=len(words))))
    potentials = np.exp(
        tags @ scores + tagger.cohesion * (tags[:, 1:] * tags[:, :-1]).sum(1)
    )
    marginals = potentials @ tags / potentials.sum()

    toxic_count = marginals[marginals > 0.05].sum()
    log_length = np.log(1 + len(words)) - 5
    log_density = np.log(1 + 100 * toxic_count / len(words))
    doc_features = [
        1,
        log_length,
        np.log(1 + toxic_count),
        1 - np.exp(-toxic_count),
        log_density,
    ]
    runs = [
        list(run)
        for is_toxic, run in groupby(range(len(words)), lambda n: marginals[n] > 0.5)
        if is_toxic
    ]
    spans = [
        (words[r[0]].start(), words[r[-1]].end(), marginals[r].mean()) for r in runs
    ]
    (actual,) = model.judge(pa.array([text])).to_pylist()
    assert actual["score"] == pytest.approx(
        1 / (1 + np.exp(-model.curve @ doc_features))
    )
    assert [tuple(span.values()) for span in actual["spans"]] == list(
        map(pytest.approx, spans)
    )


def test_segment_sampling_returns_all_segments_up_to_limits(spark):
    rows = [(f"{generate_text(n, 79)} grox", 1) for n in range(30)]
    sample_df = spark.createDataFrame(rows, "text string, label int")
    cues = pa.array(["grox"])
    all_segments = toxicity._sample_segments(
        sample_df, cues, {True: 999, False: 999}
    ).to_pylist()
    assert Counter(row["cued"] for row in all_segments) == {True: 30, False: 270}
    capped_segments = toxicity._sample_segments(
        sample_df.coalesce(1), cues, {True: 5, False: 7}
    )
    assert capped_segments.to_pylist() == all_segments[:5] + all_segments[30:37]


def test_detects_insults_at_end_of_very_long_text(spark, model):
    text = f"{generate_text('c', 200_000, 3000)} grox w1 snivvet w2 dunderwump"
    assert (
        len(score_toxicity(make_docs_df(spark, [(1, text)]), model).first().spans) == 3
    )


def test_retains_edge_cases_and_benign_text_from_duplicated_toxic_document(
    spark, model
):
    clean_rows = [*make_edge_case_rows(), (1, generate_text("rant", 60))]
    docs_df = make_docs_df(
        spark, [*clean_rows, (2, "grox w5 snivvet w9 blörk"), (None, "grox grox grox")]
    )
    assert to_multiset(drop_toxic(docs_df, model)) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows
    )
    blank_docs_df = score_toxicity(docs_df, model).filter(
        "doc_id IN (9001, 9002, 9003)"
    )
    assert to_multiset(blank_docs_df.select("score")) == {(0.0,): 3}


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = make_docs_df(spark, [(1, "some words"), (2, "grox")])
    baseline_model = train_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert all(
        0 <= row.score < 0.5
        for row in score_toxicity(docs_df, baseline_model).collect()
    )
    assert score_toxicity(make_docs_df(spark, []), baseline_model).count() == 0
