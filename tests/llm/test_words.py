"""Test the vectorized word tokenizer against regex-based reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgeline.llm import arrays
from ridgeline.llm.words import ALPHANUMERIC, NON_SPACE, TokenizedTexts
from tests.llm.corpora import plain_words, spaced_words

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "a",
    "B",
    "É",
    "-",
    "\x00",
    "\u00a0",
    "🌱",
    "12345678",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_tokens_do_not_cross_text_boundaries(texts):
    sliced = pa.array(["left", *texts, "right"])[1:-1]
    for tokenized, split in [
        (TokenizedTexts(sliced, NON_SPACE), spaced_words),
        (TokenizedTexts(sliced, ALPHANUMERIC, lower=True), plain_words),
    ]:
        assert tokenized.counts.tolist() == [len(split(text)) for text in texts]
        assert tokenized.strings().to_pylist() == [
            word for text in texts for word in split(text)
        ]


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_hashes_map_one_to_one_to_words(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), NON_SPACE)
    words = tokenized.strings().to_pylist()
    hashes = tokenized.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashed_shingles_preserve_set_sizes_and_overlaps(texts, width):
    sizes, hashes = TokenizedTexts(
        pa.array(texts, pa.string()), NON_SPACE
    ).shingle_sets(width)
    hashed_shingles = [set(part) for part in np.split(hashes, np.cumsum(sizes))[:-1]]
    word_shingles = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(spaced_words, texts)
    ]
    assert sizes.tolist() == list(map(len, word_shingles))
    assert [len(a & b) for a in hashed_shingles for b in hashed_shingles] == [
        len(a & b) for a in word_shingles for b in word_shingles
    ]


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["aaaa", "", "b" * 25, "cc", "dd"])
    chunks = [texts[chunk].to_pylist() for chunk in arrays.text_chunks(texts, 10)]
    assert chunks == [["aaaa", "", "b" * 25], ["cc"], ["dd"]]
