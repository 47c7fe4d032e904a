"""Detect license notices with an exact set-similarity join between text blocks and templates.

Words are ranked by corpus frequency, rarest first. A block that meets a template's threshold has one
of the template's rarest words (prefix filter), enough words from the vocabulary of all templates
(length filter), and enough of them ranked at or after the first shared word (positional filter). Only
blocks that pass all three are verified. The filters are those of Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", 2008, applied to containment. Templates are indexed
by prefix, so a batch of texts is checked only against templates whose rarest words occur in it.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm import arrays
from ridgeline.llm.corpus import apply_text_udf, select_text_rows
from ridgeline.llm.words import ALPHANUMERIC, TokenizedTexts

_CELLS_AT_ONCE = 2**20
_SCAN_SCHEMA = (
    "n_words long, matches array<struct<"
    "template: long, label: string, start: long, end: long, containment: double>>"
)


@dataclass(frozen=True)
class LicenseTemplate:
    """License text to search for, and the `label` assigned to its matches."""

    label: str
    text: str
    threshold: float = 1.0
    """The minimum fraction of the template's distinct words that a block must contain."""
    ordered: bool = False
    """Whether the block must also match the template's exact word sequence."""

    def words(self) -> pa.StringArray:
        """Return the template's words, tokenised and lower-cased the same way as documents."""
        return TokenizedTexts(pa.array([self.text]), ALPHANUMERIC, lower=True).strings()

    def block_words(self) -> int:
        """Return the block length in words. A lower threshold allows more non-template words."""
        return math.ceil(len(self.words()) / Fraction(str(self.threshold)))

    def needed_words(self) -> int:
        """Return the minimum number of distinct template words that a block must contain."""
        return math.ceil(len(self.words().unique()) * Fraction(str(self.threshold)))


# Key phrases that require an exact match.
PHRASES = (
    LicenseTemplate("cc-by", "cc by", ordered=True),
    LicenseTemplate("gpl", "general public license", ordered=True),
    LicenseTemplate("reserved", "all rights reserved", ordered=True),
)

# Spelling variants of the conditions that Creative Commons adds to "Attribution".
_CONDITIONS = {
    "nc": ("noncommercial", "non-commercial"),
    "nd": ("noderivatives", "noderivs", "no derivatives", "no derivative works"),
    "sa": ("sharealike", "share alike"),
}
_RESTRICTED_CC_TEMPLATES = tuple(
    LicenseTemplate(f"cc-by-{variant}", name, ordered=True)
    for variant in ("nc", "nd", "sa", "nc-nd", "nc-sa")
    for name in (
        f"cc by-{variant}",
        *map(
            " ".join,
            product(["attribution"], *map(_CONDITIONS.get, variant.split("-"))),
        ),
    )
)

# Common license names (exact match) and sentences from their standard notices (fuzzy match).
NOTICES = (
    LicenseTemplate("agpl", "gnu affero general public license", ordered=True),
    LicenseTemplate("apache-2.0", "apache license 2.0", ordered=True),
    LicenseTemplate("apache-2.0", "apache license, version 2.0", ordered=True),
    LicenseTemplate(
        "apache-2.0", "licensed under the apache license, version 2.0", 0.9
    ),
    LicenseTemplate(
        "bsd",
        "redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        0.8,
    ),
    LicenseTemplate("cc-by", "creative commons attribution", ordered=True),
    *_RESTRICTED_CC_TEMPLATES,
    LicenseTemplate("cc0", "cc0 1.0 universal", ordered=True),
    LicenseTemplate(
        "gpl",
        "this program is free software: you can redistribute it and/or modify it under the terms"
        " of the gnu general public license",
        0.8,
    ),
    LicenseTemplate("lgpl", "gnu lesser general public license", ordered=True),
    LicenseTemplate("mit", "mit license", ordered=True),
    LicenseTemplate(
        "mit",
        "permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        0.8,
    ),
    LicenseTemplate("mpl", "mozilla public license", ordered=True),
    LicenseTemplate(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        0.8,
    ),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = PHRASES + NOTICES
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and `matches`, the blocks that match a template.

    Words are runs of letters and digits, with A-Z lower-cased. A block starts at any word of its
    template and spans the template's `block_words`, or up to the end of the text; blocks may
    overlap. A match holds the index of its `template` in the list, its `label`, the half-open
    word range from `start` to `end`, and the `containment`. Matches are sorted by start and
    template. A null or empty text has no words and no matches. Each input row produces one output
    row, even with a null or duplicate id; other columns are ignored; empty input stays empty. Only
    the counts of template words are shuffled.
    """
    if not all(len(t.words()) and 0 < t.threshold <= 1 for t in templates):
        raise ValueError("A template has at least one word, and a threshold in (0, 1]")
    if any(t.ordered and t.threshold < 1 for t in templates):
        raise ValueError("An ordered template has the threshold 1")
    texts = select_text_rows(docs)
    vocabulary = _sort_words_by_frequency(texts, templates)
    probes = [_RankedTemplate(template, vocabulary) for template in templates]
    by_prefix = defaultdict(list)
    for template_idx, probe in enumerate(probes):
        for rank in probe.prefix.tolist():
            by_prefix[rank].append(template_idx)
    scan_col = apply_text_udf(
        partial(_scan, vocabulary, probes, by_prefix), _SCAN_SCHEMA
    )
    return texts.select("doc_id", scan_col.alias("scan")).select("doc_id", "scan.*")


def _sort_words_by_frequency(
    texts: DataFrame, templates: Sequence[LicenseTemplate]
) -> pa.StringArray:
    """Return the distinct template words in ascending order of corpus frequency."""
    template_words = sorted(
        {word for template in templates for word in template.words().to_pylist()}
    )
    vocabulary = pa.array(template_words, pa.string())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(template_words), np.int64)
        for batch in arrays.chunked(batches):
            words = TokenizedTexts(batch["text"], ALPHANUMERIC, lower=True)
            vocab_idx = arrays.index_in(words.strings(), vocabulary)
            counts += np.bincount(
                vocab_idx[vocab_idx >= 0], minlength=len(template_words)
            )
        yield pa.record_batch({"word": vocabulary, "uses": counts})

    counts_df = texts.select("text").mapInArrow(
        count_partition, "word string, uses long"
    )
    frequencies = dict(counts_df.groupBy("word").agg(F.sum("uses")).collect())
    return pa.array(
        sorted(template_words, key=lambda word: frequencies.get(word, 0)), pa.string()
    )


class _WordOccurrences:
    """An inverted index of template words in a batch of texts.

    `ranks` holds each word's rank, or -1 if it is out of vocabulary. `known` holds the positions
    of the in-vocabulary words.
    """

    def __init__(self, words: TokenizedTexts, vocabulary: pa.StringArray):
        self.ranks = arrays.index_in(words.strings(), vocabulary)
        self.known = np.flatnonzero(self.ranks >= 0)
        self.counts = np.bincount(self.ranks[self.known], minlength=len(vocabulary))
        self._by_rank = self.known[np.argsort(self.ranks[self.known], kind="stable")]
        self._bounds = arrays.run_offsets(self.counts)

    def of(self, rank: int) -> np.ndarray:
        """Return the sorted positions of the word with the given rank."""
        return self._by_rank[self._bounds[rank] : self._bounds[rank + 1]]


class _RankedTemplate:
    """A template with its words encoded as global frequency ranks."""

    def __init__(self, template: LicenseTemplate, vocabulary: pa.StringArray):
        self.label = template.label
        self._ordered = template.ordered
        self._width = template.block_words()
        self._needed = template.needed_words()
        self._sequence = arrays.index_in(template.words(), vocabulary)
        self._ranks = np.unique(self._sequence)
        self.prefix = self._ranks[: len(self._ranks) - self._needed + 1]

    def blocks(
        self, words: TokenizedTexts, occurrences: _WordOccurrences
    ) -> Iterator[np.ndarray]:
        """Yield batches of matching blocks as (start, end, containment) rows."""
        (starts, ends, min_rank), ranks, in_vocab_positions = (
            self._candidates(words, occurrences),
            occurrences.ranks,
            occurrences.known,
        )
        length_mask = (
            np.searchsorted(in_vocab_positions, ends)
            - np.searchsorted(in_vocab_positions, starts)
            >= self._needed
        )
        candidates = np.flatnonzero(length_mask)
        for chunk in np.array_split(
            candidates, len(candidates) * self._width // _CELLS_AT_ONCE + 1
        ):
            positions = starts[chunk, None] + np.arange(self._width)
            block_ranks = np.where(
                positions < ends[chunk, None],
                ranks[np.minimum(positions, len(ranks) - 1)],
                -1,
            )
            positional_mask = (block_ranks >= min_rank[chunk, None]).sum(
                1
            ) >= self._needed
            chunk, block_ranks = chunk[positional_mask], block_ranks[positional_mask]
            overlap = sum((block_ranks == rank).any(1) for rank in self._ranks)
            is_match = (
                (block_ranks == self._sequence).all(1)
                if self._ordered
                else overlap >= self._needed
            )
            yield np.column_stack(
                [starts[chunk], ends[chunk], overlap / len(self._ranks)]
            )[is_match]

    def _candidates(
        self, words: TokenizedTexts, occurrences: _WordOccurrences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and lowest prefix rank of each block that passes the prefix filter."""
        starts = np.sort(np.concatenate([occurrences.of(rank) for rank in self._ranks]))
        ends = np.minimum(starts + self._width, words.first[words.text[starts] + 1])
        min_rank = np.full(len(starts), -1)
        for rank in self.prefix[::-1]:
            block_ranges = (
                np.searchsorted(bounds, occurrences.of(rank), "right")
                for bounds in (ends, starts)
            )
            min_rank[arrays.covered(*block_ranges, len(starts))] = rank
        return starts[min_rank >= 0], ends[min_rank >= 0], min_rank[min_rank >= 0]


def _scan(
    vocabulary: pa.StringArray,
    probes: Sequence[_RankedTemplate],
    by_prefix: Mapping[int, list[int]],
    texts: pa.Array,
) -> pa.StructArray:
    words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
    occurrences = _WordOccurrences(words, vocabulary)
    candidate_templates = {
        idx
        for rank in np.flatnonzero(occurrences.counts).tolist()
        for idx in by_prefix.get(rank, ())
    }
    match_chunks = [
        np.insert(blocks, 0, candidate_idx, axis=1)
        for candidate_idx in sorted(candidate_templates)
        for blocks in probes[candidate_idx].blocks(words, occurrences)
    ]
    match_rows = np.concatenate([np.zeros((0, 4)), *match_chunks])
    match_rows = match_rows[np.argsort(match_rows[:, 1], kind="stable")]
    template_idx, start, end = match_rows[:, :3].astype(np.int64).T
    matches = arrays.records(
        template=template_idx,
        label=pa.array([probe.label for probe in probes], pa.string()).take(
            template_idx
        ),
        start=words.place(start),
        end=words.place(start) + end - start,
        containment=match_rows[:, 3],
    )
    matches_per_doc = np.bincount(words.text[start], minlength=len(texts))
    return arrays.records(
        n_words=words.counts, matches=arrays.build_list_array(matches_per_doc, matches)
    )
