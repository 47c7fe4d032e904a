"""Tests for license scanning against brute-force matching of every template on every block."""

import random
from collections import Counter

import pytest

from ridgeline.llm.licenses import NOTICES, PHRASES, LicenseTemplate, scan_licenses
from tests.llm.corpora import (
    make_docs_df,
    apply_random_edits,
    make_edge_case_rows,
    plain_words,
    generate_text,
)


def brute_force_matches(text, templates):
    words, matches = plain_words(text), []
    for template_idx, template in enumerate(templates):
        template_words, block_size = plain_words(template.text), template.block_words()
        for start in (n for n, word in enumerate(words) if word in template_words):
            block = words[start : start + block_size]
            containment = len(set(block) & set(template_words)) / len(
                set(template_words)
            )
            if (
                block == template_words
                if template.ordered
                else containment >= template.threshold
            ):
                matches.append(
                    (
                        template_idx,
                        template.label,
                        start,
                        start + len(block),
                        containment,
                    )
                )
    return len(words), tuple(sorted(matches, key=lambda match: match[2]))


def assert_equals_brute_force(spark, rows, templates):
    results = scan_licenses(make_docs_df(spark, rows).coalesce(2), templates).collect()
    actual = Counter(
        (row.doc_id, row.n_words, tuple(map(tuple, row.matches))) for row in results
    )
    assert actual == Counter(
        (doc_id, *brute_force_matches(text, templates)) for doc_id, text in rows
    )
    return {match.label for row in results for match in row.matches}


def test_scan_matches_brute_force_on_edited_notices_and_edge_cases(spark):
    rng = random.Random(0)
    templates = PHRASES + NOTICES
    texts = [
        f"{generate_text(n, n)} {apply_random_edits(template.text, n, rng).title()}\n{generate_text(-n, n % 3)}"
        for template in templates
        for n in range(7)
    ]
    texts += [
        "all rights",
        "reserved",
        "by cc by CC_BY cc",
        "rights all reserved",
        "cc " * 50_000,
    ]
    labels = assert_equals_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], templates
    )
    assert labels == {template.label for template in templates}


def test_labels_license_variants_and_ignores_scattered_keywords(spark):
    cases = {
        "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by cc-by-nc cc-by-nc-nd",
        "a Creative Commons Attribution-Share Alike license": "cc-by cc-by-sa",
        "Attribution-NoDerivs 3.0 Unported": "cc-by-nd",
        "CC BY-NC-SA": "cc-by cc-by-nc cc-by-nc-sa",
        "Startups may license the MIT patents.": "",
        "The public may license Mozilla fonts.": "",
    }
    results = (
        scan_licenses(make_docs_df(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    labels = [
        " ".join(sorted({match.label for match in row.matches})) for row in results
    ]
    assert labels == list(cases.values())


def test_prefilters_keep_all_matches_when_template_words_are_frequent(spark):
    thresholds = [0.3, 0.5, 0.7, 0.8, 1.0]
    templates = [
        LicenseTemplate(f"t{n}", generate_text(n, 1 + n, 12), thresholds[n % 5])
        for n in range(15)
    ]
    rows = [(n, generate_text(n, n, 20)) for n in range(60)]
    assert len(assert_equals_brute_force(spark, rows, templates)) >= 9


@pytest.mark.parametrize(
    "template",
    [
        LicenseTemplate("t", "..."),
        LicenseTemplate("t", "a", 0),
        LicenseTemplate("t", "a b", 0.5, True),
    ],
)
def test_rejects_invalid_template(spark, template):
    with pytest.raises(ValueError, match="template"):
        scan_licenses(make_docs_df(spark, []), [template])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_docs_df(spark, [])).count() == 0
