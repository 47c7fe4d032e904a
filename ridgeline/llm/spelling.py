"""Grouping of misspelt words by canonical spelling, using only built-in Spark functions.

Words at edit distance 1 are found with the asymmetric signatures of Qin, Wang, Lu, Xiao and Lin,
"Efficient exact edit similarity query processing with the asymmetric signature scheme", 2011. In
each pair, the shorter or equal-length word emits two disjoint chunks, and the other emits all its
positional q-grams of the same length. A single edit leaves one chunk intact and shifts it by at
most one position, so an equi-join finds the candidate pair, which is then verified by edit distance.

A chunk shared by many words, such as the suffix "ing", produces a hot signature. Instead of joining
on that skewed key, the chunk is removed from its words and new signatures are generated from the
remainders in the same way.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    min_by,
    octet_length,
    overlay,
    regexp_extract_all,
    right,
    sequence,
    split,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from ridgeline.llm.corpus import ascii_lower, materialise, select_text_rows
from ridgeline.operators.columns import alias_columns
from ridgeline.operators.joins import lookup_join, measured
from ridgeline.runtime.scratch import checkpoint, fresh_folder, staging_folder

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# Spark's edit distance is quadratic in word length, so longer words use a linear scan instead.
_SHORT_WORD = 1000


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_class: str = LATIN_LETTER
) -> DataFrame:
    """Extract each maximal run of at least `min_length` letters as a `doc_id`, `word` row.

    `letter_class` is a regex character class. Only A-Z are lowercased, and texts are not truncated.
    Null or empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are
    ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"{letter_class}{{{max(min_length, 1)},}}+"), 0
    )
    occurrences = select_text_rows(docs).select(
        "doc_id", explode(matches).alias("word")
    )
    word = col("word")
    return occurrences.withColumn(
        "word", when(word.rlike("[A-Z]"), ascii_lower(word)).otherwise(word)
    )


def vocabulary(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each `word` with at least `min_length` code points and a count `n` >= `min_count`."""
    long_words = occurrences.filter(length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def find_one_edit_pairs(words: DataFrame, crowd: int = 100) -> DataFrame:
    """Find `vocabulary` word pairs that differ by one inserted, deleted or substituted code point.

    Each pair is returned once, as `word`, `n`, `other` and `other_n`. `crowd` is the skew threshold:
    signatures shared by more words are refined before the join. It does not affect the result.
    """
    spark, pair_dfs = words.sparkSession, []
    with staging_folder(spark) as folder:
        pending = _expand_join_roles(words)
        while pending is not None:
            signed = materialise(
                _generate_signatures(pending), f"{folder}/{len(pair_dfs)}"
            )
            joinable, pending = _split_hot_signatures(signed, crowd)
            pair_dfs.append(_verified(joinable))
        return materialise(
            reduce(DataFrame.union, pair_dfs).distinct(), fresh_folder(spark, "near")
        )


def group_variants(words: DataFrame, ratio: float = 5, crowd: int = 100) -> DataFrame:
    """Map each `word` in a table of words and counts `n` to its canonical spelling.

    `form` is the most frequent of the word's `n_near` neighbours at edit distance 1, with ties
    broken by code point order. It is set only if its count `form_n` is at least `ratio` times `n`.
    `root` is the end of the chain of `form` links, or the word itself if it has no `form`.

    Counts for duplicate words are summed. Rows with a null word or a null or non-positive count are
    dropped. Other columns are ignored, and empty input produces empty output.
    """
    if ratio <= 1:
        raise ValueError("A form is commoner than its variant, so the ratio is over 1")
    valid_words = words.filter(col("word").isNotNull() & (col("n") > 0))
    word_counts = valid_words.groupBy("word").agg(F.sum("n").alias("n"))
    words = materialise(word_counts, fresh_folder(words.sparkSession, "vocabulary"))

    pairs = find_one_edit_pairs(words, crowd)
    symmetric_pairs = pairs.union(pairs.select("other", "other_n", "word", "n"))
    most_frequent = min_by("other", struct(-col("other_n"), "other"))
    neighbour_stats = symmetric_pairs.groupBy("word").agg(
        *alias_columns(n_near=count("*"), form=most_frequent, form_n=F.max("other_n"))
    )
    is_variant = col("form_n") >= col("n") * ratio
    with_neighbours = words.join(neighbour_stats.hint("merge"), "word", "left").fillna(
        {"n_near": 0}
    )
    form_columns = {name: when(is_variant, col(name)) for name in ("form", "form_n")}
    with_forms = checkpoint(with_neighbours.withColumns(form_columns))
    with_roots = with_forms.join(
        _resolve_roots(with_forms).hint("merge"), "word", "left"
    )
    root = coalesce("root", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _expand_join_roles(words: DataFrame) -> DataFrame:
    """Expand each word into a chunk row and two q-gram rows, for equal-length and shorter matches.

    `rest` is the part of the word not yet included in the signature, and `extra` is how much longer
    the word is than those it can match.
    """
    roles = [(True, 0), (False, 0), (False, 1)]
    role_structs = array(
        *(struct(*alias_columns(chunked=lit(c), extra=lit(e))) for c, e in roles)
    )
    rows = words.select("word", "n", col("word").alias("rest"), inline(role_structs))
    return rows.withColumn("signature", xxhash64(_chunked_length()))


def _chunked_length() -> Column:
    """Return the length of `rest` on the chunk side of the join, for a row from either side."""
    return length("rest") - col("extra")


def _generate_signatures(rows: DataFrame) -> DataFrame:
    """Emit a signature row per chunk and candidate q-gram, removing that substring from `rest`."""
    size = col("size")
    position = col("position")
    extra = col("extra")
    chunk_starts = array_distinct(array(lit(0), size))
    gram_starts = sequence(lit(0), length("rest") - size)
    grams = (
        rows.withColumn(
            "size", greatest(floor(_chunked_length() / 2).cast("int"), lit(0))
        )
        .withColumn(
            "position",
            explode(when(col("chunked"), chunk_starts).otherwise(gram_starts)),
        )
        .withColumn("start", explode(chunk_starts))
    )
    # A shift requires an edit before the chunk; any remaining length difference requires one after.
    shift = position - col("start")
    within_one_edit = F.abs(shift) + F.abs(extra - shift) <= 1
    signature = xxhash64("signature", "start", substring("rest", position + 1, size))
    remainder = overlay("rest", lit(""), position + 1, size)
    return grams.filter(within_one_edit).select(
        "word",
        "n",
        "chunked",
        "extra",
        *alias_columns(rest=remainder, signature=signature),
    )


def _split_hot_signatures(
    signed: DataFrame, crowd: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those ready to join and those to refine (None if no signature is hot).

    A hot signature with only chunks or only q-grams cannot produce a pair and is dropped. Rows whose
    `rest` is too short for two chunks are always joined, as the alphabet bounds their group size.
    """
    is_splittable = _chunked_length() > 1
    signature_stats = (
        signed.filter(is_splittable)
        .groupBy("signature")
        .agg(
            *alias_columns(rows=count("*"), meets=F.min("chunked") != F.max("chunked"))
        )
    )
    hot_signatures, size_bytes = measured(
        signature_stats.filter(col("rows") > crowd).drop("rows")
    )
    if not size_bytes:
        return signed, None
    flagged = lookup_join(
        signed, hot_signatures, ["signature"], lookup_bytes=size_bytes
    )
    has_both_sides = col("meets")
    return flagged.filter(has_both_sides.isNull() | ~is_splittable), flagged.filter(
        has_both_sides & is_splittable
    )


def _verified(signed: DataFrame) -> DataFrame:
    """Join chunks to q-grams on signature and keep the word pairs at edit distance 1."""
    chunks = signed.filter("chunked").select("signature", "word", "n")
    other_columns = alias_columns(other="word", other_n="n")
    grams = signed.filter("NOT chunked").select("signature", "extra", *other_columns)
    word, other = col("word"), col("other")
    candidates = chunks.join(grams.hint("merge"), "signature")
    ordered_pairs = candidates.filter((col("extra") > 0) | (word < other))
    return ordered_pairs.filter(_one_edit_apart(word, other)).select(
        "word", "n", "other", "other_n"
    )


def _one_edit_apart(word: Column, other: Column) -> Column:
    """Check whether two words are at edit distance 1.

    The words must differ, and `other` must be the same length as `word` or one code point longer.
    """
    char_matches = zip_with(
        split(word, ""), split(other, ""), lambda a, b: a.eqNullSafe(b)
    )
    suffix_length = (length(other) - array_position(char_matches, False)).cast("int")
    short_word_check = when(
        octet_length(other) <= _SHORT_WORD, levenshtein(word, other, 1) == 1
    )
    return short_word_check.otherwise(
        right(word, suffix_length) == right(other, suffix_length)
    )


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Find the `root` of each `word` with a form by pointer jumping, doubling the hops each pass."""
    links = with_forms.select("word", col("form").alias("root")).dropna()
    while True:
        joined = checkpoint(lookup_join(links, links.toDF("root", "further"), ["root"]))
        links = joined.select("word", coalesce("further", "root").alias("root"))
        if joined.filter(col("further").isNotNull()).isEmpty():
            return links
