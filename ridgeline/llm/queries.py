"""Queries that run each operator with its production settings on the tables in a data directory.

The results are flat reports with digests in place of texts and token ids. Call the operators
directly to get the texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from ridgeline.llm import (
    alignment,
    chat,
    decontamination,
    language_model,
    licenses,
    neighbours,
    quality,
    spelling,
    toxicity,
    unigrams,
    urls,
)
from ridgeline.llm.corpus import ROW_KEY, documents, in_fold, read_table, materialise
from ridgeline.llm.jaccard import cluster_near_duplicates
from ridgeline.llm.packing import pack_documents
from ridgeline.llm.substrings import dedup_substrings
from ridgeline.llm.tokens import tokenizer_path
from ridgeline.operators.columns import alias_columns
from ridgeline.operators.joins import lookup_join
from ridgeline.runtime.scratch import checkpoint, fresh_folder

DECISION_THRESHOLD = 0.7
BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
END_ID = 1
MIN_VARIANT_LENGTH = 6

# Folds whose labels or texts are held out for evaluation, as (remainder, divisor).
TOXICITY_TEST_FOLD = (1, 3)
QUALITY_TEST_FOLD = (2, 4)
LANGUAGE_TEST_FOLD = (2, 7)

SITE_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels in `data_dir`, excluding the test fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_TEST_FOLD))
    return toxicity.train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic span offsets, formatted as "start-end"."""
    scored = toxicity.score_toxicity(
        documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    offsets = transform(
        "spans", lambda span: concat_ws("-", span["start"], span["end"])
    )
    return scored.select(
        *_prediction_columns(TOXICITY_TEST_FOLD),
        array_join(offsets, ",").alias("span_offsets"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training outside the test fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_TEST_FOLD))
    doc_stats = checkpoint(
        quality.compute_document_statistics(documents(spark, data_dir))
    )
    scored = quality.score_quality(
        doc_stats, quality.train_quality_model(doc_stats, labels)
    )
    return scored.select(*_prediction_columns(QUALITY_TEST_FOLD))


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each piece's token ids and their CRC."""
    pieces = pack_documents(docs, tokenizer_path(BYTE_BPE_FILE), END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_training_documents(documents(spark, data_dir)).drop("ids")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's key phrase (base) matches, license labels and maximum containment."""

    def format_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(col(matches_col)["label"])), ",")

    phrase_matches = F.filter(
        "matches", lambda match: match["template"] < len(licenses.PHRASES)
    )
    scanned = licenses.scan_licenses(documents(spark, data_dir)).withColumn(
        "base", phrase_matches
    )
    summary = alias_columns(
        n_base=size("base").cast("long"),
        first_word=array_min("base.start"),
        last_word=array_max("base.start"),
        base_labels=format_labels("base"),
        labels=format_labels("matches"),
        score=coalesce(array_max("matches.containment"), lit(0.0)),
    )
    return scanned.select("doc_id", "n_words", *summary)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each with an id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return neighbours.search_index(neighbours.build_index(vectors), queries)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by substring deduplication and hash the rest."""
    # Skip single spaces, by far the most common separator, to avoid needless replacements.
    normalised_text = trim(regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return dedup_substrings(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, if any, and how closely they match."""
    docs = documents(spark, data_dir)
    matches = decontamination.find_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    report = decontamination.build_contamination_report(docs, matches)
    return report.withColumn(
        "item_ids", array_join(col("item_ids").cast("array<string>"), ",")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return cluster_near_duplicates(
        documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations, parse them back and return the round-trip digests for each."""
    return chat.compute_round_trip_digests(chat.format_conversations(turns))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its site `rule`, falling back to host keywords and then to "allow"."""
    rules = urls.create_rule_table(spark, SITE_RULES + urls.KEYWORD_RULES)
    classified = urls.classify_urls(read_table(spark, data_dir, "pages"), rules)
    pattern = col("pattern")
    rule = when(pattern.isin([site for site, _ in SITE_RULES]), pattern).alias("rule")
    return classified.select("page_id", "host", "path", rule, "verdict", "pattern")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' output for each document and report how common its token pairs are."""
    tokenizer_files = map(tokenizer_path, (BYTE_BPE_FILE, SENTENCEPIECE_FILE))
    folder = fresh_folder(spark, "alignment")
    aligned = materialise(
        alignment.align_tokens(documents(spark, data_dir), *tokenizer_files),
        f"{folder}/texts",
    )
    pair_counts = materialise(alignment.count_token_pairs(aligned), f"{folder}/pairs")
    return alignment.summarise_alignments(aligned, pair_counts)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a unigram model and an attention model.

    Both models are trained on the documents outside the test fold.
    """
    docs = documents(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_TEST_FOLD)
    word_counts = unigrams.count_words(docs.filter(~is_held_out))
    unigram_scores = unigrams.score_words(docs, word_counts)

    tokenizer_file = tokenizer_path(BYTE_BPE_FILE)
    tokenised = language_model.tokenise(docs, tokenizer_file)
    model = language_model.train_language_model(
        tokenised.filter(~is_held_out), tokenizer_file
    )
    model_scores = language_model.score_tokens(tokenised, model).dropDuplicates(ROW_KEY)
    return lookup_join(unigram_scores, model_scores, ROW_KEY).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(word_counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )


def find_spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Find the canonical spelling of each word with at least six letters and five occurrences."""
    return spelling.group_variants(spelling.vocabulary(occurrences, MIN_VARIANT_LENGTH))


def _prediction_columns(test_fold: tuple[int, int]) -> list[Column]:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return alias_columns(
        doc_id="doc_id",
        held_out=in_fold(*test_fold),
        score="score",
        predicted=predicted,
    )
