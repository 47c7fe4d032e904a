"""Score texts with a causal self-attention model over subword ids, trained on the corpus itself.

Training runs for one epoch. Documents are hash-partitioned into a few rounds, and each round into
shards. All shards in a round start from the same weights and train independently, and their averaged
weights initialise the next round (McDonald, Hall and Mann, "Distributed training strategies for the
structured perceptron", 2010). Only weights and one count per id are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from tokenizers import Tokenizer

from ridgeline.llm import arrays
from ridgeline.llm.attention import BOUNDARY_ID, Architecture, Network
from ridgeline.llm.corpus import ROW_KEY, materialise, select_text_rows
from ridgeline.llm.tokens import Encoder, pack_ids, unpack_ids
from ridgeline.runtime.scratch import fresh_folder
from ridgeline.runtime.session import shuffle_partitions

# Number of hash partitions (`lot`) for tokenised rows, so each training round reads only its own.
_LOTS = 12
_SHARDS_PER_TASK = 32

# Fraction of the network's symbols that are each dedicated to a single frequent id.
_OWN_SYMBOLS = 0.875

# Weights are summed in fixed point at this resolution, so the sum is order-independent.
_QUANTUM = 2.0**-24


@dataclass(frozen=True)
class TrainingSchedule:
    """How the epoch is split into rounds (`lessons`), shards and steps. No setting drops tokens."""

    lessons: int = 6
    shard_tokens: int = 2**20
    steps: int = 256
    """The number of mini-batches per shard."""
    rate: float = 0.02
    """The initial learning rate, which decays linearly to 0 by the end of the last round."""

    def __post_init__(self) -> None:
        if min(self.lessons, self.shard_tokens, self.steps) < 1 or _LOTS % self.lessons:
            raise ValueError(
                f"All sizes are positive, and the number of lessons divides {_LOTS}"
            )

    def rates(self) -> np.ndarray:
        """Return the learning rate for each round and step."""
        learning_rates = np.linspace(
            self.rate, 0, self.lessons * self.steps, endpoint=False
        )
        return learning_rates.reshape(self.lessons, self.steps)


@dataclass(frozen=True)
class LanguageModel:
    """A network, plus each subword id's symbol and its log probability given that symbol.

    Frequent ids have a dedicated symbol. Rarer ids share one in proportion to their add-one smoothed
    counts, so the probabilities of all ids and the end-of-text token sum to 1 in any context.
    """

    shape: Architecture
    weights: np.ndarray
    symbol: np.ndarray
    log_share: np.ndarray

    @classmethod
    def from_counts(
        cls, architecture: Architecture, id_counts: np.ndarray, texts: int
    ) -> "LanguageModel":
        """Initialise a unigram model from the count of each id and the number of texts."""
        order = np.argsort(-id_counts, kind="stable")
        n_available = architecture.symbols - 1
        n_dedicated = (
            len(id_counts)
            if len(id_counts) <= n_available
            else int(n_available * _OWN_SYMBOLS)
        )
        rare_counts = id_counts[order[n_dedicated:]] + 1.0
        n_shared = n_available - n_dedicated
        symbol = np.empty(len(id_counts), np.int32)
        symbol[order[:n_dedicated]] = 1 + np.arange(n_dedicated)
        symbol[order[n_dedicated:]] = (
            1
            + n_dedicated
            + (np.cumsum(rare_counts) - rare_counts)
            * n_shared
            // max(rare_counts.sum(), 1)
        )
        symbol_counts = np.bincount(symbol, id_counts + 1, architecture.symbols)
        symbol_counts[BOUNDARY_ID] = texts + 1
        weights = architecture.initial_weights(symbol_counts / symbol_counts.sum())
        return cls(
            architecture,
            weights,
            symbol,
            np.log((id_counts + 1) / symbol_counts[symbol]),
        )

    def log10_chances(self, lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text token."""
        windows = self.shape.windows(lengths, self.symbol.take(ids))
        window_log_probs = (
            Network(self.shape, self.weights).log_chances(windows).sum(1, np.float64)
        )
        window_offsets = arrays.run_offsets(lengths // self.shape.stride + 1)
        symbol_log_probs = arrays.run_sums(window_log_probs, window_offsets, np.float64)
        within_symbol_log_probs = arrays.run_sums(
            self.log_share.take(ids), arrays.run_offsets(lengths), np.float64
        )
        return (symbol_log_probs + within_symbol_log_probs) / math.log(10)


def tokenise(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenise documents into a materialised table of row key, subword `ids` and partition `lot`.

    Ids are little-endian: 16-bit if the vocabulary has at most 65,536 entries, otherwise 32-bit.
    A null or empty text has no ids, and special tokens are neither added nor recognised. Each input
    row produces one output row, regardless of its id and length. Other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    id_dtype = _id_type(Tokenizer.from_file(tokenizer_file).get_vocab_size())
    schema = "doc_id long, text_key int, ids binary"
    tokenised_df = select_text_rows(docs).mapInArrow(
        partial(_tokenise_batches, definition, id_dtype), schema
    )
    bucketed_df = tokenised_df.withColumn("lot", pmod(F.hash(*ROW_KEY), lit(_LOTS)))
    return materialise(
        bucketed_df, fresh_folder(docs.sparkSession, "subwords"), partition_by="lot"
    )


def train_language_model(
    tokenised_df: DataFrame,
    tokenizer_file: str,
    architecture: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> LanguageModel:
    """Train on the full output of `tokenise`, which is read once to count ids and once to train.

    The result is independent of input partitioning and order. Duplicate rows and rows with a null
    id all count. For empty input, all ids and the end-of-text token are equally likely.
    """
    id_counts, n_texts = _count_ids(
        tokenised_df, Tokenizer.from_file(tokenizer_file).get_vocab_size()
    )
    model = LanguageModel.from_counts(architecture, id_counts, n_texts)
    tokens_per_round = (int(id_counts.sum()) + n_texts) / schedule.lessons
    n_shards = max(math.ceil(tokens_per_round / schedule.shard_tokens), 1)
    hashed_df = tokenised_df.withColumn("draw", xxhash64(*ROW_KEY))
    for round_idx, learning_rates in enumerate(schedule.rates()):
        round_df = hashed_df.filter(col("lot") % schedule.lessons == round_idx).select(
            "ids", "draw"
        )
        model = _train_round(
            model, round_df, learning_rates, n_shards, tokens_per_round / n_shards
        )
    return model


def score_tokens(tokenised_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's key, `n_subwords` and `score`, the log10 probability of the whole text.

    Every id and the end-of-text token are scored once, so an empty text is scored on that token
    alone. Each input row produces one output row, empty input stays empty, and there is no shuffle.
    """
    schema = "doc_id long, text_key int, n_subwords long, score double"
    return tokenised_df.select(*ROW_KEY, "ids").mapInArrow(
        partial(_score_batches, model), schema
    )


def _id_type(vocab_size: int) -> np.dtype:
    return np.dtype("<u2" if vocab_size <= 2**16 else "<u4")


def _count_ids(tokenised_df: DataFrame, vocab_size: int) -> tuple[np.ndarray, int]:
    """Return the occurrence count of each id, and the number of texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in arrays.chunked(batches, 4 * arrays.CHUNK_BYTES, "ids"):
            _, ids = unpack_ids(batch["ids"], _id_type(vocab_size))
            counts += np.append(np.bincount(ids, minlength=vocab_size), len(batch))
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "part": counts[counts > 0]}
        )

    counts = _sum_vector_parts(
        tokenised_df.select("ids").mapInArrow(count_partition, "place long, part long"),
        vocab_size + 1,
    )
    return counts[:-1], int(counts[-1])


def _train_round(
    model: LanguageModel,
    round_df: DataFrame,
    learning_rates: np.ndarray,
    n_shards: int,
    avg_shard_tokens: float,
) -> LanguageModel:
    """Train for one round and return the model with its shards' weights averaged by token count."""
    spark = round_df.sparkSession

    def train_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by([("draw", "ascending"), ("ids", "ascending")])
        lengths, ids = unpack_ids(sorted_shard["ids"], _id_type(len(model.symbol)))
        network = Network(model.shape, model.weights.copy())
        network.learn(
            model.shape.windows(lengths, model.symbol.take(ids)), learning_rates
        )
        relative_size = (len(ids) + len(lengths)) / avg_shard_tokens
        quantised = np.rint(
            np.append(network.weights, 1.0) * relative_size / _QUANTUM
        ).astype(np.int64)
        arrays.release_memory()
        return pa.table({"place": np.arange(len(quantised)), "part": quantised})

    n_partitions = max(
        min(n_shards, shuffle_partitions(spark)), math.ceil(n_shards / _SHARDS_PER_TASK)
    )
    sharded_df = round_df.withColumn("shard", pmod(F.hash("draw"), lit(n_shards)))
    groups = sharded_df.repartitionById(n_partitions, "shard").groupBy("shard")
    sums = _sum_vector_parts(
        groups.applyInArrow(train_shard, "place long, part long"),
        len(model.weights) + 1,
    )
    return (
        replace(model, weights=(sums[:-1] / sums[-1]).astype(np.float32))
        if sums[-1]
        else model
    )


def _sum_vector_parts(parts_df: DataFrame, size: int) -> np.ndarray:
    """Sum `part` by `place` and collect the result as a dense vector indexed by `place`."""
    sums = parts_df.groupBy("place").agg(F.sum("part").alias("sum")).toArrow()
    vector = np.zeros(size, np.int64)
    vector[sums["place"].to_numpy()] = sums["sum"].to_numpy()
    return vector


def _tokenise_batches(
    definition: Broadcast, kind: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in arrays.chunked(batches, 2 * arrays.CHUNK_BYTES):
        encoder = encoder or Encoder(definition.value, plain_specials=True)
        ids = pack_ids(*encoder.encode(batch["text"]), kind)
        yield batch.select(ROW_KEY).append_column("ids", ids)


def _score_batches(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunked(batches, column="ids"):
        lengths, ids = unpack_ids(batch["ids"], _id_type(len(model.symbol)))
        score_columns = {
            "n_subwords": lengths,
            "score": model.log10_chances(lengths, ids),
        }
        yield pa.record_batch(
            {**{name: batch[name] for name in ROW_KEY}, **score_columns}
        )
