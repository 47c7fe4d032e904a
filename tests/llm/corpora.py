"""Builders for small test corpora. All words, labels and conversations are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Row = tuple[int | None, str | None]

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row text_key score spans cut set node label bucket start words statistics unwanted ids shard"
    " state error one segment host path address pattern token rank dimension _salt"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Build a DataFrame from `rows`, adding a column for each conflicting name not in the schema."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_cols = {
        name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in schema.names
    }
    return spark.createDataFrame(arrow_table).withColumns(extra_cols)


def make_docs_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows."""
    return table(spark, rows, "doc_id long, text string")


def generate_text(seed: object, num_words: int, vocabulary: int = 50_000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply random word substitutions, insertions and deletions to `text`."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) or 1)
        new_word = f"x{rng.randrange(10**6)}"
        words[pos : pos + 1] = rng.choice(
            [[new_word], [new_word, *words[pos : pos + 1]], []]
        )
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Return rows with null, empty, huge or non-ASCII texts and null, extreme or duplicate ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "ONE\n"),
        (9006, "Ünï\u00a0çödé 瓦片 🌱 \x00 É é " * 9),
        (9007, "y" * 1_200_000),
        (9008, generate_text("long", 170_000)),
        (9009, generate_text("twice", 30)),
        (9009, generate_text("twice", 30)),
        (None, generate_text("nameless", 30)),
        (None, None),
        (-(2**63), generate_text("first", 30)),
    ]


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWER)


def spaced_words(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    """Lowercase A-Z and extract runs of ASCII letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def to_multiset(df: DataFrame) -> Counter:
    """Collect a flat DataFrame into a multiset of row tuples for order-independent comparison."""
    return Counter(zip(*(column.to_pylist() for column in df.toArrow().columns)))
