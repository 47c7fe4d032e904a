"""Operators for selecting, renaming and transforming multiple columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from ridgeline.functions.values import NULL_MARKERS


def quoted(*steps: str) -> str:
    """Quote a column name or nested field path. Names may contain dots or backticks, as in JSON."""
    return ".".join("`" + step.replace("`", "``") + "`" for step in steps)


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each expression or column name to its keyword argument name."""
    return [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in expressions.items()
    ]


def select_as(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select and rename columns; `aliases` maps each new name to its source column."""
    return project(df, {alias: quoted(source) for alias, source in aliases.items()})


def project(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Select SQL expressions with quoted aliases.

    A SQL string needs only one JVM call, whereas building a Column needs many.
    """
    return df.selectExpr(
        *(f"{sql} AS {quoted(name)}" for name, sql in expressions.items())
    )


def add_prefix(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column name, except those in `keep`."""
    return df.toDF(*(name if name in keep else prefix + name for name in df.columns))


def transform_columns(
    df: DataFrame,
    data_types: type | tuple[type, ...],
    transform: Callable[[str], str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply a SQL-to-SQL `transform` to every column of the given types, except those in `keep`."""
    passthrough = {name: quoted(name) for name in df.columns}
    transformed = {
        field.name: transform(passthrough[field.name])
        for field in df.schema
        if isinstance(field.dataType, data_types) and field.name not in keep
    }
    return project(df, passthrough | transformed) if transformed else df


def replace_sentinels_with_null(
    df: DataFrame, markers: Sequence[str] = NULL_MARKERS, keep: Sequence[str] = ()
) -> DataFrame:
    """Replace `markers` with null in string columns not in `keep`. Nested strings are unchanged."""
    # Hex literals avoid having to escape the markers.
    literals = (
        ", ".join(f"string(X'{marker.encode().hex()}')" for marker in markers) or "NULL"
    )
    return transform_columns(
        df, StringType, lambda x: f"if({x} IN ({literals}), NULL, {x})", keep
    )


def nested_to_json(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize every array, map and struct column to JSON, except those in `keep`."""
    return transform_columns(
        df, (ArrayType, MapType, StructType), "to_json({})".format, keep
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, starts no Python worker."""
    records = array(*(struct(*map(lit, row)) for row in rows))
    return spark.tvf.inline(records.cast(ArrayType(StructType.fromDDL(schema))))


def evaluate_once(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that uses it, and into lambdas, where
    it then runs once per array element. Wrapping it in a generator prevents this.
    """
    return df.select("*", inline(array(struct(*alias_columns(**expressions)))))


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Make names unique by appending "_2", "_3", ... to later case-insensitive duplicates."""
    reserved = {_fold_case(name) for name in names}
    assigned: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while _fold_case(candidate) in assigned or (
            suffix > 1 and _fold_case(candidate) in reserved
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        assigned[_fold_case(candidate)] = candidate
    return list(assigned.values())


def _fold_case(name: str) -> str:
    # Spark also treats the dotted and dotless Turkish i as the same letter.
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")
