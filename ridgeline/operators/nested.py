"""Flatten structs and arrays without shuffling. Output columns depend only on the schema."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, posexplode_outer, struct
from pyspark.sql.types import ArrayType, DataType, StructType

from ridgeline.operators.columns import (
    deduplicate_names,
    alias_columns,
    project,
    quoted,
)
from ridgeline.schema import find_field

# A dot-separated path, or a sequence of keys if a key itself contains a dot.
FieldPath = str | Sequence[str]

_RECORD = "_record"


def split_field_path(path: FieldPath) -> list[str]:
    """Split a field path into its keys."""
    return path.split(".") if isinstance(path, str) else list(path)


def flat_name(path: FieldPath) -> str:
    """Return the flattened column name for a field path."""
    return "_".join(split_field_path(path))


def explode_with_position(
    df: DataFrame, array_col: Column | str, name: str, outer: bool = False
) -> DataFrame:
    """Explode an array into column `name`, with each element's 1-based position in `<name>_no`.

    With `outer`, a null or empty array produces one row in which both columns are null.
    """
    explode = posexplode_outer if outer else posexplode
    position_col = f"{name}_no"
    exploded = df.select("*", explode(array_col).alias(position_col, name))
    return exploded.withColumn(position_col, col(position_col) + 1)


def flatten_structs(df: DataFrame, rename_clashes: bool = False) -> DataFrame:
    """Recursively flatten structs into columns named after their paths. Arrays are not exploded.

    Paths such as `a.b` and `a_b` flatten to the same name. A collision raises a ValueError unless
    `rename_clashes` is set, in which case the later column gets a numeric suffix.
    """
    leaves = list(_leaf_paths(df.schema, ()))
    raw_names = [flat_name(path) for path in leaves]
    names = deduplicate_names(raw_names)
    if names != raw_names and not rename_clashes:
        collisions = {old.lower() for old, new in zip(raw_names, names) if old != new}
        paths = [
            ".".join(path) for path in leaves if flat_name(path).lower() in collisions
        ]
        raise ValueError(f"These fields would share a column name: {', '.join(paths)}")
    return project(df, {name: quoted(*path) for name, path in zip(names, leaves)})


def append_flattened_columns(
    df: DataFrame, expressions: Mapping[str, Column], dropping: Sequence[str] = ()
) -> DataFrame:
    """Append expressions as flattened columns, suffixing any existing column of the same name."""
    existing_cols = [name for name in df.columns if name not in dropping]
    df = df.withColumn(_RECORD, struct(*alias_columns(**expressions)))
    new_paths = list(_leaf_paths(df.schema[_RECORD].dataType, ()))
    names = deduplicate_names([*map(flat_name, new_paths), *existing_cols])
    sources = [
        *map(quoted, existing_cols),
        *(quoted(_RECORD, *path) for path in new_paths),
    ]
    return project(
        df, dict(zip([*names[len(new_paths) :], *names[: len(new_paths)]], sources))
    )


def flatten_records(
    df: DataFrame,
    record_path: FieldPath,
    ancestors: Sequence[FieldPath] = (),
    keep: Sequence[str] = (),
    prefix: str | None = None,
    rename_clashes: bool = False,
) -> DataFrame:
    """Return one flat row per record at `record_path`, exploding any arrays along the path.

    The output has the `keep` columns, then the record's fields prefixed with `prefix` (by default
    the path), then the `ancestors`: fields given by full path and repeated on each descendant
    record. An ancestor missing from the schema is null. Null or empty arrays produce no rows.
    """
    segments = split_field_path(record_path)
    ancestor_paths = {
        f"_ancestor_{i}": split_field_path(path) for i, path in enumerate(ancestors)
    }
    record, record_type = struct(*map(quoted, df.columns)), df.schema
    for depth, segment in enumerate(segments):
        ancestor_cols = {
            temp_col: _field_or_null(record, record_type, path[depth:])
            for temp_col, path in ancestor_paths.items()
            if _branch_depth(path, segments) == depth
        }
        df = df.withColumns(ancestor_cols) if ancestor_cols else df
        field = find_field(record_type, segment)
        if field is None:
            raise ValueError(f"There is no field {'.'.join(segments[: depth + 1])}")
        record, record_type = record[field.name], field.dataType
        while isinstance(record_type, ArrayType):
            df = df.withColumn(_RECORD, F.explode(record))
            record, record_type = col(_RECORD), record_type.elementType
    nested_df = df.select(
        *map(quoted, keep),
        record.alias(prefix or flat_name(segments)),
        *(
            col(temp_col).alias(flat_name(path))
            for temp_col, path in ancestor_paths.items()
        ),
    )
    return flatten_structs(nested_df, rename_clashes)


def flatten_child_records(
    parents: DataFrame,
    parent_key: Sequence[str],
    record_path: FieldPath,
    ancestors: Sequence[FieldPath] = (),
    prefix: str | None = None,
) -> DataFrame:
    """Flatten child records with the parent key columns first, skipping parents with a null key."""
    keyed_parents = parents.dropna(subset=list(parent_key))
    return flatten_records(keyed_parents, record_path, ancestors, parent_key, prefix)


def _leaf_paths(
    data_type: DataType, path: tuple[str, ...]
) -> Iterator[tuple[str, ...]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_paths(field.dataType, (*path, field.name))
    else:
        yield path


def _branch_depth(ancestor_path: list[str], record_path: list[str]) -> int:
    """Return the depth along `record_path` of the struct from which the ancestor is read."""
    depth = 0
    for ancestor_segment, record_segment in zip(ancestor_path[:-1], record_path[:-1]):
        if ancestor_segment.lower() != record_segment.lower():
            break
        depth += 1
    return depth


def _field_or_null(value: Column, data_type: DataType, path: list[str]) -> Column:
    for segment in path:
        if isinstance(data_type, ArrayType):
            raise ValueError(
                f"{'.'.join(path)} lies in a list that is not above the records"
            )
        field = find_field(data_type, segment)
        if field is None:
            return lit(None).cast("string")
        value = value[field.name]
        data_type = field.dataType
    return value
