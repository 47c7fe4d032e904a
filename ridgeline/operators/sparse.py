"""Wide, sparse tables represented as one map of strings per row.

Spark plans and compiles every column, and each map lookup is a linear scan. These tables therefore
stay sparse as long as possible and are then expanded to columns in a single pass.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import map_keys, map_values
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from ridgeline.operators.columns import quoted

_KEYS, _TEXTS = "_keys", "_texts"
_CELLS_AT_ONCE = 2**22


class SparseField(NamedTuple):
    """A column to extract from a map: its map `key`, output name and data type."""

    key: str
    name: str
    data_type: DataType = StringType()
    missing: Sequence[str] = ()
    """Sentinel strings to treat as null."""


class Cells(NamedTuple):
    """The non-null cells of a batch in coordinate (COO) format, sorted by row and column."""

    row: np.ndarray
    column: np.ndarray
    text: pa.StringArray

    def without(self, missing: pa.ListArray) -> "Cells":
        """Filter out cells that match one of their column's null sentinels in `missing`."""
        sentinels = missing.flatten().dictionary_encode()
        if not len(sentinels):
            return self
        # Each column's last slot (index -1) represents values that are in no sentinel list.
        is_missing = np.zeros((len(missing), len(sentinels.dictionary) + 1), bool)
        is_missing[
            pc.list_parent_indices(missing).to_numpy(), sentinels.indices.to_numpy()
        ] = True
        sentinel_idx = (
            pc.index_in(self.text, sentinels.dictionary).fill_null(-1).to_numpy()
        )
        is_valid = ~is_missing[self.column, sentinel_idx]
        return Cells(
            self.row[is_valid], self.column[is_valid], self.text.filter(is_valid)
        )


def expand_map_column(
    rows: DataFrame, map_col: str, fields: Sequence[SparseField]
) -> DataFrame:
    """Replace `map_col` with one column per field, dropping any other map keys."""
    dense_schema = rows.drop(map_col).schema
    schema = StructType(
        [*dense_schema, *(StructField(f.name, f.data_type) for f in fields)]
    )
    arrays_df = rows.select(*map(quoted, dense_schema.names), *map_to_arrays(map_col))
    return arrays_df.mapInArrow(
        partial(_expand_map_batches, fields, schema.names), schema
    )


def map_to_arrays(map_col: str) -> list[Column]:
    """Split a map into the key and value array columns that `iter_sparse_cells` reads."""
    return [
        map_keys(quoted(map_col)).alias(_KEYS),
        map_values(quoted(map_col)).alias(_TEXTS),
    ]


def iter_sparse_cells(
    batches: Iterator[pa.RecordBatch], keys: pa.StringArray
) -> Iterator[tuple[pa.RecordBatch, Cells]]:
    """Yield (dense columns, sparse cells) in chunks that stay small when expanded to all `keys`."""
    chunk_size = max(_CELLS_AT_ONCE // max(len(keys), 1), 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            row_idx = pc.list_parent_indices(chunk[_KEYS]).to_numpy()
            values = chunk[_TEXTS].flatten()
            col_idx = pc.index_in(chunk[_KEYS].flatten(), keys).fill_null(-1).to_numpy()
            valid = np.flatnonzero((col_idx >= 0) & np.asarray(values.is_valid()))
            valid = valid[
                np.argsort(row_idx[valid] * len(keys) + col_idx[valid], kind="stable")
            ]
            cells = Cells(row_idx[valid], col_idx[valid], values.take(valid))
            yield chunk.drop_columns([_KEYS, _TEXTS]), cells


def _expand_map_batches(
    fields: Sequence[SparseField],
    names: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_column(cells: Cells, indices: np.ndarray, field: SparseField) -> pa.Array:
        values = cells.text.take(pa.array(indices, mask=indices < 0))
        if field.missing:
            values = pc.if_else(pc.is_in(values, pa.array(field.missing)), None, values)
        return values.cast(to_arrow_type(field.data_type))

    for chunk, cells in iter_sparse_cells(
        batches, pa.array([f.key for f in fields], pa.string())
    ):
        cell_idx = np.full((len(fields), len(chunk)), -1, np.int32)
        cell_idx[cells.column, cells.row] = np.arange(len(cells.row))
        expanded = [
            build_column(cells, indices, field)
            for indices, field in zip(cell_idx, fields)
        ]
        yield pa.record_batch([*chunk.columns, *expanded], names)
