"""Running numpy and Arrow code inside tasks, on pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerhouse.functions.columns import unique_column_name
from ledgerhouse.llm.documents import text_or_empty

CHUNK_BYTES = 1 << 20
# What a row counts beside its text, so that a piece of tiny texts has a bounded number of rows.
_ROW_BYTES = 512


def iter_text_chunks(
    texts: pa.Array, piece_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts, each at most one text longer than ``piece_bytes``."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    _, starts, lengths = np.unique(
        (np.cumsum(sizes) - sizes) // piece_bytes, return_index=True, return_counts=True
    )
    return (texts.slice(start, length) for start, length in zip(starts, lengths))


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence[Any]],
    schema: str,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` returns for a piece of non-null texts.

    Only the text goes to Python. Input columns with the names of new ones are replaced.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_struct(texts: pa.Array) -> pa.Array:
        columns = [
            (
                found.cast(field.type)
                if isinstance(found, pa.Array)
                else pa.array(found, field.type)
            )
            for found, field in zip(compute(texts), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @F.arrow_udf(result_type)
    def by_pieces(texts: pa.Array) -> pa.Array:
        parts = [
            compute_struct(piece) for piece in iter_text_chunks(texts, piece_bytes)
        ]
        _release_memory()
        return pa.chunked_array(parts, pa.struct(fields)).combine_chunks()

    # Without this mark, a later filter on a new column would compute everything a second time.
    result = by_pieces.asNondeterministic()(text_or_empty())
    name = unique_column_name("_result", docs)
    unpacked = {field.name: F.col(name)[field.name] for field in fields}
    return docs.withColumn(name, result).withColumns(unpacked).drop(name)


def sum_over_partitions(
    rows: DataFrame,
    compute: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Add up the vectors that ``compute`` makes of each task's rows; only the sum is fetched."""

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = compute(batches).astype(np.float64)
        _release_memory()
        filled = np.flatnonzero(vector)
        yield pa.record_batch({"index": filled, "value": vector[filled]})

    summed = (
        rows.mapInArrow(entries, "index long, value double")
        .groupBy("index")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    total = np.zeros(size)
    total[summed["index"].to_numpy()] = summed["value"].to_numpy()
    return total


def _release_memory() -> None:
    """Give freed memory back, or every idle worker would keep the peak of its largest task."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
