"""Reassemble records from delimited files whose quoted fields may contain line breaks.

Spark reads text files in blocks. Whether a block starts inside a quoted field depends on all
preceding blocks, so record numbers are computed for both possible start states. The actual state is
then resolved from one summary row per block, and only lines of multiline records are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.workspace import materialize

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_KEY = ["file_name", "block"]
# One column per possible block start state: outside or inside a quoted field.
_START_STATES = ("if_outside", "if_inside")
# Running count of records started in the block, and the quote state before and after the line.
_TRACE_SCHEMA = "struct<begun: bigint, starts_inside: boolean, ends_inside: boolean>"


def join_quoted_lines(lines_df: DataFrame, delimiter: str, line_sep: str) -> DataFrame:
    """Return each record's ``text`` and its 1-based ``record_no`` within the file.

    ``lines_df`` must come directly from a text scan split on ``line_sep``. It must contain
    ``text``, ``file_name``, the ``block`` offset and the file's ``folder_values``, which are passed
    through. Empty lines between records are dropped.
    """
    text = F.col("text")
    has_quote = text.contains('"')
    flagged = lines_df.withColumns(
        {
            "opens": has_quote & _ends_in_quotes(text, delimiter),
            "stays_open": ~has_quote
            | _ends_in_quotes(F.concat(F.lit('"'), text), delimiter),
            "is_empty": text == "",
        }
    )
    trace_ddl = ", ".join(
        f"{start_state} {_TRACE_SCHEMA}" for start_state in _START_STATES
    )
    # Materialize because a rescan may produce different block boundaries if the cluster is resized.
    traced = materialize(
        flagged.mapInArrow(
            _trace_blocks, f"{flagged.schema.toDDL()}, line_no bigint, {trace_ddl}"
        )
    )
    trace = F.expr("if(block_starts_inside, if_inside, if_outside)")
    numbered = traced.join(
        materialize(_compute_block_start_states(traced)), _BLOCK_KEY
    ).withColumn("record_no", F.col("begun_before") + trace["begun"])
    is_multiline = trace["starts_inside"] | trace["ends_inside"]
    keys = ["file_name", "folder_values", "record_no"]
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "text")))[
        "text"
    ]
    merged = (
        numbered.filter(is_multiline)
        .groupBy(*keys)
        .agg(F.array_join(sorted_lines, line_sep))
    )
    return (
        numbered.filter(~is_multiline & ~F.col("is_empty"))
        .select(*keys, "text")
        .union(merged)
    )


def _ends_in_quotes(text: Column, delimiter: str) -> Column:
    """Check whether ``text`` ends inside a quoted field.

    As in Spark's CSV reader, a field is quoted only if its first character is a quote.
    """
    delimiter_pattern = rf"\Q{delimiter}\E"
    open_field_pattern = '"(?:[^"]++|"")*+'
    field_pattern = f'(?:{open_field_pattern}"|(?!"))(?:(?!{delimiter_pattern}).)*+'
    return text.rlike(
        rf"(?s)\A(?:{field_pattern}{delimiter_pattern})*+{open_field_pattern}\z"
    )


def _trace_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_block = None
    for batch in _split_at_block_boundaries(batches):
        block = [batch[name][0].as_py() for name in _BLOCK_KEY]
        if block != current_block:
            current_block = block
            offset = 0
            carry = {"if_outside": (0, False), "if_inside": (0, True)}
        opens, stays_open, is_empty = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("opens", "stays_open", "is_empty")
        )
        batch = batch.append_column("line_no", pa.array(offset + np.arange(len(batch))))
        offset += len(batch)
        for start_state in _START_STATES:
            prev_record_count, in_quotes = carry[start_state]
            states = _compute_quote_states(in_quotes, opens, stays_open)
            record_nos = prev_record_count + np.cumsum(~states[:-1] & ~is_empty)
            trace = {
                "begun": record_nos,
                "starts_inside": states[:-1],
                "ends_inside": states[1:],
            }
            batch = batch.append_column(
                start_state, pa.record_batch(trace).to_struct_array()
            )
            carry[start_state] = record_nos[-1], states[-1]
        yield batch


def _split_at_block_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = {
            end
            for name in _BLOCK_KEY
            for end in pc.run_end_encode(batch[name]).run_ends.tolist()
        }
        for start, end in pairwise([0, *sorted(ends)]):
            yield batch[start:end]


def _compute_quote_states(
    in_quotes: bool, opens: np.ndarray, stays_open: np.ndarray
) -> np.ndarray:
    """Return whether a quoted field is open before the first line and after each line.

    Each line preserves the state, toggles it or resets it to a fixed value. Each state can
    therefore be derived from the last reset and the parity of the toggles since then.
    """
    is_reset = np.append(True, opens == stays_open)
    toggle_parity = np.logical_xor.accumulate(np.append(False, opens & ~stays_open))
    reset_states = (np.append(in_quotes, opens) ^ toggle_parity)[is_reset]
    return reset_states[np.cumsum(is_reset) - 1] ^ toggle_parity


def _compute_block_start_states(traced_df: DataFrame) -> DataFrame:
    """Return the quote state and record count at the start of each block.

    Applies the logic of :func:`_compute_quote_states` to blocks instead of lines.
    """
    blocks_df = traced_df.groupBy(*_BLOCK_KEY).agg(
        F.max_by("if_outside.ends_inside", "line_no").alias("opens"),
        F.max_by("if_inside.ends_inside", "line_no").alias("stays_open"),
        *(
            F.max(f"{start_state}.begun").alias(start_state)
            for start_state in _START_STATES
        ),
    )
    window = Window.partitionBy("file_name").orderBy("block")
    toggle_parity = F.count_if(F.expr("opens AND NOT stays_open")).over(window) % 2 == 1
    last_reset = F.last(
        F.expr("if(opens = stays_open, opens != flipped, NULL)"), True
    ).over(window)
    record_count = F.expr("if(block_starts_inside, if_inside, if_outside)")
    return (
        blocks_df.withColumn("flipped", toggle_parity)
        .withColumn(
            "ends_inside", F.coalesce(last_reset, F.lit(False)) != F.col("flipped")
        )
        .withColumn("block_starts_inside", F.lag("ends_inside", 1, False).over(window))
        .withColumn("begun_before", F.sum(record_count).over(window) - record_count)
        .select(*_BLOCK_KEY, "block_starts_inside", "begun_before")
    )
