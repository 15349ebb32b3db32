"""Split large CSV files at record boundaries so that they can be read in parallel.

Spark reads a multiline CSV file in a single task, because it can't tell whether a block starts inside a quoted cell.
Here, tasks first scan each block from every possible parser state. Composing these state transitions locates the
record boundaries, and the byte ranges between them are copied to separate files for Spark's CSV reader to parse.
The module is pickled by value, so it doesn't need to be installed on the executors.
"""

from __future__ import annotations

import io
import re
import sys
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lead,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caretrail.sources.scratch import materialize
from caretrail.sources.task_files import TaskFolder
from caretrail.sources.unpack import CHUNK_BYTES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prefixes that put the parser in each line-start state: between records (0), in a quoted cell (1) or unquoted cell (2).
_STATE_PREFIXES = (b"", b'"', b"x")

# An opening quote counts only at the start of a cell. The capture group index of the last match is the final state.
_TOKEN_PATTERN = re.compile(rb'\n|"(?<![^,\n]")[^"]*(?:""[^"]*)*(?:"|())')
# With CRLF line endings, Spark's reader treats a bare line feed in an unquoted cell as part of the value.
_CRLF_TOKEN_PATTERN = re.compile(
    _TOKEN_PATTERN.pattern
    + rb'|(?<![^,\n])(?!\r\n)[^,"\n][^,\r]*(?:\r(?!\n)[^,\r]*)*()'
)

# For each possible start state of a block: the offset of its first record boundary, and its final state.
_TRANSITIONS_SCHEMA = "first_ends array<bigint>, states array<int>"


def split_at_record_boundaries(
    sources: DataFrame, block_bytes: int, pieces_dir: str
) -> DataFrame:
    """Split CSV files into smaller files of about ``block_bytes`` that contain only complete records.

    Each input row identifies a ``source`` file in a ``folder``, with its ``n_bytes`` and ``line_end``. Returns one row
    per split, with its file name in ``pieces_dir`` (``piece``), its ``source`` and its ``start`` offset in that source.
    """
    file_columns = ["folder", "source", "n_bytes", "line_end"]
    block_start = explode(sequence(lit(0), col("n_bytes") - 1, lit(block_bytes)))
    blocks = sources.select(*file_columns, block_start.alias("start"))
    n_tasks = blocks.count()
    blocks = _map_byte_ranges(blocks, n_tasks, _scan_quote_states, _TRANSITIONS_SCHEMA)

    preceding_window = (
        Window.partitionBy("source")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state = aggregate(
        collect_list("states").over(preceding_window),
        lit(0),
        lambda acc, x: get(x, acc),
    )
    boundary = when(col("start") == 0, 0).otherwise(get("first_ends", state))
    boundaries = blocks.select(*file_columns, boundary.alias("start")).where(
        col("start") < col("n_bytes")
    )
    splits = _map_byte_ranges(
        boundaries,
        n_tasks,
        partial(_write_split, pieces_dir=pieces_dir),
        "piece string",
    )
    return splits.select("piece", "source", "start")


def _map_byte_ranges(
    offsets: DataFrame,
    n_tasks: int,
    func: Callable[[BinaryIO, Row], dict],
    columns: str,
) -> DataFrame:
    """Apply ``func`` to each byte range, from one ``start`` to the next, and materialize the resulting ``columns``."""
    next_start = lead("start").over(Window.partitionBy("source").orderBy("start"))
    ranges = offsets.withColumn("end", coalesce(next_start, "n_bytes"))
    schema = StructType([*ranges.schema, *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with io.BufferedReader(
                TaskFolder(row["folder"]).open(row["source"])
            ) as stream:
                yield pa.RecordBatch.from_pylist(
                    [row | func(stream, Row(**row))], arrow_schema
                )

    return materialize(
        ranges.repartitionByRange(n_tasks, "source", "start").mapInArrow(
            process_batches, schema
        )
    )


def _scan_quote_states(text: BinaryIO, block: Row) -> dict:
    """Compute the state transitions (see ``_TRANSITIONS_SCHEMA``) for the lines that start in ``block``."""
    if block.start:
        text.seek(block.start - 1)
        text.readline(block.end - block.start + 1)
    pattern = _CRLF_TOKEN_PATTERN if block.line_end == "\r\n" else _TOKEN_PATTERN
    first_ends, states = [None] * len(_STATE_PREFIXES), list(
        range(len(_STATE_PREFIXES))
    )
    while (offset := text.tell()) < block.end:
        lines = text.read(min(CHUNK_BYTES, block.end - offset) - 1) + text.readline()
        if not lines:
            raise EOFError(f"{block.source} has shrunk while it was read")
        transitions = {
            state: _compute_transition(pattern, _STATE_PREFIXES[state], lines, offset)
            for state in set(states)
        }
        first_ends = [
            first_end or transitions[state][0]
            for first_end, state in zip(first_ends, states)
        ]
        states = [transitions[state][1] for state in states]
    return {"first_ends": first_ends, "states": states}


def _compute_transition(
    pattern: re.Pattern, prefix: bytes, lines: bytes, offset: int
) -> tuple[int | None, int]:
    """Return the first record boundary, if any, and the final state for ``lines`` starting at byte ``offset``."""
    text = prefix + lines
    boundaries = (
        offset - len(prefix) + match.end()
        for match in pattern.finditer(text)
        if match[0] == b"\n"
    )
    last_match = deque(pattern.finditer(text), maxlen=1)
    return next(boundaries, None), (last_match[0].lastindex or 0) if last_match else 0


def _write_split(text: BinaryIO, part: Row, pieces_dir: str) -> dict:
    """Copy a byte range to a new file. Each attempt uses a unique name, so output from a failed one is never read."""
    text.seek(part.start)
    with TaskFolder(pieces_dir).create(split_name := uuid.uuid4().hex) as output:
        for offset in range(part.start, part.end, CHUNK_BYTES):
            output.write(text.read(min(CHUNK_BYTES, part.end - offset)))
    return {"piece": split_name}
