"""Read numbered records from CSV files whose headers may differ.

Spark's CSV reader applies one schema to all files. To work around this, headers are inspected first, files are grouped
by column count, and each group is scanned as that many string columns plus a corrupt record column. Columns are then
resolved through each file's ``layout``, which maps column names to positions. Records are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    encode,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    replace,
    size,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
    zeroifnull,
)

from caretrail.functions.columns import null_to_empty, all_not_null
from caretrail.functions.text import trim_white_space, remove_suffix
from caretrail.operators.joins import join_lookup
from caretrail.operators.reshape import union_batches
from caretrail.sources import unpack
from caretrail.sources.inbox import Inbox
from caretrail.sources.pieces import split_at_record_boundaries
from caretrail.sources.scratch import keeps_only_result, materialize, create_scratch_dir
from caretrail.sources.tables import read_parquet

# The name assigned to an unnamed first column.
INDEX_COLUMN = "_index"

# A single-byte encoding preserves invalid UTF-8 bytes, which the reader would otherwise silently replace.
_BYTE_ENCODING = "ISO-8859-1"
_BLANK_LINE_PATTERN = "\\A(\xef\xbb\xbf)?\r?\\z"
_SCAN_SCHEMA = "source string, block bigint, place bigint, cells array<string>, corrupt string, is_text boolean"


def file_records(
    inbox: Inbox, names: Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Parse CSV files into rows with ``file_name``, ``record_no``, the ``record`` as text and its ``cells``.

    Use :func:`get_cell` to access the columns in ``names``. Blank lines are skipped, and malformed records
    have a ``reason``. A file with no records produces one row with a null ``record_no``, which has a reason if the
    file is empty or was skipped as corrupt.

    With ``multi_line``, quoted cells may contain line breaks, and large uncompressed files are first split at record
    boundaries to be read in parallel. Otherwise every line is a record: Spark splits such files natively, and an
    unmatched quote affects only its own line.
    """
    return _read_records(inbox, unpack.csv_file, names, multi_line).drop("member_name")


def zipped_records(
    inbox: Inbox, names: Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Parse the CSV members of zip archives of any size like :func:`file_records`, adding ``member_name``."""
    return _read_records(inbox, unpack.csv_members, names, multi_line)


def list_usable_files(inbox: Inbox) -> list[str]:
    """Return the names of the files that :func:`file_records` would not report as empty or corrupt."""
    if not inbox.names:
        return []
    sources = _inspect_files(
        inbox, unpack.csv_file, create_scratch_dir(inbox.spark, "unpacked")
    )
    return [
        row.file_name
        for row in sources.filter(all_not_null("source")).select("file_name").collect()
    ]


def column_positions(header: Column, names: Sequence[str]) -> Column:
    """Build a file's ``layout`` struct: the positions of ``INDEX_COLUMN`` and each of ``names``, or -1 if missing."""
    positions = [
        (array_position(header, name) - 1).cast("int").alias(name) for name in names
    ]
    return struct(
        when(get(header, 0) == "", 0).otherwise(-1).alias(INDEX_COLUMN), *positions
    )


def has_column(name: str) -> Column:
    """Check whether a record's source file has the column ``name``."""
    return col(f"layout.{name}") >= 0


def get_cell(name: str) -> Column:
    """Return a record's value for the column ``name``, or null if it is empty or the file has no such column."""
    return nullif(get("cells", f"layout.{name}"), lit(""))


def _inspect_files(
    inbox: Inbox, reader: Callable[..., Iterator[dict]], copies_dir: str
) -> DataFrame:
    return inbox.visit(
        partial(reader, copies_dir=copies_dir, skip_damaged=inbox.skip_damaged),
        unpack.CSV_SOURCE_SCHEMA,
    )


def _read_records(
    inbox: Inbox,
    reader: Callable[..., Iterator[dict]],
    names: Sequence[str],
    multi_line: bool,
) -> DataFrame:
    """Read, number and validate the records of all input files.

    The scan is materialized, so that counting and numbering see the same records even if an executor is lost.
    """
    copies_dir = create_scratch_dir(inbox.spark, "unpacked")
    sources = _inspect_files(inbox, reader, copies_dir).withColumn(
        "header", transform("header", trim_white_space)
    )
    sources = materialize(
        sources.withColumn("layout", column_positions(col("header"), names))
    )
    raw_df = _scan_sources(
        inbox, sources.filter(all_not_null("source")), copies_dir, multi_line
    )

    window = Window.partitionBy("source")
    blocks = raw_df.groupBy("source", "block").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    offset = F.sum("n").over(window.orderBy("block")) - col("n") - col("first") - 1
    blocks = blocks.select(
        "source",
        "block",
        offset.alias("shift"),
        (F.sum("n").over(window) - 1).alias("n_records"),
    )
    blocks = materialize(sources.drop("header").join(blocks, "source", "left"))

    file_columns = ["file_name", "member_name"]
    record_no = col("place") + col("shift")
    last_cell_has_newline = (record_no == col("n_records") - 1) & element_at(
        "cells", -1
    ).contains("\n")
    reason = (
        when(~col("is_text"), "not UTF-8")
        .when(all_not_null("corrupt"), "wrong cell count")
        .when(last_cell_has_newline & ~col("may_end_quoted"), "unclosed quote")
    )
    record = make_valid_utf8(
        coalesce("corrupt", array_join(transform("cells", _quote_csv_field), ","))
    )
    records = join_lookup(raw_df, blocks, ["source", "block"], "inner").filter(
        record_no >= 0
    )
    record_columns = [
        record_no.alias("record_no"),
        "layout",
        "cells",
        record.alias("record"),
        reason.alias("reason"),
    ]
    files_without_records = blocks.filter(zeroifnull("n_records") == 0).select(
        *file_columns, "reason"
    )
    return union_batches(
        records.select(*file_columns, *record_columns), files_without_records
    )


@keeps_only_result
def _scan_sources(
    inbox: Inbox, texts: DataFrame, copies_dir: str, multi_line: bool
) -> DataFrame:
    """Scan all files with :func:`_scan_csv` and materialize the result.

    Multiline files larger than one block are split first, because Spark would not split them.
    """
    spark = inbox.spark
    block_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    needs_split = (zeroifnull("n_bytes") > block_bytes) & multi_line
    groups = (
        texts.groupBy(needs_split, "is_copy", size("header"), "line_end")
        .agg(collect_list("source"))
        .collect()
    )
    scans = [
        _scan_csv(
            spark,
            copies_dir if is_copy else inbox.path,
            sources,
            n_columns,
            line_end,
            multi_line,
        )
        for is_large, is_copy, n_columns, line_end, sources in groups
        if not is_large
    ]
    if any(is_large for is_large, *_ in groups):
        folder = when(col("is_copy"), copies_dir).otherwise(inbox.folder)
        scans.append(
            _scan_in_splits(
                texts.filter(needs_split).withColumn("folder", folder), block_bytes
            )
        )
    return materialize(union_batches(read_parquet(spark, _SCAN_SCHEMA), *scans))


def _scan_in_splits(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split large multiline files and scan them with :func:`_scan_csv`. Each split counts as a block of its source."""
    spark = texts.sparkSession
    splits_dir = create_scratch_dir(texts.sparkSession, "pieces")
    splits = split_at_record_boundaries(
        texts, block_bytes, splits_dir
    ).withColumnRenamed("start", "block")
    groups = (
        splits.join(texts, "source")
        .groupBy(size("header"), "line_end")
        .agg(collect_list("piece"))
        .collect()
    )
    scans = [
        _scan_csv(spark, splits_dir, names, n_columns, line_end, multi_line=True)
        for n_columns, line_end, names in groups
    ]
    raw_df = union_batches(*scans).withColumnRenamed("source", "piece").drop("block")
    return join_lookup(raw_df, splits, "piece", "inner").drop("piece")


def _scan_csv(
    spark: SparkSession,
    path: str,
    sources: list[str],
    n_columns: int,
    line_end: str | None,
    multi_line: bool,
) -> DataFrame:
    """Scan the headers and records of ``sources``. The filter prunes Spark's file listing, so no other file is opened.

    Specifying ``line_end`` stops the reader from normalizing line endings inside quotes. Files that mix LF and CRLF are
    split on LF, and a trailing CR is stripped from the last cell of each record.
    """
    columns = [f"cell_{i}" for i in range(n_columns)]
    df = spark.read.csv(
        path,
        schema=", ".join(f"{name} string" for name in [*columns, "corrupt"]),
        columnNameOfCorruptRecord="corrupt",
        encoding=_BYTE_ENCODING,
        escape='"',
        lineSep=line_end or "\n",
        multiLine=multi_line,
        maxColumns=max(n_columns, 1 << 16),
    )
    encoded_name = substring_index(
        "_metadata.file_path", "/", -1 - sources[0].count("/")
    )
    source = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    is_blank = (
        coalesce("corrupt", *(columns if n_columns == 1 else []))
        .rlike(_BLANK_LINE_PATTERN)
        .eqNullSafe(True)
    )
    # A single SQL expression sends all names to the JVM in one call, and hex encoding avoids escaping them.
    source_filter = (
        "hex(source) IN ('"
        + "', '".join(name.encode().hex().upper() for name in sources)
        + "')"
    )
    df = df.select("*", "_metadata.file_block_start", source.alias("source")).filter(
        source_filter
    )
    df = df.select(
        "source",
        col("file_block_start").alias("block"),
        is_blank.alias("is_blank"),
        *[
            encode(name, _BYTE_ENCODING).cast("string").alias(name)
            for name in [*columns, "corrupt"]
        ],
    )
    return df.filter(~col("is_blank")).select(
        "source",
        "block",
        monotonically_increasing_id().alias("place"),
        array(
            *columns[:-1], columns[-1] if line_end else remove_suffix(columns[-1], "\r")
        ).alias("cells"),
        remove_suffix("corrupt", "\r").alias("corrupt"),
        is_valid_utf8(concat_ws(",", *columns)).alias("is_text"),
    )


def _quote_csv_field(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(null_to_empty(text))
