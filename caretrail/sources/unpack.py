"""Input file handling that Spark lacks: sniffing CSV headers, extracting zip archives and reading Excel workbooks.

These helpers stream one file at a time, so task memory doesn't depend on file size. Record parsing, type casting and
validation are left to Spark. The module is pickled by value, so it doesn't need to be installed on executors.
"""

from __future__ import annotations

import bz2
import codecs
import csv
import gzip
import io
import lzma
import posixpath
import shutil
import struct
import sys
import uuid
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import chain, islice
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caretrail.sources.task_files import TaskFolder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20
ROWS_PER_BATCH = 2000

# Number of leading CSV records sampled to detect the line ending.
LINE_END_SAMPLE_RECORDS = 1000

# Metadata for a CSV source: its location, whether it is a scratch copy and its sniffed format, or a rejection reason.
# ``n_bytes`` is set only for sources that support byte-range reads.
CSV_SOURCE_SCHEMA = """member_name string, source string, is_copy boolean, header array<string>, line_end string,
    may_end_quoted boolean, n_bytes bigint, reason string"""
SHEET_ROW_SCHEMA = (
    "sheet_row int, header array<string>, cells array<string>, reason string"
)

# Spark's readers skip files with these prefixes and decompress files with these extensions.
_HIDDEN_PREFIXES = ("_", ".")
_CODECS = {".gz": gzip.open, ".bz2": bz2.open}

# Exceptions that the zip, compression, CSV and XML readers raise on a corrupt or encrypted file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    csv.Error,
    lzma.LZMAError,
    struct.error,
    zlib.error,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    SyntaxError,
    ValueError,
)

Reader = Callable[[str, BinaryIO], Iterator[dict]]


class StorageError(Exception):
    """A file system failure. It doesn't imply a corrupt file, so the task is retried and nothing is quarantined."""


def map_files(
    file_names: DataFrame, input_dir: str, reader: Reader, schema_ddl: str
) -> DataFrame:
    """Apply ``reader`` to each ``file_name`` in ``input_dir``, emitting its rows in Arrow batches of bounded size."""
    schema = StructType.fromDDL(f"file_name string, {schema_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        folder = TaskFolder(input_dir)
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with folder.open(name) as file:
                yield from (
                    {"file_name": name, **row}
                    for row in reader(name, io.BufferedReader(_StorageStream(file)))
                )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = read_rows(batches)
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return file_names.mapInArrow(read_batches, schema)


def csv_file(
    name: str, stream: BinaryIO, copies_dir: str, skip_damaged: bool
) -> Iterator[dict]:
    """Yield a ``CSV_SOURCE_SCHEMA`` row for a plain or compressed file. Hidden files are copied so Spark sees them."""
    suffix, source = posixpath.splitext(name)[1], name
    if name.startswith(_HIDDEN_PREFIXES):
        source = uuid.uuid4().hex + (suffix if suffix in _CODECS else "")
        with TaskFolder(copies_dir).create(source) as copy:
            shutil.copyfileobj(stream, copy, CHUNK_BYTES)
        stream.seek(0)
    try:
        content = _CODECS[suffix](stream) if suffix in _CODECS else stream
        metadata = _sniff_header(content)
        if content is stream or skip_damaged:
            content.seek(
                max(0, stream.seek(0, io.SEEK_END) - io.DEFAULT_BUFFER_SIZE)
                if content is stream
                else 0
            )
            metadata |= _scan_to_end(content)
        if content is stream:
            metadata["n_bytes"] = stream.tell()
    except _CORRUPT_FILE_ERRORS as error:
        if not skip_damaged:
            raise OSError(f"{name} is damaged") from error
        yield {"reason": "damaged file"}
    else:
        yield (
            {"source": source, "is_copy": source != name, **metadata}
            if metadata["header"]
            else {"reason": "empty file"}
        )


def csv_members(
    name: str, stream: BinaryIO, copies_dir: str, skip_damaged: bool
) -> Iterator[dict]:
    """Extract each ``.csv`` member of a zip archive to a file Spark can read, and yield its ``CSV_SOURCE_SCHEMA`` row.

    No member is yielded until all members pass their checksums and all CSV members are validated as UTF-8.
    """
    target_folder = TaskFolder(copies_dir)
    members = []
    try:
        with zipfile.ZipFile(stream) as archive:
            for member in dict.fromkeys(archive.namelist()):
                with archive.open(member) as content:
                    if member.endswith(".csv"):
                        members.append(
                            {
                                "member_name": member,
                                **_decompress_member(content, target_folder),
                            }
                        )
                    else:
                        _scan_to_end(content)
    except _CORRUPT_FILE_ERRORS as error:
        if not skip_damaged:
            raise OSError(f"{name} is damaged") from error
        members = [{"reason": f"unreadable file: {error}"}]
    yield from members


def read_sheet_rows(name: str, stream: BinaryIO, header_row: int) -> Iterator[dict]:
    """Yield the first worksheet as ``SHEET_ROW_SCHEMA`` rows. It is read twice to avoid partial output if corrupt."""
    try:
        workbook = zipfile.ZipFile(stream)
        headers = deque(
            (
                cells
                for row_num, cells in _read_first_sheet(workbook)
                if row_num == header_row
            ),
            maxlen=1,
        )
    except _CORRUPT_FILE_ERRORS as error:
        yield {"reason": f"unreadable file: {error}"}
        return
    for row_num, cells in _read_first_sheet(workbook):
        yield {
            "sheet_row": row_num,
            "header": headers[0] if headers else [],
            "cells": cells,
        }


class _StorageStream(io.RawIOBase):
    """A file wrapper that raises read failures as ``StorageError``, so they aren't mistaken for corrupt content."""

    def __init__(self, file: pa.NativeFile):
        self._opened = file
        self.seek = file.seek
        self.tell = file.tell
        self.readable = file.readable
        self.seekable = file.seekable

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._opened.readinto(buffer)
        except OSError as error:
            raise StorageError(error) from error


def _decompress_member(member: BinaryIO, target_folder: TaskFolder) -> dict:
    metadata = _sniff_header(member)
    decoder = codecs.getincrementaldecoder("utf-8")()
    if not metadata["header"]:
        return {}
    member.seek(0)
    with target_folder.create(source := uuid.uuid4().hex) as copy:
        metadata |= _scan_to_end(member, decoder.decode, copy.write)
    decoder.decode(b"", final=True)
    return {"source": source, "is_copy": True, "n_bytes": member.tell(), **metadata}


def _sniff_header(stream: BinaryIO) -> dict:
    """Return the header fields, if any, and the line ending of the sampled records, if it is consistent."""
    line, line_endings = b"", set()

    def read_lines() -> Iterator[str]:
        nonlocal line
        while line := stream.readline(CHUNK_BYTES):
            yield line.decode("utf-8-sig", "replace")

    records = filter(None, csv.reader(read_lines()))
    header = next(records, None)
    with suppress(csv.Error):
        for _ in chain([header], islice(records, LINE_END_SAMPLE_RECORDS)):
            if line.endswith(b"\n"):
                line_endings.add("\r\n" if line.endswith(b"\r\n") else "\n")
    return {
        "header": header,
        "line_end": line_endings.pop() if len(line_endings) == 1 else None,
    }


def _scan_to_end(stream: BinaryIO, *consumers: Callable[[bytes], object]) -> dict:
    """Read to EOF, passing each chunk to the ``consumers``, and report whether the last field may be quoted."""
    last_byte = b""
    while chunk := stream.read(CHUNK_BYTES):
        for consume in consumers:
            consume(chunk)
        last_byte = chunk.rstrip()[-1:] or last_byte
    return {"may_end_quoted": last_byte in b'"'}


def _read_first_sheet(
    workbook: zipfile.ZipFile,
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield each row's number and cell text from the first sheet in tab order. Only shared strings stay in memory."""

    def parse_part(part: str, tag: str) -> Iterator[ElementTree.Element]:
        with workbook.open(
            posixpath.normpath(posixpath.join("xl", part)).lstrip("/")
        ) as xml:
            yield from _iter_elements(xml, tag)

    relationships = {
        rel.attrib["Id"]: rel.attrib
        for rel in parse_part("_rels/workbook.xml.rels", "Relationship")
    }
    string_tables = [
        rel["Target"]
        for rel in relationships.values()
        if rel["Type"].endswith("/sharedStrings")
    ]
    shared_strings = [
        _extract_rich_text(item)
        for table in string_tables
        for item in parse_part(table, "si")
    ]
    first_sheet, *_ = parse_part("workbook.xml", "sheet")
    [rel_id] = [
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    ]

    row_num = 0
    for row in parse_part(relationships[rel_id]["Target"], "row"):
        row_num = int(row.get("r", row_num + 1))
        cells, column = {}, 0
        for cell in row.findall("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            cells[column] = _get_cell_text(cell, shared_strings)
        yield row_num, [
            cells.get(column) for column in range(1, max(cells, default=0) + 1)
        ]


def _iter_elements(xml: BinaryIO, tag: str) -> Iterator[ElementTree.Element]:
    """Yield each fully parsed ``tag`` element in any namespace, then detach it from its parent to bound memory use."""
    parents = []
    for event, element in ElementTree.iterparse(xml, ("start", "end")):
        if event == "start":
            parents.append(element)
        elif parents.pop().tag.rpartition("}")[2] == tag:
            yield element
            parents[-1].remove(element)


def _column_number(cell_ref: str) -> int:
    """Return the 1-based column index of a cell reference: 1 for ``A7``, 28 for ``AB7``, or 0 if it is empty."""
    letters = cell_ref.rstrip("0123456789")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _get_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    inline_string = cell.find("{*}is")
    value = cell.findtext("{*}v")
    if inline_string is not None:
        return _extract_rich_text(inline_string)
    lookup = {"s": shared_strings, "b": ["FALSE", "TRUE"]}.get(cell.get("t"))
    return lookup[int(value)] if value and lookup is not None else value


def _extract_rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
