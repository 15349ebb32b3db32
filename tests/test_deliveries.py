"""Tests for ingesting CSV files, zip archives and workbooks. The files are synthetic and deliberately malformed."""

from __future__ import annotations

import csv
import gzip
import io
import random
import tracemalloc
import zipfile

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from caretrail.sources import schemas, unpack
from caretrail.sources.csv_tables import normalize_columns, read_csv_table
from caretrail.sources.inbox import Inbox
from caretrail.sources.records import file_records, zipped_records
from tests.files import build_zip_archive, deliver, build_workbook
from tests.support import (
    assert_rows,
    physical_plan,
    recorded_actions,
    create_small_split_session,
)

CELL_STRATEGY = st.text(alphabet='a ,"\n\r\\é', max_size=5)
CSV_FILE_STRATEGY = st.tuples(
    st.lists(st.lists(CELL_STRATEGY, min_size=2, max_size=4), min_size=1, max_size=6),
    st.booleans(),
)


def files(spark, folder, contents):
    return Inbox(spark, deliver(folder, contents), skip_damaged=True)


def as_cells(row):
    return [cell or None for cell in row]


def select_cells(records, *source_cols):
    return records.selectExpr(
        *source_cols,
        "record_no",
        "if(reason is null, transform(cells, c -> nullif(c, '')), null)",
    )


def measure_peak_memory(rows):
    tracemalloc.start()
    try:
        return sum(1 for _ in rows), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(CSV_FILE_STRATEGY, min_size=20, max_size=30))
def test_zipped_records_from_python_csv_writer_round_trip(
    spark, tmp_path_factory, tables
):
    contents, expected = {}, []
    for file_index, ((header, *rows), quote_all) in enumerate(tables):
        buffer, name = io.StringIO(), f"{file_index}.csv"
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        ).writerows([header, *rows])
        contents[name] = buffer.getvalue()
        expected += [
            (name, i, as_cells(row) if len(row) == len(header) else None)
            for i, row in enumerate(rows)
        ]
    records = zipped_records(
        files(
            spark,
            tmp_path_factory.mktemp("zip"),
            {"all.zip": build_zip_archive(contents)},
        ),
        names=[],
    )
    assert_rows(
        select_cells(records.filter("record_no is not null"), "member_name"), expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_round_trip(spark, tmp_path, line_end):
    rng, buffer = random.Random(1), io.StringIO()
    rows = [
        [
            "".join(rng.choices('a ,"\n\n\ré', k=rng.choice([0, 2, 5, 5, 90])))
            for _ in "ab"
        ]
        for _ in range(2000)
    ]
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    records = file_records(files(spark, tmp_path, {"f.csv": buffer.getvalue()}), [])
    assert_rows(select_cells(records), enumerate(map(as_cells, rows[1:])))


@pytest.mark.parametrize("multi_line", [True, False])
def test_reads_lf_crlf_and_mixed_line_endings(spark, tmp_path, multi_line):
    cases = {
        "lf": ["\n"] * 4,
        "crlf": ["\r\n"] * 4,
        "lf first": ["\n", "\r\n"] * 2,
        "crlf first": ["\r\n", "\n"] * 2,
    }
    contents = {
        name: 'a,b{}1,2{}3,"4"{}5,{}'.format(*line_endings)
        for name, line_endings in cases.items()
    }
    records = select_cells(
        file_records(files(spark, tmp_path, contents), [], multi_line), "file_name"
    )
    assert_rows(
        records,
        [
            (name, *row)
            for name in cases
            for row in enumerate([["1", "2"], ["3", "4"], ["5", None]])
        ],
    )


def test_long_cells_and_records_are_not_truncated(spark, tmp_path):
    contents = {"long.csv": 'a,b\n"' + 'x""\n' * 400_000 + '",y\n"z"' + ",w" * 50_000}
    plain = files(spark, tmp_path / "plain", contents)
    zipped = files(spark, tmp_path / "zip", {"a": build_zip_archive(contents)})
    for records in (zipped_records(zipped, []), file_records(plain, [])):
        first, second = sorted(records.select("record_no", "cells", "record").collect())
        assert first.cells == ['x"\n' * 400_000, "y"]
        assert second.record.count(",") == 50_000


def test_records_are_parsed_by_spark_and_numbered_without_a_shuffle(spark, tmp_path):
    with recorded_actions(spark) as dfs:
        records = file_records(
            files(spark, tmp_path, {"a.csv": "x,y\n1,2\n", "b.csv": "x\n3\n"}), ["x"]
        )
    [scan] = [plan for plan in map(physical_plan, dfs) if "FileScan csv" in plan]
    assert "Exchange" not in scan and "Python" not in scan and "Arrow" not in scan
    assert "Exchange hashpartitioning" not in physical_plan(records)


def test_zip_member_is_decompressed_with_bounded_memory(tmp_path):
    archive = io.BytesIO(
        build_zip_archive(
            {"large.csv": b"dg_id\n" + b"U123456\n" * 12_000_000}, zipfile.ZIP_DEFLATED
        )
    )
    n_members, peak = measure_peak_memory(
        unpack.csv_members("a.zip", archive, tmp_path.as_uri(), skip_damaged=False)
    )
    assert (n_members, [path.stat().st_size for path in tmp_path.iterdir()]) == (
        1,
        [96_000_006],
    )
    assert peak < 8_000_000


def test_sheet_rows_are_streamed_with_bounded_memory():
    workbook = io.BytesIO(
        build_workbook("<row><c><v>1</v></c><c><v>2</v></c></row>" * 20_000)
    )
    n_rows, peak = measure_peak_memory(
        unpack.read_sheet_rows("a.xlsx", workbook, header_row=2)
    )
    assert n_rows == 20_000 and peak < 2_000_000


def test_empty_and_unusually_named_files_are_not_skipped_or_renamed(spark, tmp_path):
    names = [
        "a b+c.csv",
        "a%20b+c.csv",
        "100%.csv",
        "é[1]*.csv",
        "_c.csv",
        ".d %41.csv",
    ]
    contents = {name: f"name\n{name}" for name in names} | {
        "empty.zip": b"",
        "_empty": b"",
        "_SUCCESS": b"",
    }
    records = file_records(files(spark, tmp_path / "in box", contents), []).select(
        "file_name", "record"
    )
    assert_rows(records, [*zip(names, names), ("empty.zip", None), ("_empty", None)])


def test_exported_tables_are_cast_to_declared_schema(spark, tmp_path):
    csv_text = (
        '\ufeff, npi_number ,dg_id,a.b\n3,1234567890.0," U,""1""\r\n",x\n4,n/a,"",x\n'
    )
    folder = deliver(tmp_path, {"a.csv": csv_text})
    visitors = read_csv_table(
        spark,
        folder,
        schemas.VISITORS,
        id_column="visitor_id",
        defaults={"suspected_bot": "N"},
    )
    assert visitors.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.VISITORS
    ]
    expected = [(3, ' U,"1"\r\n', 1234567890, "N", None), (4, None, None, "N", None)]
    assert_rows(
        visitors.select("visitor_id", "dg_id", "npi_number", "suspected_bot", "gender"),
        expected,
    )


def test_records_without_ids_are_numbered_in_file_order(spark, tmp_path):
    parts = {"a.csv": range(5), "b.csv": range(5, 900), "c.csv": range(900, 950)}
    folder = deliver(
        tmp_path,
        {
            name: "url\n" + "".join(f"{n}\n" for n in part)
            for name, part in parts.items()
        },
    )
    options = {"id_column": "url_category_id", "multi_line": False}
    catalog = read_csv_table(
        create_small_split_session(spark, 500),
        folder,
        schemas.URL_CATEGORIES,
        **options,
    )
    assert_rows(
        catalog.select("url_category_id", "url"), [(n, str(n)) for n in range(950)]
    )


def test_headers_are_resolved_per_file_and_malformed_record_raises(spark, tmp_path):
    folder = deliver(
        tmp_path,
        {"a.csv": "platform,mobile\niOS,Y\n", "b.csv": "mobile,platform\nY,iOS\n"},
    )
    assert_rows(
        read_csv_table(spark, folder, schemas.DEVICES), [(None, "iOS", "Y")] * 2
    )
    with pytest.raises(Exception, match="wrong cell count in record 0 of c.csv"):
        read_csv_table(
            spark,
            deliver(tmp_path, {"c.csv": "mobile\nY,N\n"}) + "/c.csv",
            schemas.DEVICES,
        ).collect()


def test_normalize_columns_cleans_headers_and_adds_defaults(spark):
    normalized = normalize_columns(
        spark.createDataFrame([(7, "x")], ["_c0", " name "]),
        "id",
        {"name": "", "bot": "N"},
    )
    assert normalized.first().asDict() == {"id": 7, "name": "x", "bot": "N"}
