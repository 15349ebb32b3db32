"""Read tables exported as CSV with a header row, from a single file or a directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from caretrail.functions.columns import all_not_null
from caretrail.functions.text import (
    parse_strict_timestamp,
    parse_whole_number,
    remove_suffix,
)
from caretrail.operators.ordering import with_row_id
from caretrail.operators.reshape import with_column_once
from caretrail.sources.inbox import Inbox
from caretrail.sources.records import (
    INDEX_COLUMN,
    get_cell,
    file_records,
    has_column,
    zipped_records,
)


def read_csv_table_records(
    inbox: Inbox,
    schema: StructType,
    id_column: str | None = None,
    aliases: Mapping[str, str] | None = None,
    defaults: Mapping[str, str] | None = None,
    multi_line: bool = True,
    zipped: bool = False,
) -> DataFrame:
    """Return every record with the ``schema`` columns, source metadata, raw text and a ``reason`` if it is malformed.

    Columns are matched against each file's trimmed header, by name or by their entry in ``aliases``.
    Missing columns are filled from ``defaults``, or with null. An unnamed first column is read as ``id_column``;
    if a file has neither, records are numbered from 0 in file order. A record is malformed if its cells don't match
    the header, its id is not an integer or another value can't be cast to its type. Invalid optional integers
    become null instead. If the inbox skips corrupt files, each produces one row with only the file name and
    the reason. With ``zipped``, records are read from the members of the inbox's archives.
    """
    aliases, defaults = {id_column: INDEX_COLUMN, **(aliases or {})}, defaults or {}
    names = [*schema.names, *(set(aliases.values()) - {INDEX_COLUMN})]
    records = (zipped_records if zipped else file_records)(inbox, names, multi_line)
    records = records.filter(
        all_not_null("record_no") | (all_not_null("reason") & inbox.skip_damaged)
    )
    metadata_columns = (
        ["file_name", "member_name", "record_no"]
        if zipped
        else ["file_name", "record_no"]
    )

    def get_raw_value(name: str) -> Column:
        alias = aliases.get(name, name)
        return (
            when(has_column(name), get_cell(name))
            .when(has_column(alias), get_cell(alias))
            .otherwise(defaults.get(name))
        )

    values = {
        field.name: _try_cast_text(get_raw_value(field.name), field.dataType)
        for field in schema
    }
    strict_columns = [
        field.name
        for field in schema
        if not isinstance(field.dataType, StringType | IntegralType)
    ]
    reasons = [
        when(all_not_null(get_raw_value(name)) & isnull(name), f"invalid {name}")
        for name in strict_columns
    ]
    if id_column:
        has_id = has_column(id_column) | has_column(INDEX_COLUMN)
        if not records.filter(~has_id & (col("record_no") == 0)).isEmpty():
            records = with_row_id(
                records, "position", [isnull("record_no"), *metadata_columns]
            )
            values[id_column] = when(has_id, values[id_column]).otherwise(
                col("position")
            )
        reasons.append(when(isnull(id_column), "invalid id"))
    reason = coalesce("reason", *reasons).alias("reason")
    return records.withColumns(values).select(
        *schema.names, *metadata_columns, "record", reason
    )


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read the ``schema`` columns using :func:`read_csv_table_records`. A malformed record fails the job."""
    # The assertion must not be pushed down below the filter that removes header rows.
    records = with_column_once(
        read_csv_table_records(Inbox(spark, path), schema, **options),
        "reason",
        col("reason"),
    )
    error_message = format_string(
        "%s in record %s of %s", "reason", "record_no", "file_name"
    )
    return records.filter(isnull(assert_true(isnull("reason"), error_message))).select(
        schema.names
    )


def normalize_columns(
    df: DataFrame,
    index_name: str | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Apply the CSV header rules to any DataFrame: trim names, name the index column and add missing ``defaults``."""
    names = [name.strip() for name in df.columns]
    if index_name and names[0] in ("", "_c0"):
        names[0] = index_name
    missing_columns = {
        name: lit(value)
        for name, value in (defaults or {}).items()
        if name not in names
    }
    return df.toDF(*names).withColumns(missing_columns)


def _try_cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return coalesce(
            remove_suffix(text, ".0").try_cast(data_type),
            parse_whole_number(text, data_type.simpleString()),
        )
    return (
        parse_strict_timestamp(text, fractions=True)
        if data_type == TimestampNTZType()
        else text.try_cast(data_type)
    )
