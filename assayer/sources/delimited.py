"""CSV I/O with headers that round-trips any text and distinguishes nulls from empty strings."""

import csv

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from assayer.functions.numbers import quoted
from assayer.operators.ordering import with_row_number
from assayer.sources.records import split_records

# RFC 4180 quoting, preserving leading and trailing whitespace.
DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
BYTE_ORDER_MARK = chr(0xFEFF)
RECORD_NUMBER_COLUMN = "_record_no"

# A sentinel that never occurs in text, so only unquoted empty fields are read as null.
UNUSED_NULL_MARKER = chr(0xFFFE) + chr(0xFFFF)


def _reader(spark: SparkSession, separator: str, **options) -> DataFrameReader:
    return spark.read.options(
        **DIALECT, sep=separator, nullValue=UNUSED_NULL_MARKER, **options
    )


def _read_first_line(spark: SparkSession, path: str) -> str:
    first_row = spark.read.text(path, lineSep="\n").first()
    return first_row.value if first_row else ""


def _names(header_line: str, separator: str) -> list[str]:
    return next(
        csv.reader([header_line.removeprefix(BYTE_ORDER_MARK)], delimiter=separator)
    )


def read_header(spark: SparkSession, path: str, separator: str = ",") -> list[str]:
    """Return the column names of a CSV file or directory."""
    return _names(_read_first_line(spark, path), separator)


def _has_quoted_line_break(lines: DataFrame) -> bool:
    """Return whether any line ends inside a quoted field, indicated by an odd quote count."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not lines.filter(quote_count % 2 == 1).isEmpty()


def _parse_records(
    records: DataFrame, header_line: str, separator: str, layout: StructType | None
) -> DataFrame:
    """Prefix each record with its record number and parse it with Spark's CSV reader."""
    spark = records.sparkSession
    record = col("record")
    if header_line.endswith("\r"):
        record = regexp_replace(record, r"\r\n\z", "\n")
    lines = records.select(concat_ws(separator, "number", record))
    reader = _reader(spark, separator, lineSep="\n", inferSchema=not layout).option(
        "header", False
    )
    if layout:
        reader = reader.schema(
            StructType([StructField(RECORD_NUMBER_COLUMN, LongType()), *layout])
        )
    # Only the JVM reader accepts a Dataset[String], which avoids a round trip through Python.
    java_dataset = getattr(lines._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    parsed = DataFrame(reader._jreader.csv(java_dataset), spark)
    return parsed.toDF(RECORD_NUMBER_COLUMN, *_names(header_line, separator))


def _with_record_numbers(df: DataFrame) -> DataFrame:
    """Add record numbers to a DataFrame that was read with one task per file."""
    sort_keys = {
        "_file": col("_metadata.file_path"),
        "_place": monotonically_increasing_id(),
    }
    return with_row_number(
        df.withColumns(sort_keys), list(sort_keys), name=RECORD_NUMBER_COLUMN
    ).drop(*sort_keys)


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    schema: StructType | str | None = None,
    multi_line: bool | None = None,
    number: str | None = None,
) -> DataFrame:
    """Read CSV files, matching columns by name and inferring types if ``schema`` is omitted.

    Raises ``ValueError`` if the header lacks a schema column; extra columns are ignored. Values
    that cannot be parsed as their column's type become null. If ``number`` is given, a leading
    column of that name holds the 1-based record number in file order.

    Large files are split across tasks even if values contain line breaks. ``multi_line`` specifies
    whether they do; by default this is detected with a scan. Multiline reads fall back to one task
    per file only if quotes are unbalanced, e.g. due to an inch mark in an unquoted value.
    """
    header_line = _read_first_line(spark, path)
    header = _names(header_line, separator)
    read_schema = None
    if declared_schema := (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ):
        if missing_columns := [
            name for name in declared_schema.names if name not in header
        ]:
            raise ValueError(
                f"the header of {path} lacks the columns {', '.join(missing_columns)}"
            )
        types = {field.name: field.dataType for field in declared_schema}
        read_schema = StructType(
            [StructField(name, types.get(name, StringType())) for name in header]
        )

    # An explicit line separator stops the parser from normalising line breaks inside values.
    line_options = {} if header_line.endswith("\r") else {"lineSep": "\n"}
    if multi_line is None and not number:
        multi_line = _has_quoted_line_break(spark.read.text(path, **line_options))
    parse_by_record = bool(multi_line or number)
    if (
        parse_by_record
        and (records := split_records(spark, path, header_line, separator)) is not None
    ):
        df = _parse_records(records, header_line, separator, read_schema)
    else:
        reader = _reader(spark, separator, multiLine=parse_by_record, **line_options)
        df = reader.csv(
            path,
            read_schema,
            enforceSchema=not read_schema,
            inferSchema=not read_schema,
        )
        df = _with_record_numbers(df) if number else df
    columns = map(
        quoted,
        (
            declared_schema.names
            if declared_schema
            else df.drop(RECORD_NUMBER_COLUMN).columns
        ),
    )
    return df.selectExpr(
        *([f"{RECORD_NUMBER_COLUMN} as {quoted(number)}"] if number else []), *columns
    )


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", mode: str = "error"
) -> None:
    """Write a directory of CSV files with headers; sorted input stays sorted in file name order."""
    df.write.options(**DIALECT, timestampNTZFormat=TIMESTAMP_FORMAT).csv(
        path, mode=mode, sep=separator, lineSep="\n"
    )
