"""Strict parsing of CSV exports that preserves the source location and raw text of every line.

Spark's CSV reader silently repairs malformed quotes and drops blank lines. This module reads files as text
and splits them with a regex instead, so each line is either loaded as written or rejected entirely.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    isnull,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import BooleanType, DataType, LongType, StringType

from subtally.functions.columns import with_pushdown_barrier, named
from subtally.functions.numbers import fill_zero
from subtally.operators.joins import broadcast_if_small
from subtally.sources.inbox import inbox_reader
from subtally.sources.schemas import INGEST_SEQ, LOADED_AT, RawTable, SchemaError
from subtally.sources.scratch import materialize

# A field is either quoted, with inner quotes doubled, or runs to the next comma and does not begin with a quote.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'

# Validation patterns for non-string fields.
_TYPE_PATTERNS = {
    LongType(): r"\A[+-]?[0-9]++\z",
    BooleanType(): r"(?i)\A(?:true|false)\z",
}

# At Spark's default split size of 128 MB, this covers about 25 TB per load with a broadcast of about 40 MB.
_MAX_BROADCAST_SPLITS = 200_000

# Column names that the loader adds or uses internally, and so are not allowed in a header.
_RESERVED_NAMES = (
    INGEST_SEQ,
    LOADED_AT,
    "source_file",
    "line_no",
    "line_text",
    "export_no",
    "problem",
    "",
)


class Layout(NamedTuple):
    """The merged schema of a table's files, plus each ``source_file`` with its column names in ``_header``."""

    fields: Mapping[str, DataType]
    headers: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and split all lines under ``path`` once, materializing them in a scratch table for :func:`number_lines`."""
    return materialize(
        _prepare_lines(
            _with_source_metadata(
                spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
            )
        )
    )


def watch_lines(spark: SparkSession, path: str, **limits: int) -> DataFrame:
    """Stream lines from files as they arrive under ``path``; see :func:`~subtally.sources.inbox.inbox_reader`."""
    return _with_source_metadata(inbox_reader(spark, **limits).text(path, lineSep="\n"))


def _prepare_lines(lines_df: DataFrame) -> DataFrame:
    """Add a row ID (consecutive within each partition) and the split fields, unless already present."""
    if "_fields" in lines_df.columns:
        return lines_df
    indexed_df = lines_df.withColumn("_row", monotonically_increasing_id())
    return indexed_df.withColumn(
        "_fields", with_pushdown_barrier(_split_fields(col("line_text")))
    )


def _with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file and split offset, and strip the CR of CRLF endings. Any other CR is field data."""
    line = col("value")
    return text_df.select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` within each file and ``export_no`` across all files, ordered by file name.

    The lines are not shuffled. The first pass counts lines per file split; the second adds each line's position in
    its split to the line count of preceding splits. Both passes must see the same splits, so ``lines_df`` must come
    from :func:`read_lines` or be a streaming micro-batch.
    """
    split_keys = ["source_file", "split_start"]
    lines_df = _prepare_lines(lines_df)

    def build_offset(*partition_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*split_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return fill_zero(F.sum("n_lines").over(window)) - col("first_row") + 1

    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.min("_row").alias("first_row"), count("*").alias("n_lines"))
        .select(
            *split_keys,
            build_offset("source_file").alias("_in_file"),
            build_offset().alias("_in_export"),
        )
    )
    return lines_df.join(
        broadcast_if_small(offsets_df, _MAX_BROADCAST_SPLITS), split_keys
    ).selectExpr(
        "source_file",
        "line_text",
        "_fields",
        "_row + _in_file as line_no",
        "_row + _in_export as export_no",
    )


def layout_by_header(numbered_df: DataFrame, table: RawTable) -> Layout:
    """Infer the layout from the file headers. Names match case-insensitively, and unknown columns are strings.

    Raises ``SchemaError`` listing every file with a missing required column or an empty, duplicate or reserved name.
    """
    trimmed_names = transform(
        _split_fields(regexp_replace("line_text", "^\ufeff", "")),
        lambda name: trim(name),
    )
    names = coalesce(trimmed_names, array()).alias("names")
    headers_df = materialize(
        numbered_df.filter("line_no = 1").select("source_file", names)
    )
    header = transform("names", lambda name: lower(name))
    missing_columns = array_except(
        lit([name for name in table.fields if name not in table.optional]), header
    )
    error = when(
        size(missing_columns) > 0,
        concat(lit("lacks "), array_join(missing_columns, ", ")),
    ).when(
        size(array_except(header, lit(list(_RESERVED_NAMES)))) < size(header),
        "has an unusable column name",
    )
    if errors := sorted(
        headers_df.select("source_file", error.alias("fault")).dropna().collect()
    ):
        raise SchemaError("; ".join(map(" ".join, errors)))
    names_df = (
        headers_df.select(explode("names").alias("name"))
        .groupBy(lower("name"))
        .agg(F.min("name"))
    )
    original_names = dict(sorted(names_df.collect()))
    known_fields = {
        name: data_type
        for name, data_type in table.fields.items()
        if name in original_names or name not in table.optional
    }
    extra_fields = {
        original: StringType()
        for name, original in original_names.items()
        if name not in known_fields
    }
    return Layout(
        known_fields | extra_fields,
        headers_df.select("source_file", header.alias("_header")),
    )


def parse_lines(
    numbered_df: DataFrame, table: RawTable, layout: Layout | None = None
) -> DataFrame:
    """Parse numbered lines into the table's typed columns plus ``problem``, skipping headers and empty lines.

    ``problem`` holds the rejection reason, or null for a valid line. Empty fields become null, quoted
    or not; strings are neither trimmed nor validated. Fields are in the table's order unless a ``layout`` is given.
    """
    lines_df = _prepare_lines(numbered_df.filter("line_no > 1 and line_text != ''"))
    fields, n_fields = table.fields, lit(len(table.fields))
    indices = {name: lit(index) for index, name in enumerate(fields)}
    if layout:
        lines_df = lines_df.join(
            broadcast_if_small(layout.headers, _MAX_BROADCAST_SPLITS), "source_file"
        )
        fields, n_fields = layout.fields, size("_header")
        indices = {
            name: array_position("_header", name.lower()).cast("int") - 1
            for name in fields
        }
    raw_df = lines_df.select(
        "*",
        *(
            nullif(get("_fields", indices[name]), lit("")).alias(name)
            for name in fields
        ),
    )
    error = when(isnull("_fields"), "badly closed quote")
    error = error.when(size("_fields") != n_fields, "wrong number of fields")
    typed_columns = {}
    for name, data_type in fields.items():
        if data_type in _TYPE_PATTERNS:
            raw_value = named(name)
            typed_columns[name] = when(
                raw_value.rlike(_TYPE_PATTERNS[data_type]),
                raw_value.try_cast(data_type),
            )
            error = error.when(
                raw_value.isNotNull() & typed_columns[name].isNull(),
                f"unreadable {name}",
            )
    return raw_df.withColumns({"problem": error, **typed_columns}).drop(
        "_fields", "_header", "_row"
    )


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_df.filter("problem is null")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the source file, line number, raw text and rejection reason of each invalid line."""
    return parsed_df.filter("problem is not null").select(
        "source_file", "line_no", "line_text", "problem"
    )


def _split_fields(line: Column) -> Column:
    """Split ``line`` into unquoted fields, or null if quoting is malformed. Lines without quotes use a plain split."""
    has_valid_quotes = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )
    tokens = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quotes, transform(tokens, _unquote)
    )


def _unquote(token: Column) -> Column:
    unescaped = replace(token.substr(lit(2), length(token) - 2), lit('""'), lit('"'))
    return when(token.startswith('"'), unescaped).otherwise(token)
