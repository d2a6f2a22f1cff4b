"""Readers for a delivery's raw CSV files: monthly counts, the site registry and direction labels.

Files are read as text and parsed with ``from_csv``, because Spark's CSV source cannot distinguish
lines with too few fields (usable) from lines with too many (malformed). Any input file may also be
a directory of the same name containing ``part-*`` files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotally import storage
from velotally.frames import with_column_once
from velotally.functions.times import parse_time
from velotally.sources.manifest import COUNT_FILES, DIRECTIONS_FILE, SITES_FILE
from velotally.sources.schemas import COUNT_FILE, SOURCE_TABLES
from velotally.sources.tables import Tables, with_batch_size

# Quotes inside a quoted field are escaped by doubling; backslashes are literal characters.
_CSV_OPTIONS = {"escape": '"'}
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


class ParsedCounts(NamedTuple):
    readings: DataFrame
    set_aside: DataFrame


def _glob_escaped_paths(spark: SparkSession, input_dir: str, pattern: str) -> list[str]:
    """Return the matching paths, escaped so that Spark does not expand them as globs again."""
    paths = storage.glob(spark, f"{input_dir}/{pattern}")
    if not paths:
        raise FileNotFoundError(f"Nothing in {input_dir} is named {pattern}")
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]


def _drop_blank_lines(raw_df: DataFrame) -> DataFrame:
    return raw_df.where(F.trim("value") != "")


def _file_name() -> Column:
    name = F.col("_metadata.file_name")
    path = F.col("_metadata.file_path")
    parent_dir = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    encoded_name = F.when(name.startswith("part-"), parent_dir).otherwise(name)
    decoded_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded_name).otherwise(encoded_name)


def _split_csv_fields(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each line into a ``fields`` struct of strings and add an ``is_too_long`` flag."""
    schema = ", ".join(f"`{name}` string" for name in [*columns, "_misfit"])
    options = {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "_misfit"}
    parsed_df = with_column_once(
        lines_df, "fields", F.from_csv("value", schema, options)
    )
    unquoted = F.regexp_replace("value", r'(?<![^,])(?:"[^"]*+")++', "")
    n_commas = F.regexp_count(unquoted, F.lit(","))
    return parsed_df.withColumn(
        "is_too_long", F.isnotnull("fields._misfit") & (n_commas >= len(columns))
    )


def _cast_field(name: str, data_type: str = "string") -> Column:
    """Cast a field to the given type, returning null if it is empty, missing or unparseable."""
    raw_value = F.col("fields")[name]
    if data_type == "timestamp_ntz":
        return parse_time(raw_value)
    if data_type == "double":
        return F.when(raw_value.rlike(_NUMBER_PATTERN), raw_value.try_cast("double"))
    return raw_value.try_cast(data_type)


def _cast_fields(schema: StructType) -> list[Column]:
    return [
        _cast_field(f.name, f.dataType.simpleString()).alias(f.name) for f in schema
    ]


def _is_malformed(name: str, data_type: str) -> Column:
    return _cast_field(name).isNotNull() & _cast_field(name, data_type).isNull()


def _parse_counts(raw_df: DataFrame, keep_empty_direction: bool = False) -> DataFrame:
    """Parse count lines into typed columns, keeping rejected lines' text in ``set_aside_line``."""
    schema = StructType.fromDDL(COUNT_FILE)
    lines_df = _drop_blank_lines(raw_df).select(
        _file_name().alias("source_file"), "value"
    )
    lines_df = _split_csv_fields(lines_df, schema.names)
    typed_columns = dict(zip(schema.names, _cast_fields(schema)))
    if keep_empty_direction:
        quoted_empty = F.when(F.col("value").rlike(r'\A[^,]*,""(,|\z)'), "")
        typed_columns["direction"] = F.coalesce(
            _cast_field("direction"), quoted_empty
        ).alias("direction")
    is_rejected = F.col("is_too_long")
    for name in ("site_id", "volume"):
        lines_df, typed_columns[name] = with_column_once(
            lines_df, name, typed_columns[name]
        ), F.col(name)
        is_rejected |= _cast_field(name).isNotNull() & F.isnull(name)
    rejected_line = F.when(is_rejected, F.col("value")).alias("set_aside_line")
    return lines_df.select("source_file", *typed_columns.values(), rejected_line)


def _split_valid_and_rejected(parsed_df: DataFrame) -> ParsedCounts:
    rejected_line = F.col("set_aside_line")
    return ParsedCounts(
        parsed_df.where(rejected_line.isNull()).drop("set_aside_line"),
        parsed_df.where(rejected_line.isNotNull()).select(
            "source_file", rejected_line.alias("line_text")
        ),
    )


def load_counts(
    input_dir: str, target: Tables, pattern: str = COUNT_FILES
) -> ParsedCounts:
    """Parse a directory's headerless count files once and write them to ``count_lines``.

    A line is rejected if it has more than six fields, or a non-numeric site ID or volume.
    An unparseable timestamp becomes null and does not cause a rejection.
    """
    raw_df = target.spark.read.text(
        _glob_escaped_paths(target.spark, input_dir, pattern)
    )
    return _split_valid_and_rejected(target.write("count_lines", _parse_counts(raw_df)))


def stream_counts(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    pattern: str = COUNT_FILES,
) -> DataFrame:
    """Stream readings from count files, reporting the rejected line count in each batch's progress.

    A direction of ``""`` is read as an empty string, as in an exported table; a missing one is null.
    """
    raw_df = with_batch_size(spark.readStream, files_per_batch).text(
        f"{input_dir}/{pattern}"
    )
    parsed_df = _parse_counts(raw_df, keep_empty_direction=True).observe(
        "count_lines",
        F.count("*").alias("read"),
        F.count("set_aside_line").alias("set_aside"),
    )
    return _split_valid_and_rejected(parsed_df).readings


def read_sites(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the headerless site registry, dropping lines with extra fields or no integer site ID."""
    schema = StructType.fromDDL(SOURCE_TABLES["sites"])
    lines_df = _drop_blank_lines(
        spark.read.text(_glob_escaped_paths(spark, input_dir, SITES_FILE))
    )
    return (
        _split_csv_fields(lines_df, schema.names)
        .where(~F.col("is_too_long"))
        .select(*_cast_fields(schema))
        .where(F.isnotnull("site_id"))
    )


def read_directions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the directions file, taking column names from its header.

    Known columns use their declared type. Other columns are inferred as the narrowest type that
    fits all of their values.
    """
    (path,) = _glob_escaped_paths(spark, input_dir, DIRECTIONS_FILE)
    first_part = min(storage.glob(spark, f"{path}/part-*"), default=path)
    columns = spark.read.options(header=True, **_CSV_OPTIONS).csv(first_part).columns
    is_header = F.array(*map(_cast_field, columns)).eqNullSafe(F.lit(columns))
    parsed_df = _split_csv_fields(
        _drop_blank_lines(spark.read.text(path)), columns
    ).where(~F.col("is_too_long") & ~is_header)
    declared_schema = StructType.fromDDL(SOURCE_TABLES["directions"])
    column_types = {
        field.name: field.dataType.simpleString() for field in declared_schema
    }
    column_types |= _infer_types(
        parsed_df, [name for name in columns if name not in column_types]
    )
    return parsed_df.select(
        *(_cast_field(name, column_types[name]).alias(name) for name in columns)
    )


def _infer_types(parsed_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    if not columns:
        return {}
    type_exprs = (
        F.when(
            F.bool_or(_is_malformed(name, "double"))
            | (F.count(_cast_field(name)) == 0),
            "string",
        )
        .when(F.bool_or(_is_malformed(name, "bigint")), "double")
        .otherwise("bigint")
        for name in columns
    )
    return dict(zip(columns, parsed_df.agg(*type_exprs).first()))
