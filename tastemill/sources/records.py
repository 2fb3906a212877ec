"""Parsing, validation and formatting for the recommender's line-based files.

Each ``validate_*_lines`` function keeps every line and adds the typed fields and a ``status``: ``ok``
or the first validation error. :func:`accepted` and :func:`get_rejected_rows` then split valid from
invalid rows, so no line is silently dropped. Quotes are ordinary characters in all formats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    format_string,
    get,
    lit,
    replace,
    size,
    split,
    when,
)

from tastemill.functions.evaluation import once

OK = "ok"

# Format tokens: whitespace to trim, the track catalogue's field delimiter, and the
# punctuation of tuple text, whose fields are delimited by a comma or an escaped tab.
WHITESPACE_CHARS = " \t\r\n"
TRACK_SEPARATOR = "<SEP>"
TUPLE_PUNCTUATION = "() '"
ESCAPED_TAB = r"\t"

# Maximum digit counts guaranteed to fit in an int and a bigint, respectively.
MAX_COUNT_DIGITS = 9
MAX_INDEX_DIGITS = 18

_PROVENANCE_COLUMNS = ("line_id", "file_name", "line", "status")


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``status`` column."""
    return validated_df.filter(col("status") == OK).drop("status")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows to be quarantined."""
    return validated_df.filter(col("status") != OK)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their provenance columns, omitting the typed fields, which are null."""
    return get_rejected_rows(validated_df).select(
        *(name for name in validated_df.columns if name in _PROVENANCE_COLUMNS)
    )


def nullify_raw_if_valid(validated_df: DataFrame, raw_column: str) -> DataFrame:
    """Set the large ``raw_column`` to null in valid rows to reduce storage."""
    return validated_df.withColumn(
        raw_column, when(col("status") != OK, col(raw_column))
    )


def strip_whitespace(line: Column | str) -> Column:
    """Trim leading and trailing whitespace from a line."""
    return btrim(line, lit(WHITESPACE_CHARS))


def is_csv_file() -> Column:
    """Return whether ``file_name`` denotes a comma-delimited play-count file; the others are tab-delimited."""
    return col("file_name").endswith(".csv")


def validate_triplet_lines(lines: DataFrame, separator: str | None = None) -> DataFrame:
    """Parse ``user_id``, ``song_id`` and ``plays``. Infer ``separator`` from the file extension if omitted."""
    if separator is None:
        fields = when(is_csv_file(), _split(strip_whitespace("line"), ",")).otherwise(
            _split(strip_whitespace("line"), "\t")
        )
    else:
        fields = _split(strip_whitespace("line"), separator)
    error_rules = {
        "field_count": size("fields") != 3,
        "empty_id": (_get_field(0) == "") | (_get_field(1) == ""),
        "bad_count": ~_is_unsigned_integer(_get_field(2), MAX_COUNT_DIGITS),
    }
    return _parse_and_validate(
        lines,
        fields,
        error_rules,
        user_id=_get_field(0),
        song_id=_get_field(1),
        plays=_get_field(2).try_cast("int"),
    )


def validate_track_lines(lines: DataFrame) -> DataFrame:
    """Parse the catalogue's ``track_id``, ``song_id``, ``artist`` and ``title``; extra fields are ignored."""
    error_rules = {"field_count": size("fields") < 4, "empty_id": _get_field(1) == ""}
    fields = _split(strip_whitespace("line"), TRACK_SEPARATOR)
    return _parse_and_validate(
        lines,
        fields,
        error_rules,
        track_id=_get_field(0),
        song_id=_get_field(1),
        artist=_get_field(2),
        title=_get_field(3),
    )


def validate_encoded_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user_idx``, ``song_idx`` and ``plays`` from the tuple text produced by :func:`format_encoded_line`."""
    error_rules = {
        "field_count": size("fields") < 5,
        "bad_index": ~(
            _is_unsigned_integer(_get_field(0), MAX_INDEX_DIGITS)
            & _is_unsigned_integer(_get_field(4), MAX_INDEX_DIGITS)
        ),
        "bad_count": ~_is_unsigned_integer(_get_field(3), MAX_COUNT_DIGITS),
    }
    fields = _split(
        replace(_remove_punctuation("line"), lit(ESCAPED_TAB), lit(",")), ","
    )
    return _parse_and_validate(
        lines,
        fields,
        error_rules,
        user_idx=_get_field(0).try_cast("bigint"),
        song_idx=_get_field(4).try_cast("bigint"),
        plays=_get_field(3).try_cast("int"),
    )


def validate_mapping_lines(lines: DataFrame) -> DataFrame:
    """Parse ``song_id`` and ``song_idx`` from the tuple text produced by :func:`format_mapping_line`."""
    error_rules = {
        "field_count": size("fields") < 2,
        "empty_id": _get_field(0) == "",
        "bad_index": ~_is_unsigned_integer(_get_field(1), MAX_INDEX_DIGITS),
    }
    fields = _split(_remove_punctuation("line"), ",")
    return _parse_and_validate(
        lines,
        fields,
        error_rules,
        song_id=_get_field(0),
        song_idx=_get_field(1).try_cast("bigint"),
    )


def format_encoded_line() -> Column:
    """Format an indexed triplet as tuple text."""
    return format_string(
        "((%d, '%s,%s,%d'), %d)", "user_idx", "user_id", "song_id", "plays", "song_idx"
    )


def format_mapping_line() -> Column:
    """Format a song ID-to-index mapping entry as tuple text."""
    return format_string("('%s', %d)", "song_id", "song_idx")


def validate_for_tuple_text(triplets: DataFrame) -> DataFrame:
    """Add a ``status`` indicating whether each triplet can be serialized as tuple text, which has no escaping."""

    def is_alphanumeric(column_name: str) -> Column:
        return col(column_name).rlike(r"\A[A-Za-z0-9]+\z")

    count_status = when(
        col("plays").between(0, 10**MAX_COUNT_DIGITS - 1), OK
    ).otherwise("bad_count")
    status = when(
        is_alphanumeric("user_id") & is_alphanumeric("song_id"), count_status
    ).otherwise("bad_id")
    return triplets.withColumn("status", status)


def _parse_and_validate(
    lines: DataFrame,
    fields: Column,
    error_rules: dict[str, Column],
    **typed_columns: Column,
) -> DataFrame:
    status = when(col("line").isNull() | (strip_whitespace("line") == ""), "blank")
    for error_code, condition in error_rules.items():
        status = status.when(condition, error_code)
    return (
        lines.withColumn("fields", once(fields))
        .withColumn("status", once(status.otherwise(OK)))
        .withColumns(
            {
                name: when(col("status") == OK, value)
                for name, value in typed_columns.items()
            }
        )
        .drop("fields")
    )


def _split(text: Column, separator: str) -> Column:
    """Split on a literal separator. A single non-metacharacter uses the JVM's regex-free fast path."""
    use_fast_path = len(separator) == 1 and separator not in r".$|()[{^?*+\\"
    return split(text, separator if use_fast_path else rf"\Q{separator}\E")


def _get_field(index: int) -> Column:
    return get("fields", index)


def _is_unsigned_integer(field: Column, max_digits: int) -> Column:
    return field.rlike(rf"\A[0-9]{{1,{max_digits}}}\z")


def _remove_punctuation(column_name: str) -> Column:
    cleaned = col(column_name)
    for char in TUPLE_PUNCTUATION:
        cleaned = replace(cleaned, lit(char))
    return cleaned
