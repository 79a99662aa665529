"""Read and write text files, and parse delimited lines into typed records."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import prevent_inlining, row_number_in_partition
from clickwake.functions.text import (
    replace_line_breaks,
    try_parse_long,
    trim_control_and_space,
)

PARSE_ERROR = "parse_error"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"

# The string fields of each line format. The event time follows them as the last field.
CLICK_FIELDS = ("user_id", "url")
APP_PAYMENT_FIELDS = ("order_id", "payment_source")
PROVIDER_PAYMENT_FIELDS = ("order_id", "payment_source", "payment_status")

# Separator overrides for click feeds that are not comma-delimited.
CLICK_SEPARATORS = {"edge": " "}

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read UTF-8 text files as one ``line`` per row, including empty lines."""
    return spark.read.text(folder).toDF("line")


def append_lines(rows: DataFrame, folder: str) -> None:
    """Append the ``line`` column to a folder as UTF-8 text files, exactly one line per row.

    Readers treat U+FEFF at the start of a file as a byte order mark (BOM) and strip it. If a file's
    first line starts with that character, a BOM is prepended to preserve it.
    """
    numbered_df = rows.select(
        replace_line_breaks("line").alias("line"),
        row_number_in_partition().alias("row_no"),
    )
    needs_bom = (F.col("row_no") == 0) & F.col("line").startswith(_BYTE_ORDER_MARK)
    output_df = numbered_df.select(
        F.concat(F.when(needs_bom, _BYTE_ORDER_MARK).otherwise(""), "line")
    )
    output_df.write.mode("append").option("maxRecordsPerFile", 0).text(folder)


def parse_delimited(
    lines_df: DataFrame,
    fields: Sequence[str],
    separator: str | Column,
    strict: bool = False,
) -> DataFrame:
    """Split the ``line`` column of a table or stream into trimmed string fields and a ``ts_ms``.

    The separator is a literal string, or a column containing a regular expression for each row.
    Quoting is not supported, empty fields are kept, and extra fields are ignored. A malformed line
    gets a ``parse_error`` and null fields, or fails the job if ``strict`` is set.
    """
    pattern = re.escape(separator) if isinstance(separator, str) else separator
    tokens = F.split("line", pattern, len(fields) + 2)
    raw_event_time = F.get("_pieces", len(fields))
    event_time = try_parse_long(trim_control_and_space(raw_event_time))
    error = F.when(raw_event_time.isNull(), TOO_FEW_FIELDS).when(
        F.col("_time").isNull(), BAD_TIME
    )
    field_exprs = {
        name: F.when(
            F.col("_time").isNotNull(), trim_control_and_space(F.get("_pieces", index))
        )
        for index, name in enumerate(fields)
    }
    parsed_df = (
        lines_df.withColumn("_pieces", prevent_inlining(tokens))
        .withColumn("_time", prevent_inlining(event_time))
        .withColumns({**field_exprs, "ts_ms": F.col("_time"), PARSE_ERROR: error})
        .drop("_pieces", "_time")
    )
    if not strict:
        return parsed_df
    error_message = F.format_string("malformed line (%s): %s", PARSE_ERROR, "line")
    return parsed_df.where(
        F.assert_true(F.col(PARSE_ERROR).isNull(), error_message).isNull()
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records, without the raw line."""
    return parsed_df.where(F.col(PARSE_ERROR).isNull()).drop("line", PARSE_ERROR)


def malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, with their parse errors."""
    fields = {*CLICK_FIELDS, *PROVIDER_PAYMENT_FIELDS, "ts_ms"}
    return parsed_df.where(F.col(PARSE_ERROR).isNotNull()).drop(*fields)


def parse_clicks(
    lines_df: DataFrame,
    separators: Mapping[str, str] = CLICK_SEPARATORS,
    default_separator: str = ",",
    strict: bool = False,
) -> DataFrame:
    """Parse ``user url time`` lines, using the separator for each row's ``feed``."""
    overrides = [
        F.when(F.col("feed") == feed, re.escape(sep))
        for feed, sep in separators.items()
    ]
    separator = F.coalesce(*overrides, F.lit(re.escape(default_separator)))
    return parse_delimited(lines_df, CLICK_FIELDS, separator, strict)


def parse_app_payments(lines_df: DataFrame) -> DataFrame:
    """Parse the app's ``order source time`` lines."""
    return parse_delimited(lines_df, APP_PAYMENT_FIELDS, " ")


def parse_provider_payments(lines_df: DataFrame) -> DataFrame:
    """Parse the providers' ``order source status time`` lines."""
    return parse_delimited(lines_df, PROVIDER_PAYMENT_FIELDS, " ")
