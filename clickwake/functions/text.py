"""Text tokenization, trimming, decoding and formatting, without case folding or normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwake.functions.columns import ColumnOrName, as_column

# The space and all control characters below it. By default, Spark's trim removes only spaces.
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def trim_control_and_space(text: ColumnOrName) -> Column:
    """Trim characters in the range U+0000 to U+0020 from both ends."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def try_parse_long(text: ColumnOrName) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def tokens(line: ColumnOrName, keep_empty: bool = True) -> Column:
    """Tokenize a line by splitting on single spaces.

    With ``keep_empty``, repeated and leading spaces produce empty tokens, but trailing spaces do
    not. An empty line produces one empty token, while a line containing only spaces produces none.
    """
    line = as_column(line)
    if not keep_empty:
        return F.array_remove(F.split(line, " "), "")
    trimmed = F.rtrim(line)
    return F.when((trimmed == "") & (line != ""), F.array()).otherwise(
        F.split(trimmed, " ")
    )


def replace_line_breaks(text: ColumnOrName) -> Column:
    """Replace each CR and LF with a space so that the text is written as a single line."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def to_display_string(col: ColumnOrName) -> Column:
    """Cast a column to string, rendering nulls as the string ``null``."""
    return F.coalesce(as_column(col).cast("string"), F.lit("null"))


def decode_utf8(payload: ColumnOrName) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(as_column(payload).cast("string"))


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes."""
    return as_column(text).cast("binary")
