"""Parts of a site-relative URL such as ``/p/lamp?sku=17``. Nothing is percent-decoded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwake.functions.columns import ColumnOrName
from clickwake.functions.text import trim_control_and_space


def url_path(url: ColumnOrName) -> Column:
    """Remove the query string from a URL and trim spaces and control characters."""
    return trim_control_and_space(F.substring_index(url, "?", 1))


def path_segments(path: ColumnOrName) -> Column:
    """Return the distinct, non-empty path segments in sorted order."""
    return F.sort_array(F.array_distinct(F.array_remove(F.split(path, "/"), "")))


def extract_product_sku(url: ColumnOrName) -> Column:
    """Extract the SKU from a trailing ``?sku=<digits>``, or return null if there is no match."""
    digits = F.regexp_extract(url, r"\?sku=([0-9]{1,18})\z", 1)
    return F.nullif(digits, F.lit("")).cast("bigint")
