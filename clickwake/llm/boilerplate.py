"""Remove boilerplate lines shared by many sites, such as cookie notices and licence lines.

Counting distinct sites rather than occurrences preserves lines repeated within one large site. Each
line hash gets a HyperLogLog sketch of its sites. Sketches merge during partial aggregation, so a
line found on every page costs one small row per task. Only lines with an estimate near the
threshold are recounted exactly, so sketch error does not affect which lines are removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.llm.frames import ROW_KEY, let, row_key, with_lookup_columns
from clickwake.llm.words import WHITE_SPACE
from clickwake.plans.lineage import materialize, temporary_tables

MIN_SITES = 10
SKETCH_BITS = 10

# Estimates within this many standard errors of the threshold are recounted exactly.
_STANDARD_ERRORS = 8


def cross_site_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Return ``line_hash``, ``n_sites`` and ``is_exact`` for lines on at least ``min_sites`` sites.

    A sketch has ``2 ** sketch_bits`` registers. With fewer, more lines need an exact count.
    """
    margin = min_sites * _STANDARD_ERRORS * 1.04 / 2 ** (sketch_bits / 2)
    docs_with_site = docs.where(F.col(site_col).isNotNull())
    occurrences = _explode_line_hashes(
        docs_with_site, text_col, F.xxhash64(site_col).alias("site")
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    n_sites = F.col("n_sites")

    with temporary_tables(docs.sparkSession, "line-spread") as materialize_temp:
        approx_counts = occurrences.groupBy("line_hash").agg(estimate.alias("n_sites"))
        candidates = materialize_temp(
            approx_counts.where(n_sites >= min_sites - margin)
        )
        above_margin = candidates.where(n_sites > min_sites + margin)
        exact_counts = (
            occurrences.join(
                candidates.where(n_sites <= min_sites + margin), "line_hash", "semi"
            )
            .groupBy("line_hash")
            .agg(F.count_distinct("site").alias("n_sites"))
            .where(n_sites >= min_sites)
        )
        lines = above_margin.withColumn("is_exact", F.lit(False)).union(
            exact_counts.withColumn("is_exact", F.lit(True))
        )
        return materialize(lines, "cross-site-lines")


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites, and add ``n_removed_lines``.

    Lines are split on ``\\n`` and compared after trimming whitespace, regardless of length. Blank
    lines are kept. Null and empty texts are unchanged, and a text that loses all its lines becomes
    empty. Rows with a null site are excluded from the counts but still cleaned. Rows with null or
    duplicate ids are cleaned too, and duplicate rows do not affect the counts. An input column
    named ``n_removed_lines`` is replaced.
    """
    boilerplate = cross_site_lines(docs, min_sites, sketch_bits, text_col, site_col)
    key_cols = row_key(id_col, text_col)
    with temporary_tables(docs.sparkSession, "line-cuts"):
        matched_lines = _explode_line_hashes(docs, text_col, *key_cols).join(
            boilerplate, "line_hash", "semi"
        )
        by_document = matched_lines.groupBy(*ROW_KEY).agg(
            F.collect_set("line_no").alias("line_nos")
        )
        removals = materialize(by_document, "line-cuts")

    def build_result_columns(removal: Column) -> dict[str, Column]:
        text = F.col(text_col)
        return {
            text_col: F.when(removal.isNull(), text).otherwise(
                _remove_lines(text, removal["line_nos"])
            ),
            "n_removed_lines": F.coalesce(
                F.array_size(removal["line_nos"]), F.lit(0)
            ).cast("long"),
        }

    return with_lookup_columns(docs, key_cols, removals, build_result_columns)


def _explode_line_hashes(
    docs: DataFrame, text_col: str, *passthrough_cols: Column
) -> DataFrame:
    """Return ``passthrough_cols``, ``line_no`` and ``line_hash`` for each non-blank line."""
    trimmed_line = F.btrim("line", F.lit(WHITE_SPACE))
    # Explode in a separate select, or the passthrough columns would be recomputed for every line.
    return (
        docs.select(*passthrough_cols, F.split(text_col, "\n").alias("lines"))
        .select("*", F.posexplode_outer("lines").alias("line_no", "line"))
        .where(trimmed_line != "")
        .withColumn("line_hash", F.xxhash64(trimmed_line))
        .drop("lines", "line")
    )


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
