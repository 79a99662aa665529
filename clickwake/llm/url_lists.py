"""Point-in-time matching of captured URLs against blocklists and allowlists.

Lists change as domains are sold, cleaned up or taken over. A list's dated entries are converted to
validity intervals, and each capture is matched with an as-of join on its fetch time. The join
unions captures and intervals into one timeline per pattern, so there is no fan-out however often a
pattern changed, and a skewed host with a third of all captures is split into time ranges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.columns import (
    ColumnOrName,
    as_column,
    prevent_inlining,
    null_as_false,
)
from clickwake.llm.frames import ROW_KEY, let, row_key, with_lookup_columns
from clickwake.llm.words import WHITE_SPACE
from clickwake.operators.timeline import Timeline, running_last
from clickwake.plans.lineage import materialize, temporary_tables

# Entry actions in ascending precedence, which breaks ties for the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_REGEX = r"(?s)^(?:(?:[a-zA-Z][\w+.-]*:)?//)?+(?:[^/?#]*@)?+(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"

_MAX_TIME_MICROS = 2**63 - 1
_ENTRY_KEYS = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to ``list_name``, ``pattern``, ``action``, ``valid_from``, ``valid_to`` rows.

    Entries have ``list_name``, ``pattern``, ``action`` (one of ``ACTIONS``), ``effective_at`` and
    a nullable ``expires_at``. A pattern is a host with an optional path; it matches all subdomains
    and subpaths. An entry is valid from ``effective_at`` until it expires or is superseded by a
    later entry for the same list and pattern. ``valid_to`` is exclusive, and null if open-ended.

    Ties on ``effective_at`` prefer block, then allow, then remove, and then the latest expiry.
    Entries without a host, a timestamp or a known action are ignored. A null ``list_name`` is
    treated like any other list name.
    """
    rank = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    expiry = F.coalesce(_to_micros("expires_at"), F.lit(_MAX_TIME_MICROS))
    pattern = let(
        _parse_url("pattern"),
        lambda parts: _build_pattern(parts["labels"], parts["steps"]),
    )
    changes = (
        entries.select(
            "list_name",
            pattern.alias("pattern"),
            _to_micros("effective_at").alias("start"),
            F.struct(rank.alias("rank"), expiry.alias("expiry"), "action").alias(
                "change"
            ),
        )
        .where("pattern is not null and start is not null and change.rank > 0")
        .groupBy(*_ENTRY_KEYS, "start")
        .agg(F.max("change").alias("change"))
    )
    timeline = Timeline.of(materialize(changes, "list-changes"), _ENTRY_KEYS, ["start"])
    stop = F.least("next_start", "change.expiry")
    return (
        timeline.reversed()
        .lagged("start", ["next_start"])
        .rows()
        .where((F.col("change.action") != "remove") & (stop > F.col("start")))
        .select(
            *_ENTRY_KEYS,
            "change.action",
            F.timestamp_micros("start").alias("valid_from"),
            F.timestamp_micros(F.nullif(stop, F.lit(_MAX_TIME_MICROS))).alias(
                "valid_to"
            ),
        )
    )


def judge_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` and the columns of the matching :func:`build_validity_intervals` row.

    The most specific entry active at fetch time applies: the longest host, then the longest path.
    Ties prefer block over allow, and then the list name that sorts last. Scheme, user, port,
    query, fragment and the case of the host are ignored.

    A capture with no matching entry, a null timestamp, or a null, empty or hostless URL is not
    blocked and has nulls in the other added columns. Duplicate captures get the same result. However
    long a URL is, lookups stop at the depth of the deepest listed pattern. Existing columns with
    the output names are replaced.
    """
    key = row_key(url_col, _to_micros(time_col))
    with temporary_tables(captures.sparkSession, "url-lists") as store_temp:
        intervals = store_temp(build_validity_intervals(entries))
        max_depths = intervals.agg(
            *(F.max(depth) for depth in _pattern_depths(F.col("pattern")))
        ).first()
        parsed_captures = captures.select(
            *key,
            _to_micros(time_col).alias("at"),
            prevent_inlining(_parse_url(url_col)).alias("address"),
        )
        patterns = _candidate_patterns(
            F.col("address"), *(depth or 0 for depth in max_depths)
        )
        lookups = (
            parsed_captures.where("at is not null")
            .select(*ROW_KEY, "at", F.explode(patterns).alias("pattern"))
            .join(store_temp(intervals.select(*_ENTRY_KEYS).distinct()), "pattern")
        )
        interval_starts = intervals.select(
            *_ENTRY_KEYS,
            _to_micros("valid_from").alias("at"),
            F.struct("*").alias("entry"),
        )
        events = store_temp(
            lookups.unionByName(interval_starts, allowMissingColumns=True)
        )
        active_entries = materialize(_resolve_active_entries(events), "url-verdicts")

    def build_output_columns(row: Column) -> dict[str, Column]:
        entry = {name: row["entry"][name] for name in intervals.columns}
        return {"blocked": null_as_false(entry["action"] == "block"), **entry}

    return with_lookup_columns(captures, key, active_entries, build_output_columns)


def _resolve_active_entries(events: DataFrame) -> DataFrame:
    """As-of join lookups to intervals and keep the highest-precedence active entry per capture."""
    # An interval start has a null row key, so it sorts before a lookup with the same timestamp.
    timeline = Timeline.of(events, _ENTRY_KEYS, ["at", ROW_KEY[0]])
    latest = F.col("latest")
    precedence = F.struct(
        *_pattern_depths(latest["pattern"]), latest["action"] == "block", "list_name"
    )
    return (
        timeline.running(latest=running_last("entry"))
        .rows()
        .where(F.col(ROW_KEY[0]).isNotNull() & latest.isNotNull())
        .where(~null_as_false(F.col("at") >= _to_micros(latest["valid_to"])))
        .groupBy(*ROW_KEY)
        .agg(F.max_by(latest, precedence).alias("entry"))
    )


def _to_micros(timestamp: ColumnOrName) -> Column:
    return F.unix_micros(as_column(timestamp).cast("timestamp"))


def _parse_url(url_col: str) -> Column:
    """Parse a URL into a struct of host labels (``labels``) and path segments (``steps``)."""

    def split_non_empty(text: Column, separator: str) -> Column:
        return F.array_remove(F.split(text, separator), "")

    host, path = (
        F.regexp_extract(F.btrim(url_col, F.lit(WHITE_SPACE)), _URL_REGEX, n)
        for n in (1, 2)
    )
    return F.struct(
        split_non_empty(F.lower(host), r"\.").alias("labels"),
        split_non_empty(path, "/").alias("steps"),
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.when(
        F.size(labels) > 0, F.concat_ws("/", F.array_join(labels, "."), segments)
    )


def _pattern_depths(pattern: Column) -> tuple[Column, Column]:
    """Return the number of host labels and the number of path segments in a pattern."""
    n_labels = F.regexp_count(F.substring_index(pattern, "/", 1), F.lit(r"\.")) + 1
    return n_labels, F.regexp_count(pattern, F.lit("/"))


def _candidate_patterns(
    parsed_url: Column, max_labels: int, max_segments: int
) -> Column:
    """Return a URL's host-suffix and path-prefix patterns, up to the given maximum depths."""
    labels = parsed_url["labels"]
    segments = parsed_url["steps"]

    def depth_range(parts: Column, limit: int) -> Column:
        return F.sequence(F.lit(0), F.least(F.size(parts), F.lit(limit)))

    def build_host_patterns(n_labels: Column) -> Column:
        host = F.slice(labels, F.size(labels) - n_labels + 1, n_labels)
        depths = depth_range(segments, max_segments)
        return F.transform(
            depths,
            lambda n_segments: _build_pattern(host, F.slice(segments, 1, n_segments)),
        )

    return F.array_compact(
        F.flatten(F.transform(depth_range(labels, max_labels), build_host_patterns))
    )
