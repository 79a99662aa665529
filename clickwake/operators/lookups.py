"""Looking things up by time in stored tables, without forming pairs of rows."""

from collections.abc import Mapping, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.columns import prevent_inlining, all_not_null
from clickwake.functions.rows import extend_schema
from clickwake.functions.search import with_rank
from clickwake.functions.time import add_millis
from clickwake.operators.timeline import Timeline, running_max, running_last, total
from clickwake.plans.lineage import create_local_relation

# Up to this many versions are sent to every task; more are sorted in among the rows.
MAX_BROADCAST_VERSIONS = 20_000


def count_events_in_range(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    times: tuple[str, str],
    span_ms: tuple[int, int],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Count, for each probe row, its key's events within ``span_ms`` of it, both ends included.

    ``counts`` names conditions on events. For each, the result has ``<name>`` and also
    ``<name>_before``, the number of such events before the span. ``latest_event_ms`` is the time
    of the last event up to the span's end. Probe rows must be distinct, and null keys count 0.

    Events and the two ends of each span are sorted together, and a count is the difference of
    two running totals. So the work grows with the rows, not with the number of close pairs.
    """
    probe_time, event_time = times
    start, event, end = -1, 0, 1
    span_start, span_end = (add_millis(probe_time, offset) for offset in span_ms)
    ends = F.stack(F.lit(2), span_start, F.lit(start), span_end, F.lit(end))
    # Ordering by a hash of the whole row lets a cut fall among rows that share one time.
    spread = F.hash("*").alias("_spread")
    event_marks = events.where(all_not_null(*keys, event_time)).select(
        *keys,
        F.col(event_time).alias("_at"),
        F.lit(event).alias("_mark"),
        spread,
        *(condition.cast("int").alias(name) for name, condition in counts.items()),
    )
    probe_marks = probes.select("*", ends.alias("_at", "_mark"), spread)
    marks = probe_marks.unionByName(event_marks, allowMissingColumns=True)
    totals = Timeline.of(marks, keys, ["_at", "_mark", "_spread"]).running(
        latest_event_ms=running_max(F.when(F.col("_mark") == event, F.col("_at"))),
        **{name: total(name) for name in counts},
    )

    def total_at(mark: int, name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("_mark") == mark, F.col(name))), F.lit(0))

    return (
        totals.rows()
        .where(F.col("_mark") != event)
        .groupBy(*probes.columns)
        .agg(
            *(
                (total_at(end, name) - total_at(start, name)).alias(name)
                for name in counts
            ),
            *(total_at(start, name).alias(f"{name}_before") for name in counts),
            F.max("latest_event_ms").alias("latest_event_ms"),
        )
    )


def join_version_as_of(
    rows: DataFrame,
    order: Sequence[str],
    versions: DataFrame,
    valid_from: str,
    max_broadcast: int = MAX_BROADCAST_VERSIONS,
) -> DataFrame:
    """Give each row the columns of the latest version that is valid at its time, or nulls.

    ``order`` starts with the rows' time. No two versions may be valid from the same time.
    """
    time = order[0]
    few = versions.limit(max_broadcast + 1).collect()
    if len(few) > max_broadcast:
        marks = versions.select(
            F.col(valid_from).alias(time), F.struct("*").alias("_version")
        )
        merged = rows.withColumn("_is_row", F.lit(True)).unionByName(marks, True)
        timeline = Timeline.of(merged, [], [time, "_is_row", *order[1:]])
        found = (
            timeline.running(_version=running_last("_version")).rows().where("_is_row")
        )
        return found.select(*rows.columns, "_version.*")

    few.sort(key=itemgetter(valid_from))
    numbered = [(*version, number) for number, version in enumerate(few, 1)]
    schema = extend_schema(versions, versions.columns, "_version_no int")
    table = create_local_relation(rows.sparkSession, numbered, schema)
    ranked = with_rank(
        rows, "_version_no", F.col(time), [version[valid_from] for version in few]
    )
    # A join may imply a filter on its key.
    ranked = ranked.withColumn("_version_no", prevent_inlining("_version_no"))
    return ranked.join(F.broadcast(table), "_version_no", "left").drop("_version_no")
