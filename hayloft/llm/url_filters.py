"""Point-in-time matching of web captures against URL blocklists and allowlists.

Lists change over time: a domain can be added, removed and added again. Timestamped entries are
converted to validity intervals, and an as-of join finds those active at each capture's fetch time.

A pattern is a host, which also matches its subdomains, and an optional path, which also matches its
subpaths: `example.org` or `blog.example.org/ads`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hayloft.llm.expressions import broadcast_if_small, let, pack_row, unpack_row
from hayloft.scratch import Workspace, materialize

# In ascending priority, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
# Each interval is bucketed by the shortest of these calendar periods that fully contains it.
PERIODS = ("yyyy-MM-dd HH", "yyyy-MM-dd", "yyyy-MM", "yyyy", "'ever'")
MAX_HOST_CHARACTERS = 253

_URL_PATTERN = (
    r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/]*\]|[^/?#:\s]+)(?::\d*)?(?=[/?#]|\s*$)([^?#\s]*)"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot, or null if invalid."""
    host = F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("."))
    return F.when(F.length(host).between(1, MAX_HOST_CHARACTERS), host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Build validity intervals: `list_name`, `pattern`, `action`, `valid_from` and `valid_to`.

    `entries` must have `list_name`, `pattern`, `action` and `effective_at`. An entry is valid until
    the next one for the same list and pattern; `valid_to` is exclusive, and null if there is none.
    A removal only closes the previous interval. Entries are deduplicated, and those without a
    pattern, a timestamp or a known action are dropped. A null list name is treated as its own list.
    """
    pattern = F.concat(
        extract_host(F.col("pattern")),
        F.array_join(_extract_path_segments(F.col("pattern")), ""),
    )
    changes = (
        entries.select(
            F.struct("list_name", pattern.alias("pattern")).alias("subject"),
            F.col("effective_at").cast("timestamp").alias("valid_from"),
            F.array_position(F.lit(list(ACTIONS)), F.col("action"))
            .cast("int")
            .alias("strength"),
        )
        .filter(
            "subject.pattern is not null and valid_from is not null and strength > 0"
        )
        .groupBy("subject", "valid_from")
        .agg(F.element_at(F.lit(list(ACTIONS)), F.max("strength")).alias("action"))
        .withColumn("day", F.to_date("valid_from"))
    )
    # Partition by day to limit skew. Only each day's first change enters the cross-day window.
    next_day = F.lead("first").over(Window.partitionBy("subject").orderBy("day"))
    days = changes.groupBy("subject", "day").agg(F.min("valid_from").alias("first"))
    same_day = F.lead("valid_from").over(
        Window.partitionBy("subject", "day").orderBy("valid_from")
    )
    return (
        changes.join(
            days.select("subject", "day", next_day.alias("next_day")),
            ["subject", "day"],
        )
        .withColumn("valid_to", F.coalesce(same_day, "next_day"))
        .filter(F.col("action") != "remove")
        .select("subject.*", "action", "valid_from", "valid_to")
    )


def with_list_verdict(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `host`, `blocked` and the best matching list entry to rows with `url` and `fetched_at`.

    The entry columns are `list_name`, `pattern`, `valid_from` and `valid_to`. Among active entries,
    the longest host takes precedence, then the longest path, then block over allow. A capture with
    no host, timestamp or active entry is not blocked. All input rows are preserved.
    """
    visit_key = F.struct(
        "url", F.col("fetched_at").cast("timestamp").alias("at")
    ).alias("visit")
    entry_columns = ["list_name", "pattern", "valid_from", "valid_to"]
    with Workspace(captures.sparkSession) as workspace:
        intervals = workspace.keep(_bucket_intervals(validity_intervals(entries)))
        matches = _join_active_intervals(
            captures.select(visit_key).distinct(), intervals
        )
        host_length = F.length(F.substring_index("pattern", "/", 1))
        is_blocked = (F.col("action") == "block").alias("blocked")
        best_match = F.max(
            F.struct(host_length, F.length("pattern"), is_blocked, *entry_columns)
        )
        verdicts = materialize(
            matches.groupBy("visit").agg(best_match.alias("verdict"))
        )
    return (
        captures.select(pack_row(), visit_key)
        .join(verdicts, "visit", "left")
        .select(
            *unpack_row(captures, ["host", "blocked", *entry_columns]),
            extract_host(F.col("visit.url")).alias("host"),
            F.coalesce("verdict.blocked", F.lit(False)).alias("blocked"),
            *[f"verdict.{name}" for name in entry_columns],
        )
    )


def _extract_path_segments(url: Column) -> Column:
    return F.regexp_extract_all(
        F.regexp_extract(url, _URL_PATTERN, 2), F.lit("/[^/]+"), 0
    )


def _bucket_intervals(intervals: DataFrame) -> DataFrame:
    """Add each interval's time bucket as `period` and its index in `PERIODS` as `level`.

    Intervals for the same list and pattern never overlap, so a bucket holds no more of them than it
    has subperiods. This bounds the join fan-out per capture, however long the pattern's history is.
    """
    candidate_levels = [
        F.when(
            F.date_format("valid_from", fmt) == F.date_format("valid_to", fmt), level
        )
        for level, fmt in enumerate(PERIODS)
    ]
    with_level = intervals.withColumn(
        "level", F.coalesce(*candidate_levels, F.lit(len(PERIODS) - 1))
    )
    periods = F.array(*[F.date_format("valid_from", fmt) for fmt in PERIODS])
    return with_level.withColumn("period", F.get(periods, "level"))


def _join_active_intervals(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join visits to intervals, using an equi-join on every candidate pattern and period."""
    interval_count, max_depth, levels = intervals.agg(
        F.count("*"),
        F.max(F.regexp_count("pattern", F.lit("/"))),
        F.collect_set("level"),
    ).first()
    url = F.col("visit.url")
    fetched_at = F.col("visit.at")

    def build_candidate_patterns(labels: Column, segments: Column) -> Column:
        def build_host_patterns(start: Column) -> Column:
            host = F.array_join(F.slice(labels, start, F.size(labels)), ".")
            return F.transform(
                F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_depth or 0))),
                lambda depth: F.concat(
                    host, F.array_join(F.slice(segments, 1, depth), "")
                ),
            )

        return F.flatten(
            F.transform(F.transform(labels, lambda _, i: i + 1), build_host_patterns)
        )

    patterns = let(
        F.split(extract_host(url), r"\."),
        lambda labels: let(
            _extract_path_segments(url),
            lambda segments: build_candidate_patterns(labels, segments),
        ),
    )
    periods = F.array(*[F.date_format(fetched_at, PERIODS[level]) for level in levels])
    return (
        visits.withColumn("pattern", F.explode(patterns))
        .join(
            broadcast_if_small(intervals.select("pattern").distinct(), interval_count),
            "pattern",
            "semi",
        )
        .withColumn("period", F.explode(periods.cast("array<string>")))
        .join(broadcast_if_small(intervals, interval_count), ["pattern", "period"])
        .filter(
            (F.col("valid_from") <= fetched_at)
            & F.coalesce(fetched_at < F.col("valid_to"), F.lit(True))
        )
    )
