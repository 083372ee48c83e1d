"""Type 2 slowly changing dimensions (SCD2).

A dimension holds one row per version of a member. In addition to the member's attributes, it
has `version` (1-based), `valid_from`, `valid_to` (inclusive, null while current) and `is_current`.
Only a change in a tracked column creates a version; untracked changes are picked up with the
next tracked change. A member missing from the source stays current. A version superseded on its
start date has a `valid_to` one day before its `valid_from`, so its validity range is empty.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.operators.incremental import update_from
from hayloft.operators.sequences import with_lag_lead
from hayloft.scratch import materialize


def scd2_changes(
    dimension: DataFrame, source: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the source rows that match no current version. Only these need to be merged."""
    state = F.struct(key, *tracked_cols)
    current = dimension.filter("is_current").select(state.alias("_state"))
    return source.join(current, state == F.col("_state"), "left_anti")


def scd2_expire(
    dimension: DataFrame,
    source: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    run_date: date,
) -> DataFrame:
    """Return the dimension after expiring current versions whose tracked columns have changed."""
    stored_state = F.struct(*tracked_cols)
    return update_from(
        dimension,
        source.select(key, *tracked_cols),
        key,
        when=F.col("is_current") & ~stored_state.eqNullSafe(F.col("source")),
        assignments={
            "valid_to": F.lit(run_date - timedelta(days=1)),
            "is_current": F.lit(False),
        },
    )


def scd2_open(
    dimension: DataFrame, source: DataFrame, key: str, run_date: date
) -> DataFrame:
    """Return a version to insert for each member that is new or whose latest version is expired."""
    latest_versions = dimension.groupBy(key).agg(
        F.max("version").alias("version"), F.bool_or("is_current").alias("is_current")
    )
    without_current = source.join(latest_versions, key, "left").filter(
        ~F.col("is_current").eqNullSafe(True)
    )
    return without_current.withColumns(
        {
            "version": F.zeroifnull("version") + 1,
            "valid_from": F.lit(run_date),
            "valid_to": F.lit(None).cast("date"),
            "is_current": F.lit(True),
        }
    )


def scd2_merge(
    dimension: DataFrame,
    source: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    run_date: date,
    eligible: DataFrame | None = None,
) -> DataFrame:
    """Merge a source with one row per member and return the full dimension.

    Expirations and inserts form a single plan. Write it atomically so that readers never see a
    changed member without a current version. To restrict which source rows may create a version,
    pass them as `eligible`. Columns they lack, such as the surrogate key, are null in new versions.
    """
    expired = scd2_expire(dimension, source, key, tracked_cols, run_date)
    new_versions = scd2_open(
        expired, source if eligible is None else eligible, key, run_date
    )
    return expired.unionByName(new_versions, allowMissingColumns=True)


def scd2_history(
    extracts: DataFrame, key: str, tracked_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Build the full version history in bulk, equivalent to merging the extracts sequentially.

    Each version takes its values from the row that introduced it. Duplicates are removed before
    the shuffle, and the rows of a hot key are distributed across tasks.
    """
    state = F.struct(*tracked_cols)
    extract_date = F.col(time_col).cast("date")
    sequenced = with_lag_lead(extracts.distinct(), key, time_col, state)
    changes = sequenced.filter(~state.eqNullSafe(F.col("_previous")))
    scd_columns = {
        "version": F.col("_position").cast("int"),
        "valid_from": extract_date,
        "valid_to": F.date_sub("_next", 1),
        "is_current": F.col("_next").isNull(),
    }
    versions = with_lag_lead(changes, key, time_col, extract_date).withColumns(
        scd_columns
    )
    return versions.drop("_position", "_previous", "_next")


def join_version_as_of(
    events: DataFrame, dimension: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each event to the version valid as of its `date_col`, with nulls if there is none.

    Each distinct key and date is resolved once, regardless of its event count. The lookup is
    materialized so that adaptive query execution can split a skewed key and date across tasks.
    """
    has_nonempty_range = F.col("is_current") | (
        F.col("valid_from") <= F.col("valid_to")
    )
    is_valid = F.col(date_col).between(
        F.col("valid_from"), F.coalesce("valid_to", date_col)
    )
    lookup_keys = events.select(key, date_col).distinct()
    resolved = materialize(
        lookup_keys.join(dimension.filter(has_nonempty_range), key).filter(is_valid)
    )
    return events.join(resolved, [key, date_col], "left")
