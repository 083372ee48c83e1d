"""Select the validated records that can be inserted into a table, given its existing rows.

The order of the checks matters. A record that fails row-level validation is rejected even if
its key already exists. Valid records are deduplicated: the first record for each new key is the
insert candidate and the rest are skipped. Only candidates are checked against foreign key and
unique constraints, and a rejected candidate is never replaced by a later record. This makes
loads idempotent.

'First' means the lowest `record_id`. If a batch represents several consecutive inserts, pass
the columns that order them as `sequence_cols`; these take precedence over all other ordering.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.operators.constraints import UNKNOWN_PARENT, valid_rows
from hayloft.operators.frames import union_by_name
from hayloft.operators.hierarchy import ORPHAN, trace_to_roots
from hayloft.operators.incremental import (
    MAX_BROADCAST_KEYS,
    insert_if_absent,
    prefilter_by_batch_keys,
    filter_new_keys,
)
from hayloft.operators.skew import salted_anti_join
from hayloft.scratch import materialize
from hayloft.specs import Field, TableSpec


def select_insert_candidates(
    validated_df: DataFrame,
    spec: TableSpec,
    existing_df: DataFrame,
    sequence_cols: Sequence[str] = (),
) -> DataFrame:
    """Return a validated batch's insert candidates, with `record_id` and the table's columns."""
    columns = [
        *sequence_cols,
        "record_id",
        *[field.name for field in spec.fields if not field.bookkeeping],
    ]
    # Roots load before children, so a root takes precedence over an earlier child with the same key.
    is_child = [F.col(field.name).isNotNull() for field in spec.self_references]
    valid_df = valid_rows(validated_df).select(columns)
    return insert_if_absent(
        existing_df, valid_df, spec.key, [*sequence_cols, *is_child, "record_id"]
    )


def refusals(
    candidates: DataFrame,
    spec: TableSpec,
    tables: Mapping[str, DataFrame],
    batch_size: int,
    sequence_cols: Sequence[str] = (),
) -> DataFrame:
    """Return `record_id` and `reason` for candidates violating a foreign key or unique constraint.

    `tables` holds the current contents of the target table and its parents, and `batch_size` is
    an upper bound on the number of candidates. Each check shuffles only two narrow columns.
    """

    def get_existing_values(table: str, column: str, candidate_col: str) -> DataFrame:
        values = tables[table].select(F.col(column).alias(candidate_col))
        return prefilter_by_batch_keys(values, candidates, candidate_col, batch_size)

    rejections = []
    for field in spec.foreign_keys:
        parent_keys = get_existing_values(*field.parent, field.name)
        orphans = _find_orphans(candidates, field.name, parent_keys, batch_size)
        if field in spec.self_references:
            orphans = _find_transitive_orphans(
                orphans, candidates, spec.key, field.name, batch_size
            )
        rejections.append(
            _with_rejection_reason(f"{field.name}: {UNKNOWN_PARENT}", orphans)
        )
    for column in spec.unique_columns:
        duplicates = _find_unique_violations(
            candidates,
            column,
            get_existing_values(spec.name, column, column),
            sequence_cols,
        )
        rejections.append(_with_rejection_reason(f"{column}: taken", duplicates))
    if len(rejections) <= 1:
        return (
            rejections[0]
            if rejections
            else _with_rejection_reason("", candidates.limit(0))
        )
    reasons = F.array_join(F.sort_array(F.collect_list("reason")), "; ")
    return union_by_name(rejections).groupBy("record_id").agg(reasons.alias("reason"))


def reject_early_arrivals(
    candidates: DataFrame, field: Field, new_parents: DataFrame, sequence_col: str
) -> DataFrame:
    """Return rejections for candidates that precede their parent in `sequence_col` order."""
    parent_arrivals = new_parents.select(field.parent.column, sequence_col).toDF(
        field.name, "_parent_turn"
    )
    early_df = candidates.join(parent_arrivals, field.name).filter(
        F.col(sequence_col) < F.col("_parent_turn")
    )
    return _with_rejection_reason(f"{field.name}: {UNKNOWN_PARENT}", early_df)


def _with_rejection_reason(reason: str, rejected_df: DataFrame) -> DataFrame:
    return rejected_df.select("record_id", F.lit(reason).alias("reason"))


def _find_orphans(
    candidates: DataFrame, column: str, parent_keys: DataFrame, batch_size: int
) -> DataFrame:
    """Return candidates whose foreign key is not in `parent_keys` (prefiltered to the batch).

    Both join strategies avoid skew from hot keys. A small batch has few keys, so they are
    broadcast. A large batch checks each value once per salt and joins the missing ones back.
    """
    children = candidates.filter(F.col(column).isNotNull())
    keys = parent_keys.toDF(column)
    if batch_size <= MAX_BROADCAST_KEYS:
        return filter_new_keys(children, F.broadcast(keys), [column])
    return salted_anti_join(children, keys, [column], spread_by="record_id")


def _find_transitive_orphans(
    unmatched_df: DataFrame,
    candidates: DataFrame,
    key: str,
    parent: str,
    batch_size: int,
) -> DataFrame:
    """Of the candidates with no stored parent, return those whose ancestry ends at a missing key.

    A parent may be another candidate, so a rejection cascades to all descendants.
    """
    if _find_orphans(
        unmatched_df, parent, candidates.select(key), batch_size
    ).isEmpty():
        return unmatched_df.limit(0)
    links = candidates.select(key).join(unmatched_df.select(key, parent), key, "left")
    orphans = trace_to_roots(materialize(links), key, parent).filter(
        F.col("state") == ORPHAN
    )
    return candidates.join(orphans, key, "left_semi")


def _find_unique_violations(
    candidates: DataFrame,
    column: str,
    existing_df: DataFrame,
    sequence_cols: Sequence[str],
) -> DataFrame:
    """Return candidates whose `column` value duplicates an existing row or an earlier candidate."""
    order_by = [*sequence_cols, "record_id"]
    values = candidates.filter(F.col(column).isNotNull()).select(column, *order_by)
    return filter_new_keys(
        values, insert_if_absent(existing_df, values, column, order_by), ["record_id"]
    )
