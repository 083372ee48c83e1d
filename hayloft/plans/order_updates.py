"""Status updates from re-sent orders, which the insert-only load would otherwise skip."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.model.operational import ORDER_HEADER
from hayloft.operators.constraints import (
    UNKNOWN_PARENT,
    apply_defaults,
    invalid_rows,
    valid_rows,
    validate,
)
from hayloft.operators.frames import union_by_name
from hayloft.operators.incremental import (
    last_per_key,
    prefilter_by_batch_keys,
    filter_new_keys,
    update_from,
)
from hayloft.plans.load import get_quarantine
from hayloft.scratch import Workspace, materialize
from hayloft.sources.staging import stage_messages
from hayloft.sources.tables import Layer

RESTATEMENTS_SCHEMA = (
    "sales_key bigint, order_line_code string, order_code string, old_status string, "
    "new_status string, record_id bigint, sent_at timestamp_ntz"
)


def get_latest_messages(validated: DataFrame) -> DataFrame:
    """Return the latest valid message per order by `sent_at`, breaking ties by latest arrival."""
    return last_per_key(valid_rows(validated), ["order_code"], ["sent_at", "record_id"])


def merge_orders(
    layer: Layer, messages: DataFrame, customers: DataFrame, run_date: date
) -> DataFrame:
    """Upsert order messages: update only the status of existing orders and insert new orders.

    Only files containing an updated order are rewritten. Invalid messages and new orders for
    unknown customers are quarantined. Returns the `order_code` of each changed order and its
    `action`, 'updated' or 'inserted'.
    """
    table = layer[ORDER_HEADER.name]
    existing = table.read()
    validated = materialize(
        validate(stage_messages(messages, ORDER_HEADER, run_date), ORDER_HEADER)
    )
    prefiltered = prefilter_by_batch_keys(
        existing, validated, "order_code", validated.count()
    )
    stored_status = prefiltered.select(
        "order_code", F.col("status").alias("stored_status")
    )
    changes = materialize(
        get_latest_messages(validated)
        .join(stored_status, "order_code", "left")
        .filter(~F.col("status").eqNullSafe(F.col("stored_status")))
    )
    updates = changes.filter(F.col("stored_status").isNotNull()).select(
        "order_code", "status"
    )
    new_orders = changes.filter(F.col("stored_status").isNull())
    inserts = new_orders.join(customers, "customer_code", "left_semi")

    orphan_orders = filter_new_keys(new_orders, customers, ["customer_code"])
    rejected = validated.join(orphan_orders, "record_id", "left_semi").withColumn(
        "reason", F.lit(f"customer_code: {UNKNOWN_PARENT}")
    )
    get_quarantine(layer, ORDER_HEADER).add(
        union_by_name([invalid_rows(validated), rejected])
    )

    inserts_with_defaults = apply_defaults(inserts, ORDER_HEADER.fields, run_date)
    table.rewrite(
        lambda df: df.join(updates, "order_code", "left_semi"),
        lambda df: union_by_name(
            [_with_status(df, updates, "status"), inserts_with_defaults]
        ),
    )
    return union_by_name(
        df.select("order_code", F.lit(action).alias("action"))
        for action, df in (("updated", updates), ("inserted", inserts))
    )


def restate_sales(warehouse: Layer, messages: DataFrame, run_date: date) -> DataFrame:
    """Update each order's existing sales facts with the status from its latest valid message.

    Keys and other columns are unchanged, and only files containing a changed fact are rewritten.
    Invalid messages are quarantined. Returns the full restatement log, which is written first and
    records each change only once, so a restart completes an interrupted run.
    """
    facts = warehouse["fact_sales"]
    audit_log = warehouse.side_table("audit/restatements", RESTATEMENTS_SCHEMA)
    with Workspace(warehouse.spark) as workspace:
        staged = stage_messages(messages, ORDER_HEADER, run_date)
        validated = workspace.keep(validate(staged, ORDER_HEADER))
        get_quarantine(warehouse, ORDER_HEADER).add(invalid_rows(validated))
        latest = get_latest_messages(validated).select(
            "order_code", "status", "record_id", "sent_at"
        )
        latest = workspace.keep(latest)
        batch_size = latest.count()

        def find_stale_facts(df: DataFrame) -> DataFrame:
            matched = prefilter_by_batch_keys(
                df, latest, "order_code", batch_size
            ).join(latest, "order_code")
            return matched.filter(F.col("order_status") != F.col("status"))

        column_renames = {"order_status": "old_status", "status": "new_status"}
        changes = (
            find_stale_facts(facts.read())
            .withColumnsRenamed(column_renames)
            .select(*audit_log.schema.names)
        )
        changes = workspace.keep(changes)
        if not changes.isEmpty():
            audit_log.append(
                filter_new_keys(
                    changes, audit_log.read(), ["sales_key", "record_id", "sent_at"]
                )
            )
            facts.rewrite(
                find_stale_facts, lambda df: _with_status(df, latest, "order_status")
            )
    return audit_log.read()


def _with_status(df: DataFrame, statuses: DataFrame, status_col: str) -> DataFrame:
    source = statuses.select("order_code", "status")
    return update_from(
        df, source, "order_code", F.lit(True), {status_col: F.col("source.status")}
    )
