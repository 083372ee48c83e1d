"""Erasure of personal data (PII) for long-inactive customers, preserving all keys."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hayloft.concurrency import run_concurrently
from hayloft.functions.csv import first_field
from hayloft.model.operational import CUSTOMER
from hayloft.operators.frames import union_by_name
from hayloft.operators.incremental import filter_new_keys, update_from
from hayloft.plans.load import get_quarantine
from hayloft.plans.release import release
from hayloft.plans.store import Store
from hayloft.scratch import materialize
from hayloft.sources.staging import HEADER_LINE
from hayloft.sources.tables import ParquetTable

ERASED_DOMAIN = "@erased.invalid"
ERASURES_SCHEMA = "customer_code string, last_active date, records_removed bigint"


class ErasureResult(NamedTuple):
    """Per-customer `last_active`, `erased` and `records_removed`, plus paths pending cleanup.

    `leftovers` lists superseded directories from earlier runs that may still contain erased values.
    The library deletes only what it wrote in the same run, so remove these to complete the erasure.
    """

    customers: DataFrame
    leftovers: list[str]


def erase_dormant(
    store: Store, cutoff: date, activity: Mapping[str, DataFrame]
) -> ErasureResult:
    """Erase customers whose last registration, order or rental activity was before `cutoff`.

    `activity` contains `order_header` and `rental`. Contact data is redacted in the customer table
    and its dimension, and the customers' records are purged from the archive and quarantine.
    Customer codes are logged first and every step is idempotent, so a restart completes an
    interrupted run. Reports are not modified: republish them and delete their earlier versions.
    """
    table = store.operational[CUSTOMER.name]
    dimension = store.warehouse["dim_customer"]
    quarantine = get_quarantine(store.operational, CUSTOMER)
    audit_log = store.operational.side_table("audit/erasures", ERASURES_SCHEMA)
    customers = _compute_last_active(table.read(), activity)
    customers = materialize(
        customers.withColumn("erased", F.col("last_active") < cutoff)
    )
    dormant = customers.filter("erased")

    counts = (
        _filter_customer_records(store.archive.read()).groupBy("customer_code").count()
    )
    entries = filter_new_keys(dormant, audit_log.read(), ["customer_code"]).join(
        counts, "customer_code", "left"
    )
    audit_log.append(entries.withColumn("records_removed", F.zeroifnull("count")))

    handlers = {
        table: _redact_contact_data,
        dimension: _redact_contact_data,
        store.archive: _purge_customer_records,
        quarantine: _purge_customer_records,
    }
    run_concurrently(
        table.spark,
        [partial(handler, target, dormant) for target, handler in handlers.items()],
    )
    release(store.warehouse)
    remaining_paths = [
        path for target in handlers for path in target.discard_superseded()
    ]
    removed_counts = audit_log.read().select("customer_code", "records_removed")
    return ErasureResult(
        customers.join(removed_counts, "customer_code", "left").fillna(0),
        remaining_paths,
    )


def _compute_last_active(
    customers: DataFrame, activity: Mapping[str, DataFrame]
) -> DataFrame:
    sources = (
        (customers, F.col("registration_date")),
        (activity["order_header"], F.col("order_date")),
        (activity["rental"], F.greatest("rental_date", "return_date")),
    )
    activity_dates = union_by_name(
        df.select(
            "customer_code",
            event_date.alias("day"),
            F.lit(df is customers).alias("is_account"),
        )
        for df, event_date in sources
    )
    latest = activity_dates.groupBy("customer_code").agg(
        F.max("day").alias("last_active"), F.bool_or("is_account").alias("has_account")
    )
    return latest.filter("has_account").drop("has_account")


def _redact_contact_data(table: ParquetTable, dormant: DataFrame) -> None:
    redactions = {
        "email": F.concat("customer_code", F.lit(ERASED_DOMAIN)),
        **dict.fromkeys(["first_name", "last_name"], F.lit("")),
        **dict.fromkeys(["phone", "address", "city"], F.lit(None).cast("string")),
    }
    assignments = {
        name: value for name, value in redactions.items() if name in table.schema.names
    }
    _replace(
        table,
        lambda df: update_from(df, dormant, "customer_code", F.lit(True), assignments),
    )


def _purge_customer_records(table: ParquetTable, dormant: DataFrame) -> None:
    def drop_dormant(df: DataFrame) -> DataFrame:
        retained = filter_new_keys(
            _filter_customer_records(df), dormant, ["customer_code"]
        )
        return union_by_name([retained, df.filter(_extract_customer_code().isNull())])

    _replace(table, drop_dormant)


def _replace(table: ParquetTable, transform: Callable[[DataFrame], DataFrame]) -> None:
    """Transform and overwrite the whole table so that all earlier directories can be deleted."""
    if table.exists():
        table.replace(transform(table.read()))


def _filter_customer_records(records: DataFrame) -> DataFrame:
    return records.withColumn("customer_code", _extract_customer_code()).dropna(
        subset=["customer_code"]
    )


def _extract_customer_code() -> Column:
    is_customer_record = (F.col("feed") == CUSTOMER.name) & ~F.col(
        "line_no"
    ).eqNullSafe(HEADER_LINE)
    return F.when(is_customer_record, first_field(F.col("raw_text")))
