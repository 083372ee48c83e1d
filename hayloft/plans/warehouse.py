"""Build and incrementally refresh the dimensional warehouse from the operational tables.

Each run loads all new rows, including late-arriving ones. The goat dimension is SCD Type 2. All
other dimensions and the facts are insert-only, so product prices and order statuses keep the
values from their first load.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.concurrency import run_in_dependency_order, run_concurrently
from hayloft.functions.text import city_of
from hayloft.model.dimensional import TRACKED_GOAT_COLUMNS
from hayloft.model.operational import ORDER_LINE, RENTAL
from hayloft.model.periods import CALENDAR, Calendar
from hayloft.operators.dimensional import date_dimension
from hayloft.operators.frames import union_by_name
from hayloft.operators.hierarchy import with_parent_label
from hayloft.operators.incremental import (
    assign_keys,
    prefilter_by_batch_keys,
    date_in,
    filter_new_keys,
    filter_new_keys_by_day,
)
from hayloft.operators.scd2 import (
    scd2_changes,
    scd2_expire,
    scd2_history,
    scd2_merge,
    scd2_open,
)
from hayloft.plans.facts import (
    build_new_bridge_rows,
    build_rental_facts,
    build_sales_facts,
)
from hayloft.plans.progress import (
    LOAD_DATE_COLUMN,
    Fingerprints,
    LoadProgress,
    daily_fingerprints,
)
from hayloft.scratch import Workspace
from hayloft.sources.dataset import SCHEMAS
from hayloft.sources.tables import Layer, ParquetTable, Transform

logger = logging.getLogger(__name__)

SOURCES = {
    "bridge_order_goat": ORDER_LINE,
    "fact_sales": ORDER_LINE,
    "fact_rental": RENTAL,
}


def get_outside_calendar_table(warehouse: Layer, fact_name: str) -> ParquetTable:
    """Return the table of order lines or rentals that the last run deferred for out-of-range dates.

    They load into `fact_name` automatically once a run's calendar covers them.
    """
    schema = "code string, first_day date, last_day date"
    return warehouse.side_table(f"outside_calendar/{fact_name}", schema)


def extend_calendar(
    source: Mapping[str, DataFrame], base_calendar: Calendar = CALENDAR
) -> Calendar:
    """Extend `base_calendar` by whole years to cover every order and rental date."""
    order_dates_df = source["order_header"].select("order_date")
    rental_dates_df = source["rental"].select(
        F.explode(F.array("rental_date", "return_date"))
    )
    dates_df = union_by_name(df.toDF("day") for df in (order_dates_df, rental_dates_df))
    min_year, max_year = dates_df.agg(
        F.year(F.min("day")), F.year(F.max("day"))
    ).first()
    if min_year is None:
        return base_calendar
    return base_calendar.spanning(
        Calendar(date(min_year, 1, 1), date(max_year, 12, 31))
    )


@dataclass(frozen=True)
class WarehouseRefresh:
    """A single refresh of `warehouse` from the operational tables in `source`.

    A scratch warehouse can skip unused dimensions by listing them in `without`. Their sources are
    not required, their keys stay null, and goats are not dropped for an unmatched breed. A
    persistent warehouse needs every dimension, because keys in stored rows are never backfilled.
    """

    warehouse: Layer
    source: Mapping[str, DataFrame]
    run_date: date
    calendar: Calendar = CALENDAR
    without: Collection[str] = ()

    def run(self, tables: Collection[str] | None = None) -> None:
        """Refresh all tables, or only `tables` and the dimensions they reference.

        Cost scales with the new rows: changes are detected by daily fingerprints, deferred rows are
        retried from a separate table, and only the affected parts of a fact table are read.
        """
        targets = self._with_dimensions(
            self.warehouse.specs if tables is None else tables
        )
        source_specs = list({SOURCES[name] for name in targets & SOURCES.keys()})
        scans = [
            partial(daily_fingerprints, self.source[spec.name], spec.key)
            for spec in source_specs
        ]
        stored_calendar, *fingerprints = run_concurrently(
            self.warehouse.spark, [self._stored_calendar, *scans]
        )
        line_fingerprints, rental_fingerprints = map(
            dict(zip(source_specs, fingerprints)).get, (ORDER_LINE, RENTAL)
        )
        # The calendar never shrinks and stays contiguous.
        calendar = self.calendar.spanning(stored_calendar or self.calendar)
        self._build(
            targets - {"dim_date"} if calendar == stored_calendar else targets,
            dim_date=partial(self._dates, calendar),
            bridge_order_goat=partial(self._extend_bridge, line_fingerprints),
            fact_sales=partial(self._extend_sales, calendar, line_fingerprints),
            fact_rental=partial(self._extend_rentals, calendar, rental_fingerprints),
        )

    def run_once(self, tables: Collection[str]) -> None:
        """Like `run` on an empty warehouse, but without saving incremental load state."""
        calendar = self.calendar

        def load_sales() -> None:
            lines_df = self.source["order_line"]
            headers_df = self.source["order_header"]
            self._append("fact_sales", self._sales(calendar, headers_df, lines_df))

        def load_rentals() -> None:
            self._append("fact_rental", self._rentals(calendar, self.source["rental"]))

        self._build(
            self._with_dimensions(tables),
            dim_date=partial(self._dates, calendar),
            bridge_order_goat=lambda: self._bridge(self.source["order_line"]),
            fact_sales=load_sales,
            fact_rental=load_rentals,
        )

    def _build(self, targets: Collection[str], **steps: Callable[[], None]) -> None:
        steps |= {
            "dim_breed": self._breeds,
            "dim_goat": self._goats,
            "dim_customer": self._customers,
            "dim_product_category": self._categories,
            "dim_product": self._products,
        }
        logger.info("Refreshing %s", sorted(targets))
        specs = [spec for spec in self.warehouse.specs.values() if spec.name in targets]
        run_in_dependency_order(
            self.warehouse.spark, specs, lambda spec: steps[spec.name]
        )

    def _stored_calendar(self) -> Calendar | None:
        table = self.warehouse["dim_date"]
        if not table.exists():
            return None
        min_date, max_date = (
            table.read().agg(F.min("full_date"), F.max("full_date")).first()
        )
        return Calendar(min_date, max_date) if min_date else None

    def _with_dimensions(self, tables: Collection[str]) -> set[str]:
        specs = self.warehouse.specs
        parents = {parent for name in tables for parent in specs[name].parent_tables}
        parents -= set(self.without)
        return set(tables) | (self._with_dimensions(parents) if parents else set())

    def _dates(self, calendar: Calendar) -> None:
        table = self.warehouse["dim_date"]
        dates_df = date_dimension(self.warehouse.spark, calendar.first, calendar.last)
        table.append(filter_new_keys(dates_df, table.read(), ["date_key"]))

    def _breeds(self) -> None:
        self._append("dim_breed", self._unloaded("breed", "dim_breed", "breed_code"))

    def _customers(self) -> None:
        customers_df = self._unloaded("shop_customer", "dim_customer", "customer_code")
        self._append(
            "dim_customer", customers_df.withColumn("city", city_of("address"))
        )

    def _categories(self) -> None:
        flattened_df = with_parent_label(
            self.source["product_category"],
            key="category_code",
            parent="parent_category_code",
            label="category_name",
        )
        existing_df = self.warehouse["dim_product_category"].read()
        self._append(
            "dim_product_category",
            filter_new_keys(flattened_df, existing_df, ["category_code"]),
        )

    def _products(self) -> None:
        categories_df = self.warehouse["dim_product_category"].read()
        products_df = self._unloaded("product", "dim_product", "product_code")
        self._append("dim_product", products_df.join(categories_df, "category_code"))

    def _goats(self) -> None:
        table = self.warehouse["dim_goat"]
        scd2_args = ("goat_code", TRACKED_GOAT_COLUMNS)
        existing_df = table.read()
        goats_df = self.source["goat"]
        add_breed_key = partial(
            _with_breed_key, self.warehouse, "dim_breed" not in self.without
        )
        if not table.exists():
            initial_df = scd2_merge(
                existing_df, add_breed_key(goats_df), *scd2_args, self.run_date
            )
            self._append("dim_goat", initial_df)
            return
        with Workspace(table.spark) as workspace:
            # Materialize the changes so Spark knows they are small and avoids shuffling the history.
            changes_df = workspace.keep(scd2_changes(existing_df, goats_df, *scd2_args))
            if changes_df.isEmpty():
                return
            history_df = existing_df.join(changes_df, "goat_code", "left_semi")
            history_df = scd2_expire(history_df, changes_df, *scd2_args, self.run_date)
            new_versions_df = scd2_open(
                history_df, add_breed_key(changes_df), "goat_code", self.run_date
            )

            def merge_changes(df: DataFrame) -> DataFrame:
                df = scd2_expire(df, changes_df, *scd2_args, self.run_date)
                # Write expired versions to separate files, which are never rewritten.
                versions_df = union_by_name(
                    [
                        df.filter("not is_current"),
                        df.filter("is_current"),
                        new_versions_df,
                    ]
                )
                return assign_keys(versions_df, "goat_key", table.highest("goat_key"))

            table.rewrite(
                lambda df: df.filter("is_current").join(changes_df, "goat_code"),
                merge_changes,
            )

    def _sales(
        self, calendar: Calendar, headers_df: DataFrame, lines_df: DataFrame
    ) -> DataFrame:
        dimension_dfs = [
            None if name in self.without else self.warehouse[name].read()
            for name in ("dim_customer", "dim_product", "dim_goat")
        ]
        return build_sales_facts(
            lines_df, headers_df.filter(calendar.covers("order_date")), *dimension_dfs
        )

    def _rentals(self, calendar: Calendar, rentals_df: DataFrame) -> DataFrame:
        in_calendar_df = rentals_df.filter(
            calendar.covers("rental_date", "return_date")
        )
        return build_rental_facts(
            in_calendar_df, *self.warehouse.read("dim_customer", "dim_goat")
        )

    def _bridge(self, lines_df: DataFrame) -> None:
        dim_goat_df, existing_df = self.warehouse.read("dim_goat", "bridge_order_goat")
        self._append(
            "bridge_order_goat",
            build_new_bridge_rows(lines_df, dim_goat_df, existing_df),
        )

    def _extend_sales(self, calendar: Calendar, fingerprints: Fingerprints) -> None:
        def build_facts(lines_df: DataFrame) -> DataFrame:
            headers_df = self.source["order_header"]
            if self.warehouse["fact_sales"].exists():
                headers_df = prefilter_by_batch_keys(
                    headers_df, lines_df, "order_code", lines_df.count()
                )
            return self._sales(calendar, headers_df, lines_df)

        def find_out_of_range(lines_df: DataFrame) -> DataFrame:
            headers_df = self.source["order_header"].filter(
                ~calendar.covers("order_date")
            )
            line_dates_df = lines_df.join(
                headers_df.select("order_code", "order_date"), "order_code"
            )
            return line_dates_df.select("order_line_code", "order_date", "order_date")

        self._extend("fact_sales", fingerprints, build_facts, find_out_of_range)

    def _extend_rentals(self, calendar: Calendar, fingerprints: Fingerprints) -> None:
        def find_out_of_range(rentals_df: DataFrame) -> DataFrame:
            date_columns = ("rental_date", "return_date")
            return rentals_df.filter(~calendar.covers(*date_columns)).select(
                "rental_code", *date_columns
            )

        self._extend(
            "fact_rental",
            fingerprints,
            partial(self._rentals, calendar),
            find_out_of_range,
        )

    def _extend_bridge(self, fingerprints: Fingerprints) -> None:
        # A new goat version also needs bridge rows for that goat's historical orders.
        progress = LoadProgress(
            self.warehouse, "bridge_order_goat", fingerprints, "dim_goat"
        )
        if progress.changed_days or not self.warehouse["bridge_order_goat"].exists():
            self._bridge(self.source["order_line"].filter(progress.is_changed()))
            progress.save()

    def _extend(
        self,
        name: str,
        fingerprints: Fingerprints,
        build_facts: Transform,
        find_out_of_range: Transform,
    ) -> None:
        """Load facts from changed days and previously deferred rows, deferring any that cannot load."""
        table, spec = self.warehouse[name], SOURCES[name]
        progress = LoadProgress(self.warehouse, name, fingerprints)
        retry_table = self.warehouse.side_table(f"waiting/{name}", SCHEMAS[spec.name])
        existing_df = table.read()
        is_changed = progress.is_changed()
        source_df = self.source[spec.name].select(*retry_table.schema.names)
        with Workspace(table.spark) as workspace:
            if not table.exists():
                facts_df = self._append(name, build_facts(source_df))
                unmatched_fingerprints = (
                    fingerprints.items()
                    - daily_fingerprints(facts_df, spec.key).items()
                )
                is_incomplete = date_in(LOAD_DATE_COLUMN, dict(unmatched_fingerprints))
                source_df, facts_df = source_df.filter(is_incomplete), facts_df.filter(
                    is_incomplete
                )
            else:
                new_df = source_df.limit(0)
                if progress.changed_days:
                    changed_dfs = source_df.filter(is_changed), existing_df.filter(
                        is_changed
                    )
                    new_df = workspace.keep(
                        filter_new_keys_by_day(*changed_dfs, spec.key, LOAD_DATE_COLUMN)
                    )
                source_df = union_by_name(
                    [new_df, retry_table.read().filter(~is_changed)]
                )
                facts_df = workspace.keep(build_facts(source_df))
                if daily_counts := dict(
                    facts_df.groupBy(LOAD_DATE_COLUMN).count().collect()
                ):
                    # An interrupted run may have loaded rows that are still in the retry table.
                    loaded_df = existing_df.filter(
                        date_in(LOAD_DATE_COLUMN, daily_counts)
                    )
                    if loaded_df.select(spec.key).isEmpty():
                        self._append(name, facts_df)
                    else:
                        loaded_df = prefilter_by_batch_keys(
                            loaded_df, facts_df, spec.key, sum(daily_counts.values())
                        )
                        self._append(
                            name, filter_new_keys(facts_df, loaded_df, [spec.key])
                        )
            deferred_df = retry_table.replace(
                filter_new_keys(source_df, facts_df, [spec.key])
            )
        report_table = get_outside_calendar_table(self.warehouse, name)
        write_report = partial(
            report_table.replace,
            find_out_of_range(deferred_df).toDF(*report_table.schema.names),
        )
        run_concurrently(table.spark, [write_report, progress.save])

    def _unloaded(
        self, source_name: str, target_name: str, natural_key: str
    ) -> DataFrame:
        return filter_new_keys(
            self.source[source_name], self.warehouse[target_name].read(), [natural_key]
        )

    def _append(self, name: str, df: DataFrame) -> DataFrame:
        table = self.warehouse[name]
        key = self.warehouse.specs[name].key
        return table.append(assign_keys(df, key, table.highest(key)))


def backfill_goats(warehouse: Layer, extracts_df: DataFrame) -> DataFrame:
    """Backfill the goat dimension's full history from archived extracts and return the dimension.

    Later refreshes continue from its current versions. A non-empty dimension is left unchanged,
    because facts may reference its keys. Load `dim_breed` first: versions with no matching breed
    keep a null `breed_key`.
    """
    table = warehouse["dim_goat"]
    if table.highest("goat_key"):
        logger.warning("The goat dimension already has versions and is not backfilled.")
        return table.read()
    history_df = scd2_history(
        extracts_df, "goat_code", TRACKED_GOAT_COLUMNS, "taken_at"
    )
    versions_df = _with_breed_key(warehouse, required=False, goats=history_df)
    return table.replace(assign_keys(versions_df, "goat_key", after=0))


def _with_breed_key(warehouse: Layer, required: bool, goats: DataFrame) -> DataFrame:
    breeds_df = warehouse["dim_breed"].read().select("breed_code", "breed_key")
    return goats.join(breeds_df, "breed_code", "inner" if required else "left")
