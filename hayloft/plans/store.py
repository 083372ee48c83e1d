"""Storage root that holds the operational layer, the warehouse and the reports."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hayloft.model import dimensional, operational
from hayloft.model.periods import CALENDAR, REPORTING_DATE, Calendar
from hayloft.operators.frames import union_by_name
from hayloft.plans.audit import record_row_counts
from hayloft.plans.compaction import TARGET_FILE_BYTES, compact
from hayloft.plans.load import load_feeds, get_quarantine
from hayloft.plans.publish import publish, read_report
from hayloft.plans.release import release
from hayloft.plans.strict_load import load_deliveries_strictly
from hayloft.plans.warehouse import WarehouseRefresh
from hayloft.scratch import create_scratch_folder
from hayloft.sources.dataset import SCHEMAS, Dataset
from hayloft.sources.tables import Layer, ParquetTable


class Store:
    """Runs the load, refresh and publish stages. Each stage reads only upstream output.

    If `root` is omitted, data is kept in a scratch directory until the application ends.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.root = root or create_scratch_folder(spark, "store")
        self.operational = Layer(spark, f"{self.root}/operational", operational.TABLES)
        self.warehouse = Layer(spark, f"{self.root}/warehouse", dimensional.TABLES)
        self.archive = ParquetTable(
            spark, f"{self.root}/archive", SCHEMAS["csv_record"]
        )
        self.reports_dir = f"{self.root}/reports"

    def load(
        self,
        records: DataFrame,
        run_date: date,
        *,
        strict: bool = False,
        initial: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Load raw CSV records into the operational tables and return the load audit.

        Missing tables are seeded from `initial` if provided, and otherwise start empty.
        """
        load_fn = load_deliveries_strictly if strict else load_feeds
        audit_df = load_fn(self.operational, records, run_date, initial)
        record_row_counts(self.operational, run_date)
        return audit_df

    def refresh(self, run_date: date, calendar: Calendar = CALENDAR) -> DataFrame:
        """Refresh and release the warehouse, and return the row count of each table."""
        WarehouseRefresh(
            self.warehouse, self.operational.read_all(), run_date, calendar
        ).run()
        release(self.warehouse)
        return record_row_counts(self.warehouse, run_date)

    def publish(self, run_date: date) -> DataFrame:
        """Write the ten standard reports and return their control totals."""
        return publish(
            self.operational.read_all(), self.warehouse, self.reports_dir, run_date
        )

    def compact(
        self, layer: Layer, target_file_bytes: int = TARGET_FILE_BYTES
    ) -> DataFrame:
        """Compact a layer, delete the files this run superseded, and return the audit."""
        audit_df = compact(layer, target_file_bytes)
        if layer is self.warehouse:
            release(layer)
        for name in layer.specs:
            layer[name].discard_superseded()
        return audit_df

    def report(self, name: str) -> DataFrame:
        """Read a published report or the `control_totals`."""
        return read_report(self.warehouse.spark, self.reports_dir, name)

    def register_views(self) -> None:
        """Register temp views over the current state of both layers and the `quarantine`.

        Each table is registered under its name and its label, e.g. `shop_customer` and `customer`.
        """
        for layer in (self.operational, self.warehouse):
            for name, df in layer.read_all().items():
                for alias in {name, layer.specs[name].label}:
                    df.createOrReplaceTempView(alias)
        quarantine_dfs = (
            get_quarantine(self.operational, spec).read() for spec in operational.TABLES
        )
        union_by_name(quarantine_dfs).createOrReplaceTempView("quarantine")


def build_tables(
    spark: SparkSession, data_dir: str, *table_names: str, output_dir: str | None = None
) -> list[DataFrame]:
    """Build and return the named warehouse tables from a dataset, also building their dimensions."""
    warehouse = Store(spark, output_dir).warehouse
    WarehouseRefresh(warehouse, Dataset(spark, data_dir), REPORTING_DATE).run(
        table_names
    )
    return warehouse.read(*table_names)


def build_scratch_tables(
    spark: SparkSession, data_dir: str, *table_names: str, without: Collection[str] = ()
) -> list[DataFrame]:
    """Like `build_tables`, but for a single report, skipping the unused dimensions in `without`."""
    warehouse = Store(spark).warehouse
    WarehouseRefresh(
        warehouse, Dataset(spark, data_dir), REPORTING_DATE, without=without
    ).run_once(table_names)
    return warehouse.read(*table_names)
