"""Write a delivery to string-typed staging tables so it can be inspected before loading."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.concurrency import run_concurrently
from hayloft.model.operational import TABLES
from hayloft.sources.staging import split_records, stage_records
from hayloft.sources.tables import Layer
from hayloft.specs import TableSpec

MALFORMED_RECORDS_SCHEMA = (
    "record_id bigint, feed string, file_name string, line_no int, raw_text string"
)


def write_staging_tables(
    layer: Layer, records: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Overwrite each feed's staging table, storing its fields as named string columns.

    Returns the staging tables keyed by feed, and the malformed records with their raw text.
    """

    def write_feed(spec: TableSpec) -> DataFrame:
        schema = ", ".join(
            ["record_id bigint", *[f"{name} string" for name in spec.feed_columns]]
        )
        table = layer.side_table(f"staging/{spec.name}", schema)
        return table.replace(stage_records(records, spec).filter("well_formed"))

    def write_malformed() -> DataFrame:
        table = layer.side_table("staging/malformed", MALFORMED_RECORDS_SCHEMA)
        return table.replace(
            split_records(records, TABLES).filter(~F.col("well_formed"))
        )

    write_tasks = [write_malformed, *[partial(write_feed, spec) for spec in TABLES]]
    malformed, *feed_dfs = run_concurrently(layer.spark, write_tasks)
    return {spec.name: df for spec, df in zip(TABLES, feed_dfs)}, malformed
