"""Data quality checks on raw CSV records, for pre-load validation or post-load diagnosis.

Each check reports every violation of its type, regardless of other errors in the record.
Malformed records have no parsed fields and are excluded from all checks.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.model.operational import TABLES
from hayloft.operators.constraints import (
    Check,
    Record,
    collect_violations,
    valid_rows,
    validate,
)
from hayloft.operators.frames import union_by_name
from hayloft.operators.incremental import first_per_key, filter_new_keys
from hayloft.operators.skew import salted_anti_join, with_group_size
from hayloft.scratch import materialize
from hayloft.sources.staging import (
    get_raw_fields,
    positional_columns,
    split_records,
    stage_records,
)
from hayloft.specs import TableSpec


def find_field_violations(records: DataFrame, check: Check) -> DataFrame:
    """Run a row-level check on all feeds in a single scan, skipping feeds it does not apply to.

    Returns one row per violation: `record_id`, `feed`, `code`, `column_name`, `problem` and `value`.
    """
    rules_by_spec = {
        spec: rules for spec in TABLES if (rules := list(check(_record(spec))))
    }
    violations = [
        F.when(F.col("feed") == spec.name, collect_violations(rules_by_spec[spec]))
        for spec in rules_by_spec
    ]
    parsed_df = _get_well_formed_records(records, list(rules_by_spec))
    return parsed_df.select(
        "record_id", "feed", "code", F.inline(F.coalesce(*violations))
    )


def find_key_violations(records: DataFrame) -> DataFrame:
    """Find duplicate or null primary keys per feed, counting distinct records as `variants`."""
    is_missing = F.col("code").isNull()
    return (
        _get_well_formed_records(records, TABLES)
        .groupBy("feed", "code", *positional_columns(TABLES)[1:])
        .agg(F.count("*").alias("copies"), F.min("record_id").alias("record_id"))
        .groupBy("feed", "code")
        .agg(
            F.when(is_missing, "missing").otherwise("repeated").alias("problem"),
            F.sum("copies").alias("occurrences"),
            F.count("*").alias("variants"),
            F.min("record_id").alias("first_record_id"),
        )
        .filter(is_missing | (F.col("occurrences") > 1))
    )


def find_unique_violations(
    records: DataFrame, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find existing rows and candidate inserts that share a value in a unique column."""

    def select_column_values(spec: TableSpec, column: str) -> DataFrame:
        valid_df = _get_valid_records(records, spec).select(
            spec.key, column, "record_id"
        )
        deduplicated_df = first_per_key(valid_df, [spec.key], ["record_id"])
        existing_df = stored_tables[spec.name].select(spec.key, column)
        return union_by_name(
            [existing_df, filter_new_keys(deduplicated_df, existing_df, [spec.key])]
        ).select(
            F.lit(spec.name).alias("feed"),
            F.lit(column).alias("column_name"),
            F.col(spec.key).alias("code"),
            F.col(column).alias("value"),
            "record_id",
        )

    values_df = union_by_name(
        select_column_values(spec, column)
        for spec in TABLES
        for column in spec.unique_columns
    )
    counts_df = with_group_size(
        materialize(values_df),
        ["feed", "column_name", "value"],
        "holders",
        spread_by="code",
    )
    return counts_df.filter(F.col("holders") > 1)


def find_dangling_references(
    records: DataFrame, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign keys with no parent in the stored tables or any well-formed incoming record."""
    child_df = _get_well_formed_records(
        records, [spec for spec in TABLES if spec.foreign_keys]
    )
    foreign_key_structs = [
        F.when(
            F.col("feed") == spec.name,
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.parent.table).alias("parent"),
                _record(spec).typed[field.name].alias("value"),
            ),
        )
        for spec in TABLES
        for field in spec.foreign_keys
    ]
    references_df = child_df.select(
        "record_id", "feed", F.inline(F.array(*foreign_key_structs))
    )

    parent_names = {
        field.parent.table for spec in TABLES for field in spec.foreign_keys
    }
    parent_specs = [spec for spec in TABLES if spec.name in parent_names]
    incoming_keys_df = (
        _get_well_formed_records(records, parent_specs)
        .select("feed", "code")
        .distinct()
    )
    existing_key_dfs = [
        stored_tables[spec.name].select(F.lit(spec.name), spec.key)
        for spec in parent_specs
    ]
    parent_keys_df = union_by_name(
        df.toDF("parent", "value") for df in [incoming_keys_df, *existing_key_dfs]
    )
    references_df = references_df.filter(F.col("value").isNotNull())
    return salted_anti_join(
        references_df, parent_keys_df, ["parent", "value"], spread_by="record_id"
    )


def find_ignored_changes(
    records: DataFrame, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find valid records that differ from the stored row with the same key. Loads ignore these."""

    def compare_with_existing(spec: TableSpec) -> DataFrame:
        value_columns = spec.feed_columns[1:]
        existing_df = stored_tables[spec.name].select(
            spec.key, F.struct(*value_columns).alias("stored")
        )
        changed_columns = [
            F.when(~F.col(c).eqNullSafe(F.col(f"stored.{c}")), c) for c in value_columns
        ]
        return (
            _get_valid_records(records, spec)
            .join(existing_df, spec.key)
            .select(
                "record_id",
                "feed",
                F.col(spec.key).alias("code"),
                F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
            )
        )

    return union_by_name(map(compare_with_existing, TABLES)).filter(
        F.size("changed_columns") > 0
    )


@cache
def _record(spec: TableSpec) -> Record:
    return Record.of_texts(spec, get_raw_fields(spec))


def _get_well_formed_records(
    records: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    parsed_df = split_records(records, specs).filter("well_formed")
    return parsed_df.withColumn("code", F.col(positional_columns(specs)[0]))


def _get_valid_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    return valid_rows(validate(stage_records(records, spec), spec))
