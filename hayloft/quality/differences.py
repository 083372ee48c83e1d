"""Row-level diff of two warehouses, independent of their surrogate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hayloft.model.dimensional import (
    BRIDGE_ORDER_GOAT,
    DIM_GOAT,
    FACT_RENTAL,
    FACT_SALES,
    TABLES,
)
from hayloft.operators.frames import checksum, union_by_name
from hayloft.operators.incremental import MAX_BROADCAST_KEYS
from hayloft.operators.skew import optional_lookup, with_group_totals
from hayloft.scratch import Workspace, materialize
from hayloft.specs import ForeignKeyTarget, TableSpec

# Natural key of each table, used to match rows across warehouses and to compare foreign keys.
NATURAL_KEYS = {
    "dim_date": "date_key",
    "dim_breed": "breed_code",
    "dim_goat": "goat_code",
    "dim_customer": "customer_code",
    "dim_product_category": "category_code",
    "dim_product": "product_code",
    "bridge_order_goat": "order_code",
    "fact_sales": "order_line_code",
    "fact_rental": "rental_code",
}
# Load metadata rather than business data, so excluded from the comparison.
IGNORED_COLUMNS = ("version", "valid_from", "loaded_on")

Tables = Mapping[str, DataFrame]


def diff_values(old: Tables, new: Tables) -> DataFrame:
    """Return `tbl`, `code`, `change`, `column_name`, `old_value` and `new_value` per difference.

    `change` is 'changed', 'only_old' or 'only_new'. Foreign keys are compared by the natural key
    they resolve to in their own warehouse. Goats are compared by current version, and the bridge by
    each order's `goats`: its row count per goat and weight. Facts with matching 64-bit checksums
    are only scanned; all other rows are joined and compared by value.
    """
    for fact_spec in (FACT_SALES, FACT_RENTAL):
        old, new = _drop_unchanged_facts(old, new, fact_spec)
    diff_dfs = []
    for spec in TABLES:
        diff_fn = _diff_order_goats if spec is BRIDGE_ORDER_GOAT else _diff_columns
        diff_df = diff_fn(_with_natural_keys(old, spec), _with_natural_keys(new, spec))
        diff_dfs.append(diff_df.select(F.lit(spec.label).alias("tbl"), "*"))
    return union_by_name(diff_dfs)


def summarize_diffs_by_row(diff_df: DataFrame) -> DataFrame:
    """Aggregate `diff_values` output to one row per `tbl` and `code`, with sorted `changed_columns`."""
    changed_columns = F.collect_set(
        F.when(F.col("change") == "changed", F.col("column_name"))
    )
    grouped = diff_df.groupBy("tbl", "code", "change")
    return grouped.agg(F.sort_array(changed_columns).alias("changed_columns"))


def _drop_unchanged_facts(old: Tables, new: Tables, spec: TableSpec) -> list[Tables]:
    """Return both warehouses with the fact table filtered to natural keys whose rows may differ.

    Checksums are aggregated per dimension member, so keys are resolved once per member rather than
    once per fact. Every checksum covers the natural keys of a member's facts. The checksum for the
    first foreign key (customer) also covers their values, so it must include facts where it is null.
    """
    warehouses = (old, new)
    natural_key = NATURAL_KEYS[spec.name]
    references = _get_referenced_keys(spec)
    ignored_columns = {spec.key, *IGNORED_COLUMNS, *(key for _, key in references)}
    value_columns = [
        name for name in old[spec.name].columns if name not in ignored_columns
    ]
    # Checksums cannot distinguish rows sharing a natural key, but do detect duplicates on one side only.
    candidate_dfs = [
        new[spec.name]
        .groupBy(natural_key)
        .count()
        .filter("count > 1")
        .select(natural_key)
    ]
    candidate_dfs.append(
        new[spec.name].select(natural_key).filter(F.col(natural_key).isNull())
    )
    with Workspace(old[spec.name].sparkSession) as workspace:
        for reference in references:
            key, is_first = reference.column, reference == references[0]
            fact_dfs = [
                tables[spec.name].filter(F.col(key).isNotNull() | is_first)
                for tables in warehouses
            ]
            keys_df = workspace.keep(
                _find_mismatched_keys(
                    warehouses,
                    fact_dfs,
                    reference,
                    value_columns if is_first else [natural_key],
                )
            )
            if key_count := keys_df.count():
                candidate_dfs += [
                    _filter_by_hash_match(
                        df, keys_df.filter(F.col("side") == side), key, key_count
                    ).select(natural_key)
                    for side, df in enumerate(fact_dfs)
                ]
        candidate_keys_df = materialize(union_by_name(candidate_dfs).distinct())
    key_count = candidate_keys_df.count()
    return [
        {
            **tables,
            spec.name: _filter_by_hash_match(
                tables[spec.name], candidate_keys_df, natural_key, key_count
            ),
        }
        for tables in warehouses
    ]


def _find_mismatched_keys(
    warehouses: Sequence[Tables],
    fact_dfs: Sequence[DataFrame],
    reference: ForeignKeyTarget,
    columns: Sequence[str],
) -> DataFrame:
    """Return each `side`'s surrogate keys that are unresolved or whose facts differ in `columns`."""
    table, key = reference
    checksum_parts = checksum(columns)
    checksums_df = union_by_name(
        df.groupBy(key)
        .agg(*[(part * sign).alias(name) for name, part in checksum_parts.items()])
        .join(
            tables[table].select(key, F.col(NATURAL_KEYS[table]).alias("code")),
            key,
            "left",
        )
        .withColumn("side", F.lit(side))
        for side, (tables, df, sign) in enumerate(zip(warehouses, fact_dfs, (1, -1)))
    )
    # Partition null natural keys by surrogate key to avoid skewing them all into one task.
    member_window = Window.partitionBy("code", F.when(F.isnull("code"), F.col(key)))
    high_delta, low_delta = (F.sum(name).over(member_window) for name in checksum_parts)
    is_mismatch = F.isnull("code") | (high_delta != 0) | (low_delta != 0)
    return (
        checksums_df.withColumn("differs", is_mismatch)
        .filter("differs")
        .select("side", key)
    )


def _filter_by_hash_match(
    df: DataFrame, keys_df: DataFrame, column: str, max_keys: int
) -> DataFrame:
    """Null-safe semi-join on the hash of `column`. `keys_df` must have at most `max_keys` rows."""
    if not max_keys:
        return df.limit(0)
    hashes_df = keys_df.select(F.xxhash64(column).alias("_hash"))
    if max_keys <= MAX_BROADCAST_KEYS:
        hashes_df = F.broadcast(hashes_df)
    return df.join(hashes_df, F.xxhash64(column) == F.col("_hash"), "left_semi")


def _get_referenced_keys(spec: TableSpec) -> list[ForeignKeyTarget]:
    """Return the surrogate keys that the table references."""
    parents = [field.parent for field in spec.foreign_keys]
    return [parent for parent in parents if NATURAL_KEYS[parent.table] != parent.column]


def _with_natural_keys(tables: Tables, spec: TableSpec) -> DataFrame:
    """Replace the table's primary and foreign keys with natural keys, naming its own key `code`."""
    df = (
        tables[spec.name].filter("is_current")
        if spec is DIM_GOAT
        else tables[spec.name]
    )
    for table, key in _get_referenced_keys(spec):
        lookup_df = tables[table].select(key, NATURAL_KEYS[table])
        df = optional_lookup(
            df.drop(NATURAL_KEYS[table]), lookup_df, key, spec.key
        ).drop(key)
    keyed_df = df.withColumn("code", F.col(NATURAL_KEYS[spec.name]).cast("string"))
    return keyed_df.drop(spec.key, NATURAL_KEYS[spec.name], *IGNORED_COLUMNS)


def _diff_columns(old: DataFrame, new: DataFrame) -> DataFrame:
    value_columns = [name for name in old.columns if name != "code"]
    diff_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("old")[name].cast("string").alias("old_value"),
            F.col("new")[name].cast("string").alias("new_value"),
        )
        for name in value_columns
    ]
    change_type = _change_type(F.col("old").isNotNull(), F.col("new").isNotNull())
    return (
        old.select("code", F.struct(*value_columns).alias("old"))
        .join(new.select("code", F.struct(*value_columns).alias("new")), "code", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select("code", change_type, F.inline(F.array(*diff_structs)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def _diff_order_goats(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff each order's (goat, weight) pairs by count, since a collected list would be unbounded."""
    combined_df = union_by_name(
        [old.withColumn("old", F.lit(1)), new.withColumn("new", F.lit(1))]
    )
    pair_counts_df = combined_df.groupBy("code", "goat_code", "weight_factor").agg(
        F.count("old").alias("old"), F.count("new").alias("new")
    )
    presence_flags = {"in_old": F.col("old") > 0, "in_new": F.col("new") > 0}

    def format_pair(side: str) -> Column:
        pair = F.concat_ws(" ", side, F.lit("x"), "goat_code", "weight_factor")
        return F.when(F.col(side) > 0, pair).alias(f"{side}_value")

    return (
        with_group_totals(
            pair_counts_df, ["code"], F.max, presence_flags, spread_by="goat_code"
        )
        .filter(F.col("old") != F.col("new"))
        .select(
            "code",
            _change_type(F.col("in_old"), F.col("in_new")),
            F.lit("goats").alias("column_name"),
            format_pair("old"),
            format_pair("new"),
        )
    )


def _change_type(in_old: Column, in_new: Column) -> Column:
    change_type = (
        F.when(~in_old, "only_new").when(~in_new, "only_old").otherwise("changed")
    )
    return change_type.alias("change")
