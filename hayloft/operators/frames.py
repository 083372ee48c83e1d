"""Helpers for composing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def select_evaluated_once(
    df: DataFrame, keep_cols: Sequence[str], computed_cols: Mapping[str, Column]
) -> DataFrame:
    """Select `keep_cols` and `computed_cols`, evaluating the latter exactly once per row.

    Predicate pushdown inlines a projection's expressions into the filter once per reference,
    which multiplies the cost of parsing expressions. Filters are not pushed through a
    generator, so the columns are produced by a single-row generator.
    """
    values = F.struct(*[column.alias(name) for name, column in computed_cols.items()])
    return df.select(*keep_cols, F.inline(F.array(values)))


def checksum(columns: Sequence[str]) -> dict[str, Column]:
    """Return two aggregates that form an order-independent checksum of `columns`.

    The halves of a 64-bit hash are summed separately to avoid overflow. Unlike with XOR,
    duplicate rows do not cancel out.
    """
    # The hash skips nulls, so include null flags to capture their positions.
    digest = F.xxhash64(*columns, *map(F.isnull, columns))
    halves = {"high": digest, "low": F.shiftleft(digest, 32)}
    return {name: F.sum(F.shiftright(half, 32)) for name, half in halves.items()}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the label (`tbl`) and row count (`rows`) of each table, including empty ones."""
    spark = next(iter(tables.values())).sparkSession
    labels = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(tables))).alias("tbl")
    )
    labelled_dfs = [
        df.select(F.lit(label).alias("tbl"), F.lit(True).alias("is_row"))
        for label, df in tables.items()
    ]
    return (
        union_by_name([labels, *labelled_dfs])
        .groupBy("tbl")
        .agg(F.count("is_row").alias("rows"))
    )
