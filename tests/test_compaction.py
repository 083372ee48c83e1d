"""Tests that appends and compaction need few passes and detect altered rows. Data is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hayloft.plans.compaction import compact
from hayloft.sources.tables import Layer, ParquetTable
from hayloft.specs import Field, TableSpec
from tests.events import recorded
from tests.rows import collect_sorted

NOTES_SPEC = TableSpec(
    "notes", (Field("id", LongType()), Field("first"), Field("second"))
)
NUM_ROWS = 1000


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path), [NOTES_SPEC])


@pytest.fixture
def notes(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "id div 2 as id", "'a' as first", "string(null) as second"
    )


def test_periods_are_appended_in_one_pass_and_cleaned_up_after_compaction(
    spark, layer, notes
):
    table = layer["notes"]
    period = F.nullif(F.col("id") % 4, F.lit(3))
    table.append_each(notes.limit(0), period)
    assert not table.exists()
    with recorded(spark) as metrics:
        table.append_each(notes, period)
    period_dfs = [
        table.scan([path]).select(period).distinct() for path in table.live_paths()
    ]

    assert metrics.rows_read == NUM_ROWS
    assert [collect_sorted(df) for df in period_dfs] == [
        [(0,)],
        [(1,)],
        [(2,)],
        [(None,)],
    ]
    assert collect_sorted(table.read()) == collect_sorted(notes)
    compact(layer)
    assert table.discard_superseded() == []
    assert len(list(Path(table.path).iterdir())) == 1


def test_compaction_shuffles_rows_only_for_sorting(spark, layer, notes):
    layer["notes"].append(notes)
    with recorded(spark) as metrics:
        audit_df = compact(layer)

    assert collect_sorted(audit_df, "rows_before", "rows_after", "changed_rows") == [
        (NUM_ROWS, NUM_ROWS, 0)
    ]
    assert metrics.rows_shuffled < 1.1 * NUM_ROWS


@pytest.mark.parametrize(
    "damage",
    [
        ("if(id = 7, 8, id) as id", "first", "second"),
        (
            "id",
            "if(id = 7, null, first) as first",
            "if(id = 7, first, second) as second",
        ),
    ],
)
def test_compaction_rejects_rewrite_that_changes_rows(
    layer, notes, monkeypatch, damage
):
    original_reorganise = ParquetTable.reorganise

    def reorganise_with_corruption(table, arrange, approve):
        original_reorganise(table, lambda df: arrange(df).selectExpr(*damage), approve)

    monkeypatch.setattr(ParquetTable, "reorganise", reorganise_with_corruption)
    layer["notes"].append(notes)
    with pytest.raises(RuntimeError, match="would change 4 rows"):
        compact(layer)
    assert collect_sorted(layer["notes"].read()) == collect_sorted(notes)
