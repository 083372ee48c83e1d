"""Checkpoints for incremental refreshes, so that each run processes only new source data.

Source rows carry their load date. A refresh stores a key count and checksum for each date.
Unlike a high-water mark, this also detects rows added to an earlier date. The checkpoint is
written after the table it describes, so an interrupted run only causes reprocessing.
"""

from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hayloft.operators.incremental import date_in
from hayloft.sources.tables import Layer

LOAD_DATE_COLUMN = "loaded_on"

Fingerprints = Mapping[date | None, str]


def daily_fingerprints(rows: DataFrame, key: str) -> Fingerprints:
    """Return one digest of the keys per load date, scanning only those two columns."""
    digest = F.concat_ws(" ", F.count("*"), F.bit_xor(F.xxhash64(key)))
    return dict(rows.groupBy(LOAD_DATE_COLUMN).agg(digest).collect())


class LoadProgress:
    """Incremental load state of warehouse table `name` relative to the source `fingerprints`.

    The checkpoint is invalidated when the table is replaced or a table in `depends_on` is written.
    """

    def __init__(
        self, warehouse: Layer, name: str, fingerprints: Fingerprints, *depends_on: str
    ):
        self._record = warehouse.side_table(
            f"progress/{name}", f"{LOAD_DATE_COLUMN} date, seen string"
        )
        dependency_writes = [
            warehouse[dependency].latest_write() for dependency in depends_on
        ]
        version_token = " ".join(
            [warehouse[name].latest_write("replace"), *dependency_writes]
        )
        self._present = {
            day: f"{digest} {version_token}" for day, digest in fingerprints.items()
        }
        checkpoint = (
            dict(self._record.read().collect()) if self._record.exists() else {}
        )
        self.changed_days = {
            day for day, _ in self._present.items() ^ checkpoint.items()
        }

    def is_changed(self) -> Column:
        """Return a filter for dates changed since the checkpoint. Supports predicate pushdown."""
        if self.changed_days >= self._present.keys():
            return F.lit(True)
        return date_in(LOAD_DATE_COLUMN, self.changed_days)

    def save(self) -> None:
        """Save a checkpoint marking the current source state as processed."""
        if self.changed_days:
            days = pa.array(list(self._present), pa.date32())
            checkpoint = pa.table(
                {
                    LOAD_DATE_COLUMN: days,
                    "seen": pa.array(self._present.values(), pa.string()),
                }
            )
            self._record.replace(
                self._record.spark.createDataFrame(checkpoint).coalesce(1)
            )
