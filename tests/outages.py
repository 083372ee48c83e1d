"""Fault injection for simulating job failures during table writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from hayloft.sources.tables import ParquetTable


@contextmanager
def outage(path_suffix: str, *, after_write: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a write to the table whose path ends in `path_suffix`."""

    def inject_failure(write_method):
        def wrapper(self, *args, **kwargs):
            if not self.path.endswith(path_suffix):
                return write_method(self, *args, **kwargs)
            if after_write:
                write_method(self, *args, **kwargs)
            raise ConnectionError("simulated outage")

        return wrapper

    with (
        patch.object(ParquetTable, "append", inject_failure(ParquetTable.append)),
        patch.object(ParquetTable, "replace", inject_failure(ParquetTable.replace)),
        patch.object(ParquetTable, "rewrite", inject_failure(ParquetTable.rewrite)),
        pytest.raises(Exception, match="simulated outage"),
    ):
        yield
