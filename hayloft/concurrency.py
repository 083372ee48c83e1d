"""Utilities for submitting Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from hayloft.specs import TableSpec

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the steps concurrently so that a small table does not leave the cluster idle.

    Results are returned in the order of `steps`. An exception is raised only after every step has
    finished, which guarantees that no write is still in progress when the caller retries.
    """
    steps = list(steps)
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_in_dependency_order(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    prepare_step: Callable[[TableSpec], Callable[[], Result]],
) -> list[Result]:
    """Like `run_concurrently`, but each table's step waits for the steps of its parent tables.

    `specs` must be in topological order, parents first. `prepare_step` runs concurrently for all
    tables, does any work that does not depend on a parent, and returns the step. If a parent
    fails, its children's steps are skipped.
    """

    def run_step(spec: TableSpec, parent_futures: list[Future]) -> Result:
        step = prepare_step(spec)
        for parent_future in parent_futures:
            parent_future.result()
        return step()

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=len(specs) or 1) as pool:
        for spec in specs:
            parent_futures = [
                futures[name] for name in spec.parent_tables if name in futures
            ]
            futures[spec.name] = pool.submit(
                inheritable_thread_target(spark)(run_step), spec, parent_futures
            )
    return [future.result() for future in futures.values()]
