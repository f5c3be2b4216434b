"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.columns import union_by_name
from spendloom.scaling.scratch import checkpoint, get_checkpoint_dir

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run actions concurrently in the caller's job group and return results in order. Exceptions propagate."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_reports_concurrently(
    spark: SparkSession, names: Iterable[str], build_report: Callable[[str], DataFrame]
) -> DataFrame:
    """Materialize a report for each name concurrently and return their union.

    In a single lazy union, Spark would re-plan every report whenever a stage of any of them completed.
    """

    def materialize_report(name: str) -> DataFrame:
        return checkpoint(build_report(name))

    # Resolve the checkpoint directory first, or each thread might choose a different one.
    get_checkpoint_dir(spark)
    return union_by_name(
        run_concurrently(spark, *(partial(materialize_report, name) for name in names))
    )
