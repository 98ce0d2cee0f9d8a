"""Run independent per-table tasks concurrently and report all failures together."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


class TableProcessingError(RuntimeError):
    """Raised when processing fails for one or more tables. ``failures`` maps each table name to its exception."""

    def __init__(self, action: str, failures: Mapping[str, BaseException]):
        self.failures = dict(failures)
        lines = [f"could not {action} {', '.join(failures)}"]
        lines += [
            f"  {name}: {_summarize_error(error)}" for name, error in failures.items()
        ]
        super().__init__("\n".join(lines))


def for_each_table(
    spark: SparkSession,
    table_names: Iterable[str],
    func: Callable[[str], T],
    action: str,
) -> dict[str, T]:
    """Call ``func(name)`` for every table, then raise :class:`TableProcessingError` if any of the calls failed.

    Spark jobs are submitted concurrently, so small tables can use the cores that a large one leaves idle.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in table_names
        }
    failures = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    if failures:
        raise TableProcessingError(action, failures) from next(iter(failures.values()))
    return {name: future.result() for name, future in futures.items()}


def _summarize_error(error: BaseException) -> str:
    return str(error).strip().partition("\n")[0] or type(error).__name__
