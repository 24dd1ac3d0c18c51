"""Spark session setup, shared scratch storage and concurrent job submission."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hubloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_scratch_roots: dict[str, str] = {}
_scratch_lock = threading.Lock()


def build_session(
    name: str = "hubloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive query execution enabled and the web UI disabled.

    Job results do not depend on these settings: timestamps are stored without a time zone and
    every cast that can fail is explicit, so jobs can run in any session.
    """
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # A vault run generates several hundred classes; cache them all for the next run to reuse.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # No job adds its own classes, so streams and cloned sessions can share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(name).config(
        map=defaults | dict(settings or {})
    )
    return builder.getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus overrides, leaving ``spark`` as is."""
    cloned = spark.newSession()
    inherited = spark.conf.getAll.items() - cloned.conf.getAll.items()
    for key, value in (*inherited, *settings.items()):
        cloned.conf.set(key, value)
    return cloned


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path on storage shared by all executors.

    Scratch directories share a root that this process creates under ``spark.checkpoint.dir``.
    Only that root is deleted when the application exits. The setting is optional only in local
    mode, which falls back to the system temp directory.
    """
    with _scratch_lock:
        shared_dir = _get_shared_dir(spark)
        if shared_dir not in _scratch_roots:
            _scratch_roots[shared_dir] = files.make_temporary_folder(
                spark, shared_dir, "hubloom"
            )
        return f"{_scratch_roots[shared_dir]}/{label}-{uuid.uuid4().hex[:12]}"


def _get_shared_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def materialize(
    df: DataFrame,
    label: str,
    target_session: SparkSession | None = None,
    *,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, optionally in another session.

    This truncates lineage in a way that survives executor loss, freezes the values of
    non-deterministic columns, and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.partitionBy(*partition_by).parquet(path)
    return (target_session or df.sparkSession).read.schema(df.schema).parquet(path)


@contextmanager
def background_jobs(
    spark: SparkSession, threads: int = MAX_CONCURRENT_JOBS
) -> Iterator[Callable]:
    """Yield a ``submit(job, *args)`` function that runs a job in a thread pool.

    Jobs inherit the caller's job group and scheduler pool. On exit, the context manager waits
    for all jobs to finish and then re-raises the first failure.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(threads) as pool:

        def submit(job: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(job), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so small tables do not leave the cluster idle."""
    with background_jobs(spark) as submit:
        futures = [submit(job, item) for item in items]
    return [future.result() for future in futures]


def run_in_dependency_order(
    spark: SparkSession,
    job: Callable[[Item], object],
    dependencies: Mapping[Item, Collection[Item]],
) -> None:
    """Run jobs like :func:`run_in_parallel`, but start each after its dependencies finish.

    An item only waits for dependencies that precede it in ``dependencies``.
    """

    def run_when_ready(item: Item, upstream_futures: list[Future]) -> None:
        for future in upstream_futures:
            future.result()
        job(item)

    futures: dict[Item, Future] = {}
    num_dependent_jobs = sum(1 for deps in dependencies.values() if deps)
    with background_jobs(spark, MAX_CONCURRENT_JOBS + num_dependent_jobs) as submit:
        for item, deps in dependencies.items():
            upstream_futures = [futures[dep] for dep in deps if dep in futures]
            futures[item] = submit(run_when_ready, item, upstream_futures)
