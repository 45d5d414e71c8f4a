"""SparkSession setup and helpers for concurrency, caching and DataFrame creation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
CASE_SENSITIVE_SETTINGS = {"spark.sql.caseSensitive": "true"}
# Match Spark's JSON reader: keep the last value of a duplicate key instead of rejecting the file.
ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
DEFAULT_SETTINGS = ALLOW_DUPLICATE_KEYS_SETTINGS | {
    "spark.ui.enabled": "false",
    # A daily load runs more distinct plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each Column's call site costs several JVM calls per operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_session_cache: WeakKeyDictionary[SparkSession, dict] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI. Leave `master` unset when using spark-submit."""
    builder = SparkSession.builder.appName("checklake")
    if master:
        builder = builder.master(master)
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so straggler tasks do not leave the cluster idle.

    Waits for all started jobs to finish before raising the first failure.
    """
    items = list(items)
    if len(items) <= 1:
        return [job(item) for item in items]

    def run_in_session(item: Item) -> Result:
        # A new thread has no active session. Without one, Spark compares plans using its default
        # settings and misses cached DataFrames that were persisted with this session's settings.
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return job(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrapping once per item gives each thread its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), i)
            for i in items
        ]
    return [future.result() for future in futures]


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a session with the config of `spark` plus `settings`, leaving `spark` unchanged."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | settings).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def get_cached_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Like `clone_session`, but reuse the clone until either session's config changes."""
    cache = _session_cache.setdefault(spark, {})
    cache_key = frozenset(settings.items())
    session, conf_snapshot = cache.get(cache_key, (None, None))
    if session is None or conf_snapshot != (spark.conf.getAll, session.conf.getAll):
        session = clone_session(spark, settings)
        cache[cache_key] = session, (spark.conf.getAll, session.conf.getAll)
    return session


@contextmanager
def under_settings(df: DataFrame, settings: dict[str, str]) -> Iterator[DataFrame]:
    """Yield `df` in a session with `settings` applied, leaving the caller's session unchanged."""
    spark = df.sparkSession
    if all(spark.conf.get(name) == value for name, value in settings.items()):
        yield df
        return
    session = get_cached_session(spark, settings)
    view_name = f"shared_{uuid4().hex}"
    # Dropping a view unpersists its source DataFrame, so add a no-op filter to keep `df` cached.
    df.where("true").createGlobalTempView(view_name)
    try:
        yield session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def persisted_in_own_session(df: DataFrame) -> Iterator[DataFrame]:
    """Like `persisted`, for a DataFrame whose plan depends on session settings (e.g. parsing).

    Spark looks up cached DataFrames by their canonicalized plan, which is computed once, using the
    active session of the first thread that needs it. If that session has different settings, every
    query misses the cache and recomputes `df`. To avoid this, the session that owns `df` is set as
    the active session for the duration of the block.
    """
    jvm_session = df.sparkSession._jsparkSession
    previous_session = jvm_session.getActiveSession()
    jvm_session.setActiveSession(jvm_session)
    try:
        # Force plan canonicalization before other threads' cache lookups can trigger it.
        df.semanticHash()
        with persisted(df):
            yield df
    finally:
        jvm_session.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def get_observed_metrics(observation: Observation) -> dict:
    """Return a completed write's metrics, or an empty dict if Spark inferred it had no rows."""
    return observation.get if observation._jo.getRow().length() else {}


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of status rows, such as one per table and batch."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    return create_report_df(spark, [], ddl)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by name. With `fill_missing`, missing columns are null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )
