"""SparkSession setup, and helpers for caching expressions and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Recommended tuning settings; none of them affects results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let adaptive query execution split skewed join partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many jobs and micro-batches share the same large expressions: cut build overhead and reuse the generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def once_per_application(build: Callable[..., Result]) -> Callable[..., Result]:
    """Cache expressions that are expensive to build. They are JVM-backed, so the cache is keyed by SparkContext."""

    @lru_cache(maxsize=32)
    def build_cached(_: SparkContext, *args: Hashable) -> Result:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Result:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run a few independent steps concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Waits for all steps to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
