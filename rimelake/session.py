"""SparkSession setup, object store configuration and session utilities."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ENDPOINT_ENV_VAR = "OBJECT_STORE_ENDPOINT"
ACCESS_KEY_ENV_VAR = "OBJECT_STORE_ACCESS_KEY"
SECRET_KEY_ENV_VAR = "OBJECT_STORE_SECRET_KEY"

Item = TypeVar("Item")
Result = TypeVar("Result")


def object_store_settings(env: Mapping[str, str]) -> dict[str, str]:
    """Build the Hadoop settings for ``s3a://`` locations from environment variables."""
    s3a_settings = {}
    if endpoint := env.get(ENDPOINT_ENV_VAR):
        s3a_settings |= {
            "fs.s3a.endpoint": endpoint,
            "fs.s3a.path.style.access": "true",
            "fs.s3a.connection.ssl.enabled": str(
                not endpoint.startswith("http://")
            ).lower(),
        }
    access_key = env.get(ACCESS_KEY_ENV_VAR)
    secret_key = env.get(SECRET_KEY_ENV_VAR)
    if bool(access_key) != bool(secret_key):
        raise ValueError(
            f"set both {ACCESS_KEY_ENV_VAR} and {SECRET_KEY_ENV_VAR}, or neither"
        )
    if access_key and secret_key:
        s3a_settings |= {
            "fs.s3a.access.key": access_key,
            "fs.s3a.secret.key": secret_key,
        }
    return s3a_settings


def start_session(job_name: str, env: Mapping[str, str] = os.environ) -> SparkSession:
    """Start a job's SparkSession, leaving the master and resources to ``spark-submit``.

    Storage settings go into the Hadoop configuration rather than the Spark one, which keeps
    credentials off the command line and out of ``spark.conf``. The Spark UI is disabled; use the
    event log to inspect stages.
    """
    s3a_settings = object_store_settings(env)
    builder = SparkSession.builder.appName(f"rimelake-{job_name}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name, value in s3a_settings.items():
        hadoop_conf.set(name, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and wait for all."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Wrap once per thread, because each wrapper holds a single copy of the local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
