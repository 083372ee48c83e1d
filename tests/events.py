"""Capture execution metrics and query plans for a block of test code from the Spark event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Metrics summed over all jobs, plus the text of every query plan, including write plans."""

    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    plans: list[str] = field(default_factory=list)


@contextmanager
def recorded(spark: SparkSession) -> Iterator[JobMetrics]:
    """Record the Spark jobs run in the block. The yielded metrics are populated on exit."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    conf = spark_context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    job_metrics = JobMetrics()
    spark_context.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield job_metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "log").read_bytes().splitlines()):
        job_metrics.jobs += event["Event"] == "SparkListenerJobStart"
        if event["Event"].endswith("SQLExecutionStart"):
            job_metrics.plans.append(json.dumps(event["sparkPlanInfo"]))
        if task_metrics := event.get("Task Metrics"):
            job_metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            job_metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
    (log_dir / "log").unlink()
