"""Helpers for building a large sales dataset and measuring a job's shuffle write bytes."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starlot.scratch import staged
from tests.support import frame, make_sale

SALE_COUNT = 20_000


def make_sale_version(sale_no: int, row_id: int) -> dict:
    """Build a bronze row for one of ``SALE_COUNT`` sales sharing a few dimension members and four dates."""
    return make_sale(
        row_id,
        branch_id=f"BR{sale_no % 50}",
        dealer_id=f"DLR{sale_no // 50 % 100}",
        date_id=f"DT{sale_no // 5000 * 40}",
        revenue=row_id,
        product_name=f"{pow(row_id + 2, 99, 2**127 - 1):x}",
    )


def make_large_sales_df(spark: SparkSession) -> DataFrame:
    return staged(frame(spark, [make_sale_version(i, i) for i in range(SALE_COUNT)]))


def measure_single_shuffle_bytes(df: DataFrame) -> int:
    writer = df.repartition(4, "row_id").write.format("noop").mode("overwrite")
    return measure_shuffle_bytes(df.sparkSession, writer.save)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` with a dedicated event log and return its tasks' total shuffle write bytes."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            job()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "job").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )
