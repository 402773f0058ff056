"""Shared test utilities."""

from __future__ import annotations

import itertools
import unicodedata
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealsift.frames import create_report_df


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    names = StructType.fromDDL(schema).names
    return create_report_df(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "id bigint, text string", enumerate(texts))


def collect_ordered_values(df: DataFrame, expression: str) -> list:
    """Evaluate a SQL expression on a `create_texts_df` DataFrame and return the values in input order."""
    return [
        value
        for _, value in sorted(
            df.selectExpr("id", expression).collect(), key=lambda row: row[0]
        )
    ]


def reference_tokenize(text: str | None, limit: int | None = 512) -> list[str]:
    runs = itertools.groupby(
        (text or "").lower(), lambda char: unicodedata.category(char)[0] in "LN"
    )
    return ["".join(run) for is_token, run in runs if is_token][:limit]


def macro_f1(y_pred, y_true) -> float:
    y_pred = np.asarray(y_pred)
    y_true = np.asarray(y_true)
    return float(
        np.mean(
            2
            * (y_pred * y_true).sum(axis=0)
            / np.maximum((y_pred + y_true).sum(axis=0), 1)
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is the final executed plan once an action has run on `df`."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is filled on exit with the `read`, `written` and `shuffled` row counts of the block."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def list_stages():
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        jvm_stages = sc.statusStore().stageList(None, False, False, no_quantiles, None)
        return [jvm_stages.apply(i) for i in range(jvm_stages.size())]

    prev_stage_id = max((stage.stageId() for stage in list_stages()), default=-1)
    yield metrics
    stages = list_stages()
    assert (
        min(stage.stageId() for stage in stages) <= prev_stage_id + 1
    ), "The session has forgotten some of the stages"
    for stage in (stage for stage in stages if stage.stageId() > prev_stage_id):
        metrics.update(
            read=stage.inputRecords(),
            written=stage.outputRecords(),
            shuffled=stage.shuffleWriteRecords(),
        )


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing the accumulator each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)
