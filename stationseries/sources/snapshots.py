"""Tables that are kept from run to run.

A kept table is a folder of snapshots and a log that names the newest one. A run whose inputs are the
same as last time builds nothing, a run that gives the same rows writes no data, and any other run adds a
snapshot beside the earlier ones. Nothing is overwritten, so readers of an earlier snapshot are not
disturbed and a run that fails half way leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stationseries.session import save_round

LOG_SCHEMA = "number long, snapshot string, inputs string, content string"


def _digest(rows: DataFrame) -> str:
    """The number of rows and the sum of their hashes, which no order of rows or files changes."""
    total = rows.select(F.xxhash64(*rows.columns).cast("decimal(38,0)").alias("h")).agg(F.count("h").alias("n"), F.sum("h").alias("s")).first()
    return f"{total['n']}:{total['s']}"


def files_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the files below the paths: their names, sizes and times of change. No content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return _digest(files.select("path", "length", "modificationTime"))


def last_entry(spark: SparkSession, folder: str) -> Row | None:
    """The newest entry of the table's log, or None if there is no table yet."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.orderBy(F.col("number").desc()).first()


def refresh(spark: SparkSession, folder: str, inputs: str, build: Callable[[], DataFrame], keys: Sequence[str]) -> DataFrame:
    """Bring the table kept in folder up to date and return it.

    inputs describes what build reads (see files_state); build is called only if that differs from the last
    run. Rows are stored in the order of keys, so that readers skip files and row groups of other keys. That takes
    no exchange if build already divides its rows by ranges of the first keys.
    """
    last = last_entry(spark, folder)
    if last is None or last["inputs"] != inputs:
        rows = save_round(build().orderBy(*keys))
        content = _digest(rows)
        name = last["snapshot"] if last and last["content"] == content else uuid.uuid4().hex
        if last is None or name != last["snapshot"]:
            rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        entry = ((last["number"] if last else 0) + 1, name, inputs, content)
        spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        last = last_entry(spark, folder)
    return spark.read.parquet(f"{folder}/{last['snapshot']}")
