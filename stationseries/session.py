"""Session settings and shared-folder lookup."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins against the small per-series
# tables (a broadcast only when the measured size is under the threshold, otherwise a sort-merge
# join whose skewed partitions are split). Partition coalescing is off: it merges the shuffle
# partitions of the chunked window stages into a few tasks and serialises them; size
# spark.sql.shuffle.partitions to the data instead.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "stationseries",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``; jobs that persist state or cut lineage
    write below it, never to a machine-local temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return value.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the saved copy.

    Used where one intermediate feeds several branches (a small aggregate joined back to it):
    without the cut every branch would repeat the upstream scans and shuffles, and a lost
    executor would force the whole chain to be recomputed.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def save_round(df: DataFrame) -> DataFrame:
    """Write one round of a loop as a table in the shared folder and read it back.

    A checkpoint keeps the estimated size of its plan, and estimates of joins multiply from round to
    round until planning takes longer than the work; a table has its true size.
    """
    path = f"{shared_dir(df.sparkSession)}/rounds/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
