"""Session settings, shared scratch folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every landframe job relies on. AQE re-plans joins and partition counts at runtime
# (it turns a sort-merge join into a broadcast once a side is measured small, and splits skewed
# shuffle partitions); the session time zone is pinned so timestamps render as UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
}

# Row limit for tables we broadcast after counting them (scene catalogs, class tables).
BROADCAST_ROW_LIMIT = 2_000_000


def build_session(master: str | None = None, app_name: str = "landframe", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings landframe expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it, and ``DataFrame.checkpoint`` uses it to
    cut lineage. It must be a folder every executor can reach (HDFS, object store or shared disk).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if root is None and current is None:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if current is None:
        sc.setCheckpointDir(root)
    return (root or current).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/landframe/{name}/{uuid.uuid4().hex}"


def existing_folders(spark: SparkSession, paths: list[str]) -> list[str]:
    """Those of ``paths`` that exist, in whatever file system they name."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = [(p, jvm.org.apache.hadoop.fs.Path(p)) for p in paths]
    return [p for p, path in found if path.getFileSystem(conf).exists(path)]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Used where a result is read more than once (a composite feeds both its percentiles and
    the clamp): it is computed once, survives executor loss, and each reader scans only the
    columns it needs.
    """
    path = work_dir(df.sparkSession, "checkpoint")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed_checkpoint(df: DataFrame, *keys: str) -> DataFrame:
    """Like ``reliable_checkpoint``, but readers know that the rows are hash-partitioned by ``keys``.

    Later joins and groupings by these keys need no shuffle of the stored rows. There are as many buckets
    as shuffle partitions, so a ``df`` already partitioned by ``keys`` writes one file a bucket. The catalog
    names the table only until it has been opened; its files stay below the shared checkpoint folder.
    """
    spark = df.sparkSession
    name = f"landframe_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, *keys).option("path", work_dir(spark, "buckets")).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to shuffle.

    Counting runs a job, so use this only for catalog-sized inputs (scenes, classes), never
    for pixel tables.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if cached.count() <= max_rows:
        return F.broadcast(cached)
    cached.unpersist()
    return df


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
