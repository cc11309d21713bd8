"""Stored tables: the event log and the four rollups, plus raw records and metrics.

A table lives at ``{root}/{name}.parquet``. Tables written by eventlens are
Parquet datasets partitioned by ``date`` (the UTC date of the event time, or of
the window start for rollups), so that trailing reports, upserts and retention
touch only the dates they need. A plain Parquet file at the same path, such as
an export, reads the same way without the partition column.

Every write holds the table's lock. A rewrite is staged whole beside the table before any old file
goes; if the job dies while files are replaced, the next writer completes it first.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.schema import DATE_PARTITION, TABLE_KEYS, TABLE_SCHEMAS, TABLE_TIME_COLUMN
from eventlens.session import ensure_utc
from eventlens.sources.locks import only_one

#: Files that mark a staged rewrite as complete, and staged rows as dealt with.
READY, DONE = "_READY", "_DONE"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def is_partitioned(spark: SparkSession, path: str) -> bool:
    """True when the table is laid out by eventlens: a folder of ``date=`` partitions.

    A folder with no data files at all (a table emptied by retention) counts
    too, so that it still reads with its schema; a folder of plain Parquet
    files does not.
    """
    fs, p = _fs_status(spark, path)
    if not (fs.exists(p) and fs.getFileStatus(p).isDirectory()):
        return False
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    if any(n.startswith(DATE_PARTITION + "=") for n in names):
        return True
    return not any(n.endswith(".parquet") for n in names)


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_status(spark, path)
    return fs.exists(p)


def finished_parts(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in path that a job wrote to the end, in order; a crashed job's are left out."""
    fs, p = _fs_status(spark, path)
    found = [st.getPath() for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(f.getName() for f in found if table_exists(spark, f"{f}/_SUCCESS"))


def mark_done(spark: SparkSession, folder: str) -> None:
    """Note in a folder of staged rows that they were dealt with."""
    fs, p = _fs_status(spark, f"{folder}/{DONE}")
    fs.create(p, True).close()


def partitioned_schema(name: str) -> T.StructType:
    return T.StructType(list(TABLE_SCHEMAS[name].fields) + [T.StructField(DATE_PARTITION, T.DateType())])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a table with its declared schema; no inference.

    A partitioned table keeps its ``date`` column so that filters on it prune
    partitions; an emptied partitioned table still reads, with no rows.
    """
    ensure_utc(spark)
    path = table_path(root, name)
    if name in TABLE_TIME_COLUMN and is_partitioned(spark, path):
        return spark.read.schema(partitioned_schema(name)).parquet(path)
    df = spark.read.parquet(path)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[name].fields]
    return df.select(*cols)


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table partitioned by date as a stream of the rows appended to it."""
    ensure_utc(spark)
    return spark.readStream.schema(partitioned_schema(name)).parquet(table_path(root, name))


def stored_columns(df: DataFrame, name: str) -> DataFrame:
    """Only the declared columns of a table, in order (drops the partition column)."""
    return df.select(*[f.name for f in TABLE_SCHEMAS[name].fields])


def with_date(df: DataFrame, name: str) -> DataFrame:
    """Add the date partition column of a table, derived from its time column."""
    return df.withColumn(DATE_PARTITION, F.to_date(F.col(TABLE_TIME_COLUMN[name])))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns with their stored types, in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[name].fields])


def _by_date(df: DataFrame, name: str) -> DataFrame:
    """Range-partition rows on (date, time): each task writes one or two dates, and a date
    holding a large share of the rows is split over several tasks instead of one."""
    return df.repartitionByRange(DATE_PARTITION, TABLE_TIME_COLUMN[name])


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> None:
    """Write rows as a date-partitioned table (used to create or append)."""
    ensure_utc(df.sparkSession)
    out = with_date(conform(df, name), name)
    with only_writer(df.sparkSession, root, name):
        _by_date(out, name).write.mode(mode).partitionBy(DATE_PARTITION).parquet(table_path(root, name))


def touched_dates(batch: DataFrame, name: str) -> list:
    """The distinct partition dates a batch writes to (one row per date)."""
    col = F.to_date(F.col(TABLE_TIME_COLUMN[name]))
    return sorted(r[0] for r in batch.select(col.alias("d")).distinct().collect() if r[0] is not None)


def require_partitioned(spark: SparkSession, path: str) -> None:
    """Refuse to add date partitions beside plain Parquet files, which readers would then no longer see."""
    if table_exists(spark, path) and not is_partitioned(spark, path):
        raise ValueError(f"{path} holds plain Parquet files; copy it with write_table before changing it")


def _replace_dates(rows: DataFrame, name: str, path: str, target_size: int = 0,
                   check: Callable[[DataFrame], None] | None = None) -> None:
    """Overwrite the dates that rows hold, which may be read from the table itself.

    They are written to a folder beside the table first, which is removed once the table holds them.
    `check` may look at that copy and raise before anything is replaced. With target_size, each date
    gets one file per full target_size bytes, one at least.
    """
    spark = rows.sparkSession
    staging = f"{path}.rewrites/{uuid.uuid4().hex}-{target_size}"
    _by_date(rows, name).write.parquet(staging)
    if check:
        check(spark.read.parquet(staging))
    fs, ready = _fs_status(spark, f"{staging}/{READY}")
    fs.create(ready, False).close()
    _put_dates(spark, staging, name, path)
    fs.delete(ready.getParent(), True)


def _put_dates(spark: SparkSession, staging: str, name: str, path: str) -> None:
    """Overwrite dates with their staged copy. Doing it again, after a failure halfway, gives the same table."""
    staged, size = spark.read.parquet(staging), int(staging.rsplit("-", 1)[1])
    if size:
        slots = date_files(staged).select(DATE_PARTITION, F.greatest(F.lit(1), F.floor(F.col("bytes") / size)).alias("slots"))
        slot = F.pmod(F.xxhash64(TABLE_TIME_COLUMN[name], *TABLE_KEYS.get(name, ())), F.col("slots"))
        dealt = staged.join(slots, DATE_PARTITION).withColumn("slot", slot).repartition(DATE_PARTITION, "slot").select(*staged.columns)
    else:
        dealt = _by_date(staged, name)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE_PARTITION).parquet(path)


def finish_rewrites(spark: SparkSession, root: str, name: str) -> int:
    """Complete the rewrites of a table that a crashed job left halfway; returns how many."""
    path, n = table_path(root, name), 0
    fs, folder = _fs_status(spark, f"{path}.rewrites")
    for found in fs.listStatus(folder) if fs.exists(folder) else []:
        staging = found.getPath().toString()
        if table_exists(spark, f"{staging}/{READY}") and not table_exists(spark, f"{staging}/{DONE}"):
            _put_dates(spark, staging, name, path)
            mark_done(spark, staging)
            n += 1
    return n


def drop_dates(spark: SparkSession, path: str, name: str, days) -> None:
    """Remove whole date partitions with Spark SQL's static-partition INSERT OVERWRITE of no rows.

    The table is registered for the duration as an external catalog table over
    its own folder (dropping it afterwards keeps the data); overwriting a
    static partition with an empty result makes Spark delete that partition.
    """
    if not days:
        return
    tag = uuid.uuid4().hex[:12]
    table, empty = f"eventlens_{tag}", f"eventlens_empty_{tag}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[name].fields)
    spark.sql(f"CREATE TABLE {table} ({cols}, `{DATE_PARTITION}` DATE) USING parquet "
              f"PARTITIONED BY (`{DATE_PARTITION}`) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        spark.createDataFrame([], TABLE_SCHEMAS[name]).createOrReplaceTempView(empty)
        for day in days:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{DATE_PARTITION}` = DATE'{day.isoformat()}') "
                      f"SELECT * FROM {empty}")
    finally:
        spark.catalog.dropTempView(empty)
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def upsert(spark: SparkSession, batch: DataFrame, root: str, name: str, wait: float = 0) -> int:
    """Merge rows into a table on its key: new keys are inserted, existing keys replaced.

    Rows of other keys are left exactly as they were. Only the date partitions
    the batch touches are read and rewritten (dynamic partition overwrite), from a
    staged copy, so the write never reads the files it replaces. A table of plain
    Parquet files is refused. Returns the number of dates rewritten. Another writer
    of the table is given `wait` seconds to end.
    """
    ensure_utc(spark)
    keys = list(TABLE_KEYS[name])
    batch = conform(batch, name)
    dates = touched_dates(batch, name)
    if not dates:
        return 0
    path = table_path(root, name)
    require_partitioned(spark, path)
    incoming = with_date(batch, name)
    with only_writer(spark, root, name, wait):
        if table_exists(spark, path):
            stored = read_table(spark, root, name).filter(F.col(DATE_PARTITION).isin(dates))
            merged = stored.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming)
        else:
            merged = incoming
        _replace_dates(merged, name, path)
    return len(dates)


@contextmanager
def only_writer(spark: SparkSession, root: str, name: str, wait: float = 0) -> Iterator[None]:
    """Holds the table's lock, so that any other writer is refused, or waits as long as it said.

    A rewrite that a crashed job left halfway is completed first.
    """
    with only_one(spark, f"{table_path(root, name)}.lock", wait) as first:
        if first:
            finish_rewrites(spark, root, name)
        yield


def delete_rows(marked: DataFrame, root: str, name: str) -> tuple[int, int]:
    """Remove the stored rows that marked, the table with a boolean column gone, says; returns (deleted, kept).

    Only dates that hold such rows are rewritten; a null mark keeps the row. The caller holds the
    table's lock; after a failure halfway, running it again deletes the rest.
    """
    spark, path = marked.sparkSession, table_path(root, name)
    if not is_partitioned(spark, path):
        raise ValueError(f"{path} is not a date-partitioned table")
    marked = marked.withColumn("gone", F.coalesce("gone", F.lit(False)))
    dates = marked.groupBy(DATE_PARTITION).agg(F.count_if("gone").alias("gone"), F.count_if(~F.col("gone")).alias("kept")).collect()
    trimmed = [r[DATE_PARTITION] for r in dates if r.gone and r.kept]
    if trimmed:
        _replace_dates(marked.filter(~F.col("gone") & F.col(DATE_PARTITION).isin(trimmed)).drop("gone"), name, path)
    drop_dates(spark, path, name, [r[DATE_PARTITION] for r in dates if r.gone and not r.kept])
    return sum(r.gone for r in dates), sum(r.kept for r in dates)


def date_files(table: DataFrame) -> DataFrame:
    """Rows, data files and bytes of each date of a stored table."""
    files = table.groupBy(DATE_PARTITION, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    return files.agg(F.count("*").alias("rows")).groupBy(DATE_PARTITION).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"))


def compact(spark: SparkSession, root: str, name: str, dates, target_size: int = 128 << 20) -> int:
    """Rewrite the given date partitions into one file per full target_size bytes (one at least).

    The staged copy is counted before the old files go. Returns the number of dates rewritten.
    """
    ensure_utc(spark)
    dates = sorted(set(dates))
    if not dates:
        return 0
    path = table_path(root, name)
    if not is_partitioned(spark, path):
        raise ValueError(f"{path} is not a date-partitioned table")
    with only_writer(spark, root, name):
        rows = read_table(spark, root, name).filter(F.col(DATE_PARTITION).isin(dates))

        def check(staged: DataFrame) -> None:
            if staged.count() != rows.count():
                raise RuntimeError(f"the copy of {path} doesn't hold as many rows; nothing was replaced")

        _replace_dates(rows, name, path, target_size, check)
    return len(dates)
