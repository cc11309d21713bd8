"""Helpers shared by the text operators: Arrow batches in, extra columns out."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Text bytes handled at once inside a task; longer single texts are still handled whole.
CHUNK_BYTES = 4 << 20
#: Spark's setting to remove a query's shuffle files when it ends.
_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def add_columns(df: DataFrame, column: str, fields: list[StructField],
                prepare: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """df with the columns `fields`, computed from `column` in bounded chunks inside each task.

    `prepare` runs once per task and returns the function that maps a chunk of values to one
    array or list per new column. A column of df with the name of a new one is replaced.
    Every row is kept, in place, whatever its values (nulls reach the function as nulls).
    """
    new = {f.name.lower() for f in fields}
    keep = [i for i, f in enumerate(df.schema) if f.name.lower() not in new]
    schema = StructType([df.schema[i] for i in keep] + fields)
    at, names = [c.lower() for c in df.columns].index(column.lower()), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            compute = compute or prepare()
            for part in chunks(batch, at):
                made = compute(part.column(at))
                arrays = [part.column(i) for i in keep]
                arrays += [x if isinstance(x, pa.Array) else pa.array(x, _arrow(f)) for x, f in zip(made, fields)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return df.mapInArrow(run, schema)


def _arrow(field: StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)


def chunks(batch: pa.RecordBatch, at: int, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batch whose values in column `at` hold about `limit` bytes, one row at least."""
    if not batch.num_rows:
        return
    ends = np.frombuffer(batch.column(at).buffers()[1], np.int32)[batch.column(at).offset:][: batch.num_rows + 1]
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def spread(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, flat: np.ndarray) -> np.ndarray:
    """The runs flat[starts[c] : starts[c] + lengths[c]] of all codes c, one after another."""
    n = lengths[codes]
    ends = np.cumsum(n)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts[codes] - (ends - n), n) + np.arange(total)]


class Codes(dict):
    """Numbers keys from 0 in the order they are first asked for."""

    def __missing__(self, key):
        self[key] = n = len(self)
        return n


def text_or_empty(values: pa.Array) -> list[str]:
    return [x or "" for x in values.to_pylist()]


def id_hash(column: str) -> Column:
    """CRC-32 of the id written as text (of an empty text for a null id); splits rows into folds."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary"))


def smallest(df: DataFrame, n: int, key: str) -> DataFrame:
    """The rows with the n smallest hashes of a key such as an id; more only if keys repeat.

    Only hashes are sorted, so the chosen keys can be filtered before any text is read or joined,
    and the rows stay spread over the tasks that read them.
    """
    hashed = F.xxhash64(key)
    last = df.select(hashed.alias("h")).orderBy("h").limit(n).agg(F.max("h")).first()[0]
    return df.limit(0) if last is None else df.filter(hashed <= last)


def sample(df: DataFrame, n: int, key: str) -> DataFrame:
    """At most n rows, those with the smallest hashes of a key."""
    return smallest(df, n, key).limit(n)


def cut(df: DataFrame) -> DataFrame:
    """df written to the session's checkpoint folder, so later reads don't compute it again.

    The files shuffled on the way there are removed.

    The folder is the one named in spark.checkpoint.dir. A local session without that setting
    gets a new temporary folder; a cluster without it is an error.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        root = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not root and not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="checkpoints-"))
    with tidied(df.sparkSession):
        return df.select("*").checkpoint()


@contextmanager
def tidied(spark: SparkSession) -> Iterator[None]:
    """Queries made in here remove their shuffle files when they end; Spark makes them anew should it need them."""
    before = spark.conf.get(_TIDY)
    spark.conf.set(_TIDY, "true")
    try:
        yield
    finally:
        spark.conf.set(_TIDY, before)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def numbered(df: DataFrame, group: list[str], order: list[str | Column]) -> DataFrame:
    """df with the place `at` of each row in its group, from 0, and the group's size `of`.

    Rows are sorted over all tasks, however large a group is; only one row per task and group is
    then added up. Group columns must not hold nulls. Rows equal in group and order take either place.
    """
    keys = [*group, *order]
    placed = cut(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__at", F.monotonically_increasing_id()))
    placed = placed.withColumn("__part", F.shiftright("__at", 33))
    pieces = placed.groupBy(*group, "__part").agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    before = Window.partitionBy(*group).orderBy("__part")
    shifts = pieces.select(*group, "__part", (F.sum("__n").over(before) - F.col("__n") - F.col("__first")).alias("__shift"),
                           F.sum("__n").over(Window.partitionBy(*group)).alias("of"))
    return placed.join(shifts, [*group, "__part"]).select(*df.columns, (F.col("__at") + F.col("__shift")).alias("at"), "of")


def join_many(many: DataFrame, few: DataFrame, key: str, by: str, counts: DataFrame | None = None, parts: int = 64) -> DataFrame:
    """many joined to few, where each key stands once; a key that very many rows share is dealt over tasks.

    Rows of such a key are parted by the column `by`, and its row of few is repeated for each part. Up to
    1,000 keys are dealt, so that each other one has a thousandth of the rows at most. counts may give the
    rows per key of many (key, count) if they are known.
    """
    counts = many.groupBy(key).count() if counts is None else counts
    hot = [r[key] for r in counts.filter("count > 1000").orderBy(F.desc("count")).limit(1000).collect()]
    if not hot:
        return many.join(few, key)
    often = F.col(key).isin(hot)
    dealt = many.withColumn("__part", F.when(often, F.pmod(F.xxhash64(by), F.lit(parts)).cast("int")).otherwise(0))
    each = few.withColumn("__part", F.explode(F.when(often, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(each, [key, "__part"]).drop("__part")
