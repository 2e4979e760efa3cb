"""Helpers the corpus operators share: stored intermediate tables and Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silverkiln.session import scratch_path, ship_to_executors, stored

# Rows that one bitmap covers, the size of Spark's own.
BLOCK = 32_768
# Blocks that are sent to every task, at 4 KB for each bitmap; more are joined by their place.
BROADCAST_BLOCKS = 10_000


def stored_for_now(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like `stored`, for a large table that later steps don't read: also returns what deletes it."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)

    def delete() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), delete


def numbered(docs: DataFrame) -> DataFrame:
    """The rows of a table as (row, doc), with a number that is the same whenever the table is read.

    The number is made of the file and the place in it, so it doesn't depend on
    how Spark deals files to tasks. Anything but a plain table is stored first.
    """
    plan = docs._jdf.queryExecution().analyzed()
    if not plan.children().isEmpty() or "_metadata" in docs.columns or not docs.inputFiles():
        docs = stored(docs, "numbered-rows")
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    return docs.select(place.alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def marked(rows: DataFrame, times: DataFrame, most: int) -> DataFrame:
    """Add to `numbered` rows the number `times`, from 0 to `most`, that a table (row, times) gives them; 0 for others.

    The numbers travel as bitmaps of BLOCK neighbouring rows of a file, which are
    small enough to go to every task, so that the rows themselves stay where they are.
    """
    block, bit = F.expr(f"row.at div {BLOCK}").alias("block"), f"row.at % {BLOCK}"
    maps = stored(times.groupBy(F.col("row.file").alias("file"), block).agg(*[
        F.expr(f"bitmap_construct_agg({bit}) FILTER (WHERE times >= {k})").alias(f"map{k}") for k in range(1, most + 1)]), "marks")
    if maps.count() <= BROADCAST_BLOCKS:
        maps = F.broadcast(maps)
    byte = "conv(hex(substring(map{k}, cast(({bit}) div 8 as int) + 1, 1)), 16, 10)"
    count = " + ".join(f"(coalesce(shiftright(cast({byte.format(k=k, bit=bit)} as int), cast(row.at % 8 as int)) & 1, 0))"
                       for k in range(1, most + 1))
    found = rows.join(maps, (F.col("row.file") == maps["file"]) & (F.expr(f"row.at div {BLOCK}") == maps["block"]), "left")
    return found.select("row", "doc", F.expr(count).alias("times"))


def per_batch(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | StructType) -> DataFrame:
    """`mapInArrow` with this package at hand on the executors."""
    ship_to_executors(df.sparkSession)
    return df.mapInArrow(work, schema)
