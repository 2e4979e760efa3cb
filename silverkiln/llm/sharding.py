"""Extendible hashing: shards that split only where they are too large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverkiln.llm.stages import stored

# Hash bits that one round looks ahead; a bucket rarely needs more below its first size estimate.
AHEAD = 6
BITS = 63


def _split(cells: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """For each cell of `high` bits the shallowest bucket from `low` bits on that fits the limit.

    Columns: cell, bytes of the cell, depth and shard_bytes (null: no bucket fits yet).
    """
    paths = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
    paths = paths.withColumn("bucket", F.expr(f"shiftright(cell, {high} - depth)"))
    sizes = (paths.groupBy("depth", "bucket").agg(F.sum("bytes").alias("shard_bytes"))
             .where(F.col("shard_bytes") <= limit))
    fits = (paths.join(sizes, ["depth", "bucket"])
            .groupBy("cell").agg(F.min_by(F.struct("depth", "shard_bytes"), "depth").alias("leaf")))
    return cells.join(fits, "cell", "left").select("cell", "bytes", "leaf.depth", "leaf.shard_bytes")


def directory(sizes: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """Find the shards of rows given as (bits, bytes).

    Returns rounds of (cell depth, table of cell, depth, shard_bytes). A cell
    whose bucket is still over the limit is null there and is split in the next
    round. Cells of the last round hold one hash value each and always have a
    shard.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    low, high = 0, min(BITS, (total // limit).bit_length() + AHEAD)
    rounds, rest = [], sizes
    while True:
        cells = rest.groupBy(F.expr(f"shiftright(bits, {BITS - high})").alias("cell")).agg(F.sum("bytes").alias("bytes"))
        found = stored(_split(cells, low, high, limit), "shard-cells")
        if high == BITS:
            found = found.select("cell", F.coalesce("depth", F.lit(BITS)).alias("depth"),
                                 F.coalesce("shard_bytes", "bytes").alias("shard_bytes"))
            return [*rounds, (high, found)]
        rounds.append((high, found.select("cell", "depth", "shard_bytes")))
        open_cells = found.where("depth is null").select("cell")
        if open_cells.isEmpty():
            return rounds
        rest = (rest.withColumn("cell", F.expr(f"shiftright(bits, {BITS - high})"))
                .join(open_cells, "cell", "left_semi").select("bits", "bytes"))
        low, high = high + 1, min(BITS, high + 2 * AHEAD)


def assign_shards(docs: DataFrame, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add to every row its shard: shard (the hash bits that it stands for) and shard_bytes.

    A row weighs the UTF-8 bytes of its text, null none. Its place follows from
    a hash of its id, so equal inputs give equal shards. One shard holds all
    rows at first; only a shard over `limit` bytes splits in two by the next
    hash bit, until each fits. A text longer than the limit has a shard of its
    own. Rows that repeat an id (or have none) stay together while they fit;
    an id whose rows exceed the limit is spread by their text and a running
    number, so one id can't overfill a shard.

    Columns named shard or shard_bytes are replaced; all others stay.
    """
    docs = docs.drop("shard", "shard_bytes")
    size = F.coalesce(F.octet_length(F.col(f"`{text_column}`")), F.lit(0)).cast("bigint")
    by_id = F.expr(f"shiftrightunsigned(xxhash64(`{id_column}`), 1)")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), by_id.alias("bits"), size.alias("bytes"))

    heavy = stored(rows.groupBy("bits").agg(F.sum("bytes").alias("b"), F.count(F.lit(1)).alias("n"))
                   .where((F.col("b") > limit) & (F.col("n") > 1)).select("bits"), "heavy-ids")
    if not heavy.isEmpty():
        # The running number must not change between the rounds, so these rows are stored with it.
        spread = stored(rows.join(heavy, "bits", "left_semi")
                        .withColumn("bits", F.expr("shiftrightunsigned(xxhash64(bits, monotonically_increasing_id()), 1)")),
                        "heavy-rows")
        rows = rows.join(heavy, "bits", "left_anti").unionByName(spread)

    out, rest = None, rows
    for depth, cells in directory(rows.select("bits", "bytes"), limit):
        cell = F.expr(f"shiftright(bits, {BITS - depth})")
        found = rest.withColumn("cell", cell).join(cells, "cell")
        label = F.expr(f"substring(lpad(bin(bits), {BITS}, '0'), 1, depth)")
        done = found.where("depth is not null").select("row.*", label.alias("shard"), "shard_bytes")
        out = done if out is None else out.unionByName(done)
        rest = found.where("depth is null").select("row", "bits", "bytes")
    return out
