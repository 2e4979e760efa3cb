"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same fractional number of times.
The fractions are rounded in pairs: one document of a pair hands words to the
other until one of the two has a whole number. Pairs are formed within small
groups of about equal size and then between what the groups leave over, as a
tree, so that the words taken hardly differ from the target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverkiln.llm.stages import marked, numbered, stored

WORD = r"[^\\x20\\x09-\\x0D]+"
# Members that one node of the rounding tree combines.
FAN_IN = 32
# Size bands per doubling of the size.
BANDS = 8
# Members of each source that the tree's root combines, largest first.
LAST = 512
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = MOST_COPIES) -> DataFrame:
    """Target words per source from (source, size): source, source_size, target.

    Sources in code point order, null last, weigh `weights` in turn and share
    the sum of all sizes. A target stops at `most` times its source's size, and
    the others share the rest by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight).withColumn("most", F.lit(float(most)) * F.col("source_size")))
    # In the order in which sources fill up, the level is the greatest share a unit of weight can have.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
        F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = rest / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target")))


def _chance(seed: int, *of: Column) -> Column:
    """A number in [0, 1) that depends on its inputs only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *of), 11) / F.lit(float(1 << 53))


def _pivot(seed: int):
    """Combine a node's open member with the next one: words move from one to the other at
    random, in either direction, until one share is 0 or 1 and that member is settled."""
    def step(state: Column, new: Column) -> Column:
        old = state["open"]
        old_has, old_lacks = old["share"] * old["size"], (1 - old["share"]) * old["size"]
        new_has, new_lacks = new["share"] * new["size"], (1 - new["share"]) * new["size"]
        gain, loss = F.least(old_lacks, new_has), F.least(old_has, new_lacks)
        gains = _chance(seed, old["key"], new["key"]) * (gain + loss) <= loss
        old_done = F.when(gains, old_lacks <= new_has).otherwise(old_has <= new_lacks)
        moved = F.when(gains, gain).otherwise(-loss)
        stays = F.when(old_done, new).otherwise(old)
        share = F.when(old_done, new["share"] - moved / new["size"]).otherwise(old["share"] + moved / old["size"])
        left = F.struct(stays["size"].alias("size"), stays["key"].alias("key"),
                        F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)).alias("share"))
        settled = F.struct(F.when(old_done, old["key"]).otherwise(new["key"]).alias("key"),
                           (old_done == gains).cast("int").alias("up"))
        return (F.when(old.isNull(), F.struct(new.alias("open"), state["settled"].alias("settled")))
                .otherwise(F.struct(left.alias("open"), F.concat(state["settled"], F.array(settled)).alias("settled"))))
    return step


def round_shares(shares: DataFrame, seed: int = 0) -> DataFrame:
    """Round the shares of (source, key, size, share), each in (0, 1), to up = 0 or 1.

    Each member keeps its expected value, and a source's words change by less
    than the size of one member, as a rule a small one. Keys must be unique.
    Returns key, up.
    """
    counts = shares.groupBy("source").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("source", "of")
    band = F.floor(F.log2("size") * BANDS).cast("int")
    level = stored(shares.join(counts, shares["source"].eqNullSafe(counts["of"]))
                   .select("source", band.alias("band"), F.struct("size", "key", "share").alias("open"),
                           (_chance(seed - 1, F.col("key")) * F.col("n") < LAST).alias("last")), "shares")
    # Some members of every source wait for the root, to take up what large documents leave over.
    waiting, level = level.where("last").select("source", "open"), level.where("not last").select("source", "band", "open")
    largest = level.groupBy("source", "band").count().agg(F.max("count")).first()[0] or 1
    empty = F.expr("struct(cast(null as struct<size:bigint,key:bigint,share:double>) as open, "
                   "cast(array() as array<struct<key:bigint,up:int>>) as settled)")
    out = None
    for k in range(max(1, math.ceil(math.log(largest, FAN_IN))), -1, -1):
        slot = F.expr(f"shiftrightunsigned(xxhash64({seed}, open.key), 1) % {FAN_IN ** max(0, k - 1)}")
        node = ["source", "band", slot.alias("slot")] if k else ["source"]
        members = level if k else level.select("source", "open").unionByName(waiting)
        nodes = members.groupBy(*node).agg(F.sort_array(F.collect_list("open"), asc=False).alias("members"))
        done = stored(nodes.withColumn("end", F.aggregate("members", empty, _pivot(seed + k)))
                      .select("source", *(["band"] if k else []), "end.*"), "rounded-shares")
        settled = done.select(F.explode("settled").alias("s")).select("s.*")
        out = settled if out is None else out.unionByName(settled)
        level = done.drop("settled")
    last = level.select(F.col("open.key").alias("key"),
                        (_chance(seed, F.col("open.key")) < F.col("open.share")).cast("int").alias("up"))
    return out.unionByName(last)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = MOST_COPIES, seed: int = 0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes each document, so that sources come near their target sizes.

    Size is the number of words, null none. Returns a row per input row:
    id_column, source, size, source_size, target (of the source), copies (0 to
    `most`), taken (size * copies).

    Reruns agree. Rows that repeat an id within a source are taken equally
    often. Documents without words are never taken; null is a source of its
    own. Other columns are ignored.
    """
    sizes = stored(docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{source_column}`").alias("source"),
                               F.coalesce(F.expr(f"regexp_count(`{text_column}`, '{WORD}')"), F.lit(0)).cast("bigint").alias("size"),
                               F.xxhash64(f"`{id_column}`", F.coalesce(f"`{source_column}`", F.lit("\0"))).alias("key")), "sizes")
    targets = stored(source_targets(sizes, weights, most), "targets")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    known = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    known = known.withColumn("whole", F.floor(times + 1e-9)).withColumn("share", F.greatest(times - F.col("whole"), F.lit(0.0)))
    shares = (known.where("size > 0 and share > 1e-9").groupBy("source", "key", "share").agg(F.sum("size").alias("size"))
              .select("source", "key", "size", "share"))
    rounded = round_shares(shares, seed)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("up", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return (known.join(rounded, "key", "left").withColumn("copies", copies)
            .select(F.col("id").alias(id_column), "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = MOST_COPIES, seed: int = 0,
                    text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The rows that the mix takes, each as often as it takes them, with all columns.

    The rows are read twice, so anything but a plain table is stored first.
    """
    rows = numbered(docs)
    plain = rows.select("row", F.col(f"doc.`{text_column}`").alias("text"), F.col(f"doc.`{source_column}`").alias("source"))
    copies = mix_sources(plain, weights, most, seed, "row").where("copies > 0").select("row", F.col("copies").alias("times"))
    return (marked(rows, copies, most).where("times > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*"))
