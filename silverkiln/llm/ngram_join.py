"""Set similarity join of documents on word shingles, by vertical partitioning.

The hash order of all shingles is cut into fragments. Every document sends each
fragment the piece of its set that falls there, once. A fragment finds the
shingles that two or more different sets share; all others can't add to any
overlap and end there. Only documents that share enough of their set to reach
the threshold at all go on. Candidate pairs then get their overlap counted in
each fragment apart, and the partial counts are summed per pair.

Copies and large groups don't multiply: equal sets are one node, a group first
links to its most central member, and only pairs of sets that are still in
different groups are compared after that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverkiln.llm import words as W
from silverkiln.llm.stages import marked, numbered, per_batch, stored
from silverkiln.operators.graph import connected_components
from silverkiln.session import ship_to_executors

SHINGLE = 5
# Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
# Entries that one fragment holds on average at most; a task needs about 40 bytes for each.
FRAGMENT_ENTRIES = 2_000_000
# Overlaps are counted in this many ranges of hashes apart, a power of two.
PARTS = 4
# 64-bit words of the parity map that bounds a pair's overlap from above.
PARITY = 8


def _sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, part in W.slices(column):
        raw, borders = W.utf8(part)
        starts, ends, rows = W.word_spans(raw, borders)
        hashes = W.word_hashes(raw, starts, ends, lower=True)
        for a, b in zip(rows[:-1], rows[1:]):
            if b - a >= shingle:
                yield np.unique(W.shingle_hashes(hashes[a:b], shingle))
            elif b > a:
                yield np.array([W.sequence_hash(hashes[a:b])], dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)


def _set_id(values: np.ndarray) -> int:
    return int(W.sequence_hash(values).astype(np.int64)) if len(values) else 0


def shingle_sets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """Per row: id, n_shingles and set_id, which is equal for equal sets (null when empty)."""
    kind = docs.schema[id_column].dataType.simpleString()

    def work(batches):
        for batch in batches:
            sets = [(len(s), _set_id(s) if len(s) else None) for s in _sets(batch.column(1), shingle)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in sets], pa.int64()),
                 pa.array([i for _, i in sets], pa.int64())], ["id", "n_shingles", "set_id"])

    return per_batch(docs.select(id_column, text_column), work,
                     f"id {kind}, n_shingles bigint, set_id bigint")


def _pieces(shingle: int, bits: int):
    """Arrow task: for each fragment one row with the pieces of many sets."""
    def work(batches):
        for batch in batches:
            for _, part in W.slices(batch.column(0), 4 << 20):
                sets = {}
                for s in _sets(part, shingle):
                    if len(s):
                        sets.setdefault(_set_id(s), s)
                if sets:
                    yield _cut(sets, bits)
    return work


def _cut(sets: dict[int, np.ndarray], bits: int) -> pa.RecordBatch:
    ids = np.fromiter(sets, dtype=np.int64, count=len(sets))
    sizes = np.array([len(s) for s in sets.values()], dtype=np.int32)
    values = np.concatenate(list(sets.values()))
    owner = np.repeat(np.arange(len(ids)), sizes)
    fragment = (values >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(values), np.int64)
    order = np.argsort(fragment, kind="stable")
    values, owner, fragment = values[order], owner[order], fragment[order]
    out = {"fragment": [], "sets": [], "sizes": [], "counts": [], "hashes": []}
    cuts = np.flatnonzero(np.diff(fragment)) + 1
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(values)]):
        first = np.flatnonzero(np.r_[True, np.diff(owner[a:b]) != 0])
        held = owner[a:b][first]
        out["fragment"].append(int(fragment[a]))
        out["sets"].append(ids[held].tobytes())
        out["sizes"].append(sizes[held].tobytes())
        out["counts"].append(np.diff(np.r_[first, b - a]).astype(np.int32).tobytes())
        out["hashes"].append(values[a:b].tobytes())
    return pa.RecordBatch.from_pydict(out, schema=_PIECES)


_PIECES = pa.schema([("fragment", pa.int64()), ("sets", pa.binary()), ("sizes", pa.binary()),
                     ("counts", pa.binary()), ("hashes", pa.binary())])


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """The numbers that all rows of a binary column hold."""
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype=kind) for x in table[name]])


def _shared(bits: int):
    """Group task over one fragment: the shingles that two or more sets hold, with their frequency.

    Sets are dealt to homes by their id. All sets of one home share a row, so a
    set doesn't bring a row of its own to every fragment.
    """
    def work(piece: pa.Table) -> pa.Table:
        ids, sizes, counts = (_column(piece, *c) for c in (("sets", np.int64), ("sizes", np.int32), ("counts", np.int32)))
        hashes = _column(piece, "hashes", np.uint64)
        # A set that came from several tasks counts once.
        once = np.zeros(len(ids), dtype=bool)
        once[np.unique(ids, return_index=True)[1]] = True
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
        keep = once[owner]
        hashes, owner = hashes[keep], owner[keep]
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        frequency = np.diff(np.r_[first, len(hashes)]).astype(np.int32)
        frequency = np.repeat(frequency, frequency)
        keep = frequency > 1
        hashes, owner, frequency = hashes[keep], owner[keep], frequency[keep]
        home = (ids.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
        order = np.lexsort((owner, home[owner]))
        hashes, owner, frequency = hashes[order], owner[order], frequency[order]
        out = {name: [] for name in _SHARED.names}
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, int)
        held, counts = owner[first], np.diff(np.r_[first, len(owner)]).astype(np.int32)
        cuts = np.flatnonzero(np.diff(home[held])) + 1
        for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(held)]) if len(held) else ():
            entries = slice(first[a], first[b] if b < len(held) else len(owner))
            out["home"].append(int(home[held[a]]))
            for name, values in (("sets", ids[held[a:b]]), ("sizes", sizes[held[a:b]]), ("counts", counts[a:b]),
                                 ("hashes", hashes[entries]), ("frequencies", frequency[entries])):
                out[name].append(values.tobytes())
        return pa.Table.from_pydict(out, schema=_SHARED)
    return work


_SHARED = pa.schema([("home", pa.int64()), *((name, pa.binary()) for name in ("sets", "sizes", "counts", "hashes", "frequencies"))])


def _candidates(percent: int):
    """Group task over one home: the sets that share enough shingles to reach the threshold at all.

    Their shared shingles, in hash order, are cut into PARTS ranges of hashes.
    """
    def work(piece: pa.Table) -> pa.Table:
        counts = _column(piece, "counts", np.int32)
        ids, first, at = np.unique(_column(piece, "sets", np.int64), return_index=True, return_inverse=True)
        sizes = _column(piece, "sizes", np.int32)[first].astype(np.int64)
        owner = np.repeat(at, counts)
        hashes, frequency = _column(piece, "hashes", np.uint64), _column(piece, "frequencies", np.int32)
        enough = 100 * np.bincount(owner, minlength=len(ids)) >= percent * sizes
        keep = enough[owner]
        owner, hashes, frequency = (np.cumsum(enough) - 1)[owner[keep]], hashes[keep], frequency[keep]
        order = np.lexsort((hashes, owner))
        owner, hashes, frequency = owner[order], hashes[order], frequency[order]
        n = int(enough.sum())
        part = owner * PARTS + (hashes >> np.uint64(65 - PARTS.bit_length())).astype(np.int64)
        inner = pa.array(np.r_[0, np.cumsum(np.bincount(part, minlength=n * PARTS))], pa.int32())
        outer = pa.array(np.arange(n + 1) * PARTS, pa.int32())
        nested = lambda x: pa.ListArray.from_arrays(outer, pa.ListArray.from_arrays(inner, pa.array(x.astype(np.int64))))
        return pa.table({"set_id": ids[enough], "n": sizes[enough], "hashes": nested(hashes), "frequencies": nested(frequency)})
    return work


def _prefixes(percent: int):
    """Arrow task: the rarest shared shingles of each set, one of which any linked set must share."""
    def work(batches):
        for batch in batches:
            out = {k: [] for k in ("hash", "set_id", "n", "shared", "place")}
            parity = []
            for set_id, n, hashes, frequencies in zip(*(batch.column(i) for i in range(4))):
                n = n.as_py()
                h = np.concatenate([np.asarray(x.values) for x in hashes.values]).astype(np.int64)
                f = np.concatenate([np.asarray(x.values) for x in frequencies.values])
                need = -(-percent * n // 100)
                prefix = h[np.lexsort((h, f))][:len(h) - need + 1]
                bits = np.bincount((h & (64 * PARITY - 1)), minlength=64 * PARITY) & 1
                parity.append(np.tile(np.packbits(bits.astype(np.uint8)).view(np.int64), (len(prefix), 1)))
                out["hash"].append(prefix)
                out["place"].append(np.arange(len(prefix)))
                for name, value in (("set_id", set_id.as_py()), ("n", n), ("shared", len(h))):
                    out[name].append(np.full(len(prefix), value, dtype=np.int64))
            if parity:
                rows = np.concatenate(parity)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(v)) for v in out.values()]
                    + [pa.array(np.ascontiguousarray(rows[:, k])) for k in range(PARITY)],
                    [*out, *(f"p{k}" for k in range(PARITY))])
    return work


def _possible(a: str, b: str, percent: int):
    """Whether two prefix rows with a common shingle can still belong to a linked pair."""
    x, y = (lambda name: F.col(f"{a}.{name}")), (lambda name: F.col(f"{b}.{name}"))
    need = F.ceil(percent * (x("n") + y("n")) / F.lit(100 + percent) - F.lit(1e-9))
    differ = sum((F.bit_count(x(f"p{k}").bitwiseXOR(y(f"p{k}"))) for k in range(PARITY)), F.lit(0))
    rest = F.least(x("shared") - x("place"), y("shared") - y("place"))
    return ((100 * F.least(x("n"), y("n")) >= percent * F.greatest(x("n"), y("n")))
            & (rest >= need) & (x("shared") + y("shared") - differ >= 2 * need))


def _links(pairs: DataFrame, pieces: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold: partial overlaps by fragment, summed."""
    left = pieces.select(F.col("set_id").alias("a"), "fragment", F.col("n").alias("n_a"),
                         F.col("hashes").alias("in_a"))
    right = pieces.select(F.col("set_id").alias("b"), "fragment", F.col("n").alias("n_b"),
                          F.col("hashes").alias("in_b"))
    overlap = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .groupBy("a", "b").agg(F.sum(F.size(F.array_intersect("in_a", "in_b"))).alias("common"),
                                      F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b")))
    return overlap.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))
                         ).select("a", "b")


def linked_sets(texts: DataFrame, sets: DataFrame, shingle: int = SHINGLE,
                percent: int = PERCENT) -> DataFrame:
    """Components of different shingle sets: node (a set_id), component.

    `texts` has one text column, `sets` the set_id and n_shingles of each text.
    A set without links is absent.
    """
    spark = texts.sparkSession
    ship_to_executors(spark)
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    bits = max(total // FRAGMENT_ENTRIES, PARTS - 1).bit_length()

    cut = per_batch(texts, _pieces(shingle, bits),
                    "fragment bigint, sets binary, sizes binary, counts binary, hashes binary")
    shared = cut.groupBy("fragment").applyInArrow(
        _shared(bits), "home bigint, sets binary, sizes binary, counts binary, hashes binary, frequencies binary")
    whole = stored(shared.groupBy("home").applyInArrow(
        _candidates(percent), "set_id bigint, n bigint, hashes array<array<bigint>>, frequencies array<array<bigint>>"),
        "candidate-sets")
    pieces = whole.select("set_id", "n", F.posexplode("hashes").alias("fragment", "hashes"))
    prefixes = stored(per_batch(whole, _prefixes(percent), "hash bigint, set_id bigint, n bigint, shared bigint, "
                                "place bigint, " + ", ".join(f"p{k} bigint" for k in range(PARITY))), "prefixes")

    # Each group of sets with a common rare shingle links to the set with most shared shingles.
    centre = F.max_by(F.struct(*prefixes.columns), F.struct(F.col("shared") / F.col("n"), -F.col("set_id")))
    centres = prefixes.groupBy("hash").agg(centre.alias("c"), F.count(F.lit(1)).alias("size")).where("size > 1")
    centres = stored(centres.select("c.*"), "centres")
    stars = (prefixes.alias("x").join(centres.alias("c"), "hash")
             .where((F.col("x.set_id") != F.col("c.set_id")) & _possible("x", "c", percent))
             .select(F.least("x.set_id", "c.set_id").alias("a"), F.greatest("x.set_id", "c.set_id").alias("b")).distinct())
    near = stored(_links(stars, pieces, percent), "star-links")
    groups = stored(connected_components(near), "star-groups")

    # A pair in two groups has a member outside the centre's group, so these against all are enough.
    def grouped(df):
        return (df.join(groups, df["set_id"] == groups["node"], "left")
                .withColumn("group", F.coalesce("component", "set_id")).drop("node", "component"))

    members = grouped(prefixes)
    at = grouped(centres).select("hash", F.col("group").alias("centre_group"))
    outside = members.join(at, "hash").where(F.col("group") != F.col("centre_group"))
    across = (outside.alias("x").join(members.alias("y"), "hash")
              .where((F.col("x.group") != F.col("y.group")) & _possible("x", "y", percent))
              .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct())
    return connected_components(near.unionByName(_links(across, pieces, percent)))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked by similar shingle sets, directly or through others.

    A document's set holds its distinct runs of `shingle` words, with A-Z in
    lower case; a shorter text is one run. Two documents link when their sets'
    intersection is at least `percent` hundredths of their union. Returns a row
    per input row: id_column, n_shingles, component_id (the smallest id that
    links reach, its own included).

    A null text or one without words has n_shingles 0 and its own id as
    component. Rows that repeat an id stay, each with its own text's result; a
    null id counts in no minimum. Other columns are ignored.
    """
    sets = stored(shingle_sets(docs, id_column, text_column, shingle), "shingle-sets")
    groups = linked_sets(docs.select(text_column), sets, shingle, percent)
    known = sets.where("set_id is not null").join(groups, F.col("set_id") == F.col("node"), "left")
    known = known.withColumn("group", F.coalesce("component", "set_id")).select("id", "n_shingles", "group")
    first = known.groupBy("group").agg(F.min("id").alias("component_id"))
    return (known.join(first, "group").select("id", "n_shingles", "component_id")
            .unionByName(sets.where("set_id is null").select("id", "n_shingles", F.col("id").alias("component_id")))
            .withColumnRenamed("id", id_column))


def without_near_duplicates(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of `docs` with one row of each group of similar documents; the others keep all columns.

    Rows without words are all kept. The rows are read twice, so anything but a
    plain table is stored first.
    """
    rows = numbered(docs)
    groups = similar_documents(rows.select("row", F.col(f"doc.`{text_column}`").alias("text")), "row", "text")
    return (marked(rows, groups.where("component_id != row").select("row", F.lit(1).alias("times")), 1)
            .where("times = 0").select("doc.*"))
