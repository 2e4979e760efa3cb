"""Find passages that several documents share, copied or slightly changed.

A shared passage holds a run of words that both documents have unchanged, as
few of its words may differ. Of each such run at least one phrase of ANCHOR
words is picked, namely that with the least hash of its neighbourhood, whatever
stands around the run. Documents are joined on these anchors, and the places
around them are then compared token by token. Tokens are runs of five words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverkiln.llm import words as W
from silverkiln.llm.stages import numbered, per_batch, stored, stored_for_now

SHINGLE = 5
# Words of the shortest passage, and the tokens in it.
LEAST_WORDS = 50
SPAN = LEAST_WORDS - SHINGLE + 1
# Share of a passage's tokens that the other document has to hold: two sets
# that each hold this much of the other have a Jaccard similarity of 0.75.
HELD = 6 / 7
# Words of the phrases on which documents are joined, and the tokens in one.
ANCHOR = 10
ANCHOR_TOKENS = ANCHOR - SHINGLE + 1
# A changed word costs SHINGLE tokens, an inserted one SHINGLE - 1, so that a passage of SPAN tokens has room
# for one change inside it. The longer of the two parts around the change is a run of this many tokens.
RUN = -(-int(np.ceil(HELD * SPAN)) // 2)
# Phrases that start in such a run; one of as many neighbours is picked.
NEIGHBOURS = RUN - ANCHOR_TOKENS + 1
# Places that did not match are compared again by this many keys, each of so many hash functions.
RARE_KEYS, RARE_HASHES = 6, 3


def _tokens(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, and the row of each token."""
    raw, borders = W.utf8(part)
    starts, ends, rows = W.word_spans(raw, borders)
    tokens = W.shingle_hashes(W.word_hashes(raw, starts, ends, lower=True), SHINGLE)
    owner = np.repeat(np.arange(len(part)), np.diff(rows))
    whole = owner[:len(tokens)] == owner[SHINGLE - 1:] if len(tokens) else np.zeros(0, bool)
    return tokens[whole], owner[:len(tokens)][whole]


def sliding_minima(values: np.ndarray, span: int = SPAN) -> np.ndarray:
    """The least of each `span` values in a row."""
    low, width = values, 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    rest = span - width
    return np.minimum(low[:len(low) - rest], low[rest:])


def compact_windows(minima: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(minima, first, last token) of the widest window around equal sliding minima.

    Windows of SPAN tokens with the same minimum follow each other, so a run of
    equal values is one node of the tree that is SPAN tokens wide or more.
    """
    inside = np.flatnonzero(owner[:len(minima)] == owner[SPAN - 1:])
    minima, row = minima[inside], owner[inside]
    new = np.r_[True, (minima[1:] != minima[:-1]) | (row[1:] != row[:-1])][:len(minima)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(minima)][:len(first)] - 1
    return minima[first], inside[first], inside[last] + SPAN - 1


def anchors(tokens: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first tokens) of the phrases with the least hash of some NEIGHBOURS in a row of one text."""
    phrases = W.shingle_hashes(tokens, ANCHOR_TOKENS)
    if len(phrases) < NEIGHBOURS:
        return phrases[:0], np.zeros(0, np.int64)
    least = sliding_minima(phrases, NEIGHBOURS)
    # Neighbours, and the last one's tokens, must all be of one text.
    least = np.where(owner[:len(least)] == owner[RUN - 1:], least, np.uint64(0))
    picked = np.zeros(len(phrases), bool)
    for k in range(NEIGHBOURS):
        picked[k:k + len(least)] |= phrases[k:k + len(least)] == least
    at = np.flatnonzero(picked)
    return phrases[at], at


def _anchors(batches):
    """Arrow task over (row, text): the anchors of each text of SPAN tokens or more, and their places in tokens."""
    for batch in batches:
        for at, part in W.slices(batch.column(1), 4 << 20):
            tokens, owner = _tokens(part)
            sizes = np.bincount(owner, minlength=len(part))
            begin = np.searchsorted(owner, np.arange(len(part)))
            ids = np.asarray(batch.column(0))[at:at + len(part)]
            phrases, first = anchors(tokens, owner)
            long = sizes[owner[first]] >= SPAN
            phrases, first = phrases[long], first[long]
            row = owner[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrases.astype(np.int64)), pa.array(ids[row]), pa.array((first - begin[row]).astype(np.int32)),
                 pa.array(sizes[row].astype(np.int32))], ["anchor", "row", "at", "size"])


def _cut(batches):
    """Arrow task over (row, text, spans): the tokens of each wanted span."""
    for batch in batches:
        for at, part in W.slices(batch.column(1), 4 << 20):
            tokens, owner = _tokens(part)
            begin = np.searchsorted(owner, np.arange(len(part)))
            out = {"row": [], "first": [], "last": [], "tokens": []}
            for i, spans in enumerate(batch.column(2).slice(at, len(part)).to_pylist()):
                for s in spans:
                    out["row"].append(batch.column(0)[at + i].as_py())
                    out["first"].append(s["first"])
                    out["last"].append(s["last"])
                    out["tokens"].append(tokens[begin[i] + s["first"]:begin[i] + s["last"] + 1].astype(np.int64))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("row", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("tokens", pa.list_(pa.int64()))]))


def _rare_windows(batches):
    """Arrow task over (row, first, last, tokens): the places again, under keys that more hash functions must share."""
    for batch in batches:
        tokens = batch.column("tokens")
        sizes = np.asarray(tokens.value_lengths())
        values, owner = np.asarray(tokens.flatten()).astype(np.uint64), np.repeat(np.arange(len(batch)), sizes)
        if len(values) < SPAN:
            continue
        for k in range(RARE_KEYS):
            key = np.uint64(k)
            for h in range(RARE_HASHES):
                key = W.mix(key + sliding_minima(W.mix(values ^ W.mix(np.array([100 + k * RARE_HASHES + h], np.uint64)))))
            low, first, _ = compact_windows(key, owner)
            place = pa.array(owner[first])
            yield pa.RecordBatch.from_arrays([pa.array(low.astype(np.int64)), pa.array(np.full(len(low), k, np.int8)),
                                              *(batch.column(c).take(place) for c in ("row", "first", "last"))],
                                             ["low", "k", "row", "first", "last"])


def _join(batches):
    """Arrow task over (a, b, places): the places around shared anchors, joined where they overlap in both documents."""
    names = ["a", "b", "agree", "a_first", "a_last", "b_first", "b_last"]
    for batch in batches:
        out = []
        for a, b, places in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "places"))):
            near, done = [], []
            for w in sorted((p["first"], p["last"], p["b_first"], p["b_last"], 1) for p in places):
                done += [s for s in near if s[1] < w[0]]
                near = [s for s in near if s[1] >= w[0]]
                met = [s for s in near if s[2] <= w[3] and w[2] <= s[3]] + [w]
                near = [s for s in near if s not in met]
                first, last, b_first, b_last, agree = zip(*met)
                near.append((min(first), max(last), min(b_first), max(b_last), sum(agree)))
            out += [(a, b, s[4], *s[:4]) for s in done + near]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 7, [pa.int64()] * 2 + [pa.int32()] * 5)], names)


def _dense_runs(held: np.ndarray) -> list[tuple[int, int]]:
    """First and last held token of each run of overlapping stretches of SPAN tokens that are held."""
    sums = np.r_[0, np.cumsum(held)]
    starts = np.flatnonzero(sums[SPAN:] - sums[:-SPAN] >= HELD * SPAN)
    runs = []
    for run in np.split(starts, np.flatnonzero(np.diff(starts) >= SPAN) + 1) if len(starts) else []:
        inside = run[0] + np.flatnonzero(held[run[0]:run[-1] + SPAN])
        runs.append((int(inside[0]), int(inside[-1])))
    return runs


def _compare(batches):
    """Arrow task over (..., tokens, others): the passages of the first side that the other one holds, and where."""
    for batch in batches:
        out = []
        for i, (mine, other) in enumerate(zip(batch.column("tokens"), batch.column("others"))):
            mine, other = np.asarray(mine.values), np.asarray(other.values)
            for first, last in _dense_runs(np.isin(mine, other)):
                back = np.isin(other, mine[first:last + 1])
                places = np.flatnonzero(back)
                # The other document may hold the parts of a passage apart.
                for b_first, b_last in _dense_runs(back) or [(int(places[0]), int(places[-1]))]:
                    held = np.isin(mine[first:last + 1], other[b_first:b_last + 1])
                    at = first + np.flatnonzero(held)
                    out.append((i, int(at[0]), int(at[-1]), b_first, b_last, len(at) / (at[-1] - at[0] + 1)))
        row, *places, share = list(zip(*out)) or [[]] * 6
        row = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays([*(batch.column(c).take(row) for c in ("a", "b", "a_first", "b_first", "agree")),
                                          *(pa.array(p, pa.int64()) for p in places), pa.array(share, pa.float64())],
                                         ["a", "b", "a_first", "b_first", "agree", "start", "end", "b_start", "b_end", "share"])


_FOUND = "a bigint, b bigint, a_first int, b_first int, agree int, start bigint, end bigint, b_start bigint, b_end bigint, share double"


def _compared(pairs: DataFrame, cut: DataFrame) -> DataFrame:
    """Passages that pairs of places share: a, b, agree, and start, end, b_start and b_end in tokens of the documents."""
    of = lambda s, name: cut.select(F.col("row").alias(s), F.col("first").alias(f"{s}_first"), F.col("last").alias(f"{s}_last"), F.col("tokens").alias(name))
    both = pairs.join(of("a", "tokens"), ["a", "a_first", "a_last"]).join(of("b", "others"), ["b", "b_first", "b_last"])
    same = per_batch(both.select("a", "b", "a_first", "b_first", "agree", "tokens", "others"), _compare, _FOUND)
    return same.select("a", "b", "agree", *[(F.col(c) + F.col("b_first" if c[0] == "b" else "a_first")).alias(c) for c in ("start", "end", "b_start", "b_end")], "share")


def _overlap(a: str, b: str):
    """Whether passages of two tables meet in the same two documents."""
    meet = lambda start, end: (F.col(f"{a}.{start}") <= F.col(f"{b}.{end}")) & (F.col(f"{b}.{start}") <= F.col(f"{a}.{end}"))
    return (F.col(f"{a}.a") == F.col(f"{b}.a")) & (F.col(f"{a}.b") == F.col(f"{b}.b")) & meet("start", "end") & meet("b_start", "b_end")


def _behind_phrases(found: DataFrame, same: DataFrame, cut: DataFrame) -> DataFrame:
    """Passages of documents whose common first document holds only a phrase of them.

    Places without a match are grouped anew by keys of more hash functions, on
    which a passage agrees as a whole but hardly by a phrase in it.
    """
    f, s = found.alias("f"), same.alias("s")
    within = (F.col("f.a") == F.col("s.a")) & (F.col("f.b") == F.col("s.b")) & (F.col("s.start") <= F.col("f.a_last")) & (F.col("f.a_first") <= F.col("s.end"))
    alone = f.join(s, within, "left_anti").select(F.col("a").alias("row"), F.col("a_first").alias("first"), F.col("a_last").alias("last")).distinct()
    keys = stored(per_batch(cut.join(alone, ["row", "first", "last"]), _rare_windows, "low bigint, k tinyint, row bigint, first int, last int"), "rare-windows")
    heads = keys.groupBy("low").agg(F.min("row").alias("b"), F.max("row").alias("end")).where("b != end").select("low", "b")
    places = keys.join(heads, "low").where("row = b").groupBy("low", "b").agg(F.min(F.struct("first", "last")).alias("head"))
    pairs = (keys.join(places, "low").where("row != b").groupBy(
        F.col("row").alias("a"), "b", F.col("first").alias("a_first"), F.col("last").alias("a_last"),
        F.col("head.first").alias("b_first"), F.col("head.last").alias("b_last")).agg(F.size(F.collect_set("k")).alias("agree")))
    more = _compared(pairs, cut).alias("m").join(s, _overlap("m", "s"), "left_anti")
    # Places of one document may overlap, so a passage can be found in several of them.
    before = Window.partitionBy("a", "b").orderBy("start", "b_start", "end", "b_end")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    new = (F.col("start") > F.max("end").over(earlier)) | (F.col("b_start") > F.max("b_end").over(earlier))
    return (more.withColumn("new", F.coalesce(new, F.lit(True)).cast("int")).withColumn("passage", F.sum("new").over(before))
            .groupBy("a", "b", "passage").agg(F.max("agree").alias("agree"), F.min("start").alias("start"), F.max("end").alias("end"),
                                              F.min("b_start").alias("b_start"), F.max("b_end").alias("b_end"), F.max("share").alias("share")).drop("passage"))


def shared_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents with a passage of at least LEAST_WORDS words that another document has as well.

    Documents that share a place link to the first of them, so a passage in n
    documents gives n - 1 rows, not all pairs. Returns a row per passage:
    id_column and other_id, first_word and last_word (of the passage, counted
    from 0), other_word and other_last_word (the same in the other document),
    share (of the passage's tokens that the other document has) and n_agree
    (shared anchors around it, or keys that agree, of RARE_KEYS, where the first
    document with the place holds only a phrase of it).

    Letters A-Z count as lower case. Null, empty and shorter texts share
    nothing. Repeated rows are documents of their own. The rows are read
    several times, so anything but a plain table is stored first.
    """
    rows = numbered(docs).select(F.xxhash64("row").alias("row"), F.col(f"doc.`{id_column}`").alias("id"), F.col(f"doc.`{text_column}`").alias("text"))
    phrases, delete_phrases = stored_for_now(per_batch(rows.select("row", "text"), _anchors, "anchor bigint, row bigint, at int, size int"), "anchors")
    # Only anchors and row numbers are grouped, so that most anchors, which nothing shares, stay small.
    heads = phrases.groupBy("anchor").agg(F.min("row").alias("head"), F.max("row").alias("end")).where("head != end").select("anchor", "head")
    # A passage of SPAN tokens that holds the anchor lies within this place.
    around = (F.greatest(F.col("at") - (SPAN - ANCHOR_TOKENS), F.lit(0)).alias("first"), F.least(F.col("at") + SPAN - 1, F.col("size") - 1).alias("last"))
    shared = stored(phrases.join(heads, "anchor").select("anchor", "row", "head", *around), "shared-anchors")
    delete_phrases()
    first = shared.where("row = head").groupBy("anchor").agg(F.min(F.struct("row", "first", "last")).alias("head"))
    met = shared.where("row != head").drop("head").join(first, "anchor")
    pairs = met.groupBy(F.col("row").alias("a"), F.col("head.row").alias("b")).agg(F.collect_list(F.struct(
        "first", "last", F.col("head.first").alias("b_first"), F.col("head.last").alias("b_last"))).alias("places"))
    found = stored(per_batch(pairs, _join, "a bigint, b bigint, agree int, a_first int, a_last int, b_first int, b_last int"), "passage-candidates")

    side = lambda s: found.select(F.col(s).alias("row"), F.col(f"{s}_first").alias("first"), F.col(f"{s}_last").alias("last"))
    spans = side("a").unionByName(side("b")).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    cut = stored(per_batch(rows.join(spans, "row").select("row", "text", "spans"), _cut, "row bigint, first int, last int, tokens array<bigint>"), "passages")
    same = stored(_compared(found, cut), "shared-passages")
    same = same.unionByName(_behind_phrases(found, same, cut))
    ids = rows.select("row", "id")
    # The last token of a passage reaches SHINGLE - 1 words further.
    return (same.join(ids.toDF("a", id_column), "a").join(ids.toDF("b", "other_id"), "b")
            .select(id_column, "other_id", F.col("start").alias("first_word"), (F.col("end") + SHINGLE - 1).alias("last_word"),
                    F.col("b_start").alias("other_word"), (F.col("b_end") + SHINGLE - 1).alias("other_last_word"), "share", F.col("agree").alias("n_agree")))
