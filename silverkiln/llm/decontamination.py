"""Find benchmark passages in documents by the q-gram lemma, edits included.

A text that lies within e edits of a passage of n bytes shares at least
n + 1 - q - q * e of its q-grams with it, all on neighbouring diagonals. So
shared q-grams are counted in overlapping diagonal bands, and only bands that
reach the bound are aligned, within the band.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverkiln.llm import words as W
from silverkiln.llm.stages import per_batch
from silverkiln.session import scratch_path
from silverkiln.sources.filesystem import filesystem

Q = 8
# A leak is a passage of WINDOW bytes of an item, or a whole shorter item. Passages
# of n bytes may have (n - 16) / 8 edits, which always leaves LEAST_HITS common q-grams.
WINDOW, SHORTEST = 80, 32
EDITS = (WINDOW - 16) // Q
BAND = EDITS
LEAST_HITS = 16 + 1 - Q
STRETCH = 4 * WINDOW
# Benchmark text that a task holds at a time, compared in one pass over the documents.
BLOCK_BYTES = 8 << 20
_HASH_BITS = 22
_ANY = 0xFE
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[0x09:0x0E] = 0x20
# For short items, punctuation parts words as well.
_WORDS = np.where((np.arange(256) >= 0x80) | np.array([chr(b).isalnum() for b in range(256)]), _FOLD, 0x20).astype(np.uint8)


def _folded(raw: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with A-Z in lower case and one blank for each run of white space, their borders, and where each byte stood.

    Indented lines would otherwise have most of their q-grams in common.
    """
    text = _FOLD[raw]
    again = np.zeros(len(text), dtype=bool)
    again[1:] = (text[1:] == 0x20) & (text[:-1] == 0x20)
    again[borders[:-1][borders[:-1] < len(text)]] = False
    at = np.flatnonzero(~again)
    return text[at], np.searchsorted(at, borders), at


def _runs(raw: np.ndarray, borders: np.ndarray, sizes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of words, the hashes of all runs of so many words and the row of each."""
    raw = _WORDS[raw]
    starts, ends, rows = W.word_spans(raw, borders)
    words, owner = W.word_hashes(raw, starts, ends), np.repeat(np.arange(len(borders) - 1), np.diff(rows))
    for n in sizes:
        runs = W.shingle_hashes(words, n)
        whole = owner[:len(runs)] == owner[n - 1:] if len(runs) else np.zeros(0, bool)
        yield n, runs[whole], owner[:len(runs)][whole]


def _grams(text: np.ndarray) -> np.ndarray:
    """The Q bytes from each position on, as one number."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, text = np.empty(n, dtype=np.uint64), np.ascontiguousarray(text)
    for k in range(min(Q, n)):
        out[k::Q] = np.frombuffer(text, dtype="<u8", offset=k, count=(n - k + Q - 1) // Q)
    return out


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _HASH_BITS)


class Probes:
    """The q-grams of a block of benchmark items, with the places where they stand."""

    def __init__(self, ids: list, texts: list[str], id_type: pa.DataType):
        self.ids = pa.array(ids, id_type)
        raw = [np.frombuffer(t.encode(), dtype=np.uint8) for t in texts]
        folded = [_folded(t, np.array([0, len(t)])) for t in raw]
        self.items, self.spots = [f[0] for f in folded], [f[2] for f in folded]
        self.short = self._short_items(raw)
        grams = [_grams(t) if len(t) >= SHORTEST else _grams(t[:0]) for t in self.items]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first = np.unique(every[order], return_index=True)
        self.counts = np.diff(np.append(self.first, len(every)))
        self.filter = np.zeros(1 << _HASH_BITS, dtype=bool)
        self.filter[_slot(self.grams)] = True

    def _short_items(self, raw: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """By number of words, the hashes of items too short for q-grams, in order, and the items."""
        short = [i for i, item in enumerate(self.items) if len(item) < SHORTEST]
        joined = np.concatenate([raw[i] for i in short]) if short else np.zeros(0, np.uint8)
        borders = np.concatenate(([0], np.cumsum([len(raw[i]) for i in short], dtype=np.int64)))
        found = {}
        for n, runs, owner in _runs(joined, borders, range(1, SHORTEST)):
            # An item of n words has one run of n words, a longer one has more.
            whole = np.flatnonzero(np.bincount(owner, minlength=len(short))[owner] == 1) if len(owner) else owner
            if len(whole):
                order = np.argsort(runs[whole])
                found[n] = runs[whole][order], np.array(short)[owner[whole]][order]
        return found

    def search_short(self, column: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """The same for items under SHORTEST bytes, which have to stand in the text word for word."""
        for n, runs, owner in _runs(*W.utf8(column), self.short):
            hashes, items = self.short[n]
            first, last = np.searchsorted(hashes, runs, "left"), np.searchsorted(hashes, runs, "right")
            for k in np.flatnonzero(last > first):
                for item in items[first[k]:last[k]]:
                    yield int(owner[k]), int(item), 0, 0

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, place in the item, edits) of each window found in a text column."""
        text, borders, _ = _folded(*W.utf8(column))
        rows, items, bands = self._dense_bands(text, borders)
        if not len(rows):
            return
        last = np.array([max(0, len(self.items[i]) - WINDOW) for i in items])
        most = np.array([(min(len(self.items[i]), WINDOW) - 16) // Q for i in items])
        # Long items are searched in stretches side by side.
        count = last // STRETCH + 1
        band = np.repeat(np.arange(len(rows)), count)
        at = (np.arange(len(band)) - np.repeat(np.cumsum(count) - count, count)) * STRETCH
        end = np.minimum(at + STRETCH - 1, last[band])
        while len(at):
            edits = np.concatenate([self._align(text, borders, rows[n], items[n], bands[n], w) for n, w in (
                (band[a:a + (1 << 14)], at[a:a + (1 << 14)]) for a in range(0, len(at), 1 << 14))])
            over = edits - most[band]
            for k in np.flatnonzero(over <= 0):
                yield int(rows[band[k]]), int(items[band[k]]), int(self.spots[items[band[k]]][at[k]]), int(edits[k])
            # A window one byte on has at most one edit less, so none in between can be a leak.
            # After a leak, the next window overlaps it by half, or is the last one.
            following = np.where(over > 0, at + over, np.where(at < last[band], np.minimum(at + WINDOW // 2, last[band]), at + 1))
            left = following <= end
            band, at, end = band[left], following[left], end[left]

    def _dense_bands(self, text: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grams = _grams(text)
        if not len(self.grams):
            grams = grams[:0]
        at = np.flatnonzero(self.filter[_slot(grams)])
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        row = np.searchsorted(borders, at, side="right") - 1
        real = (self.grams[found] == grams[at]) & (at + Q <= borders[row + 1])
        at, found, row = at[real], found[real], row[real]
        many = self.counts[found]
        entry = np.repeat(self.first[found] - np.cumsum(many) + many, many) + np.arange(many.sum())
        row, at = np.repeat(row, many), np.repeat(at, many)
        item = self.item[entry]
        diagonal = at - borders[row] - self.place[entry] + (1 << 20)
        key = (row * len(self.items) + item) << 32 | diagonal // BAND
        keys, hits = np.unique(key, return_counts=True)
        # Each band is joined with the next one, so a drift of up to BAND stays in one of them.
        joined = hits + np.where(np.append(np.diff(keys) == 1, False), np.append(hits[1:], 0), 0)
        # The band before the first may hold none of the hits and is covered by the first.
        keys = keys[joined >= LEAST_HITS]
        return (keys >> 32) // len(self.items), (keys >> 32) % len(self.items), keys & 0xFFFFFFFF

    def _align(self, text, borders, rows, items, bands, windows) -> np.ndarray:
        """Fewest edits that turn each window into some text of its band."""
        low = bands * BAND - (1 << 20) - EDITS + windows + borders[rows]
        width = 2 * BAND + 2 * EDITS
        spots = low[:, None] + np.arange(WINDOW + width)
        inside = (spots >= borders[rows][:, None]) & (spots < borders[rows + 1][:, None])
        region = np.where(inside, text[np.clip(spots, 0, len(text) - 1)], 0xFF)
        pattern = np.full((len(rows), WINDOW), _ANY, dtype=np.uint8)
        for line, i, w in zip(pattern, items, windows):
            part = self.items[i][w:w + WINDOW]
            line[:len(part)] = part
        step = np.arange(width, dtype=np.int16)
        cost = np.zeros((len(rows), width + 1), dtype=np.int16)
        cost[:, -1] = WINDOW
        for i in range(WINDOW):
            here = pattern[:, i:i + 1]
            new = np.minimum(cost[:, :-1] + ((region[:, i:i + width] != here) & (here != _ANY)), cost[:, 1:] + 1)
            cost[:, :-1] = np.minimum.accumulate(new - step, axis=1) + step
        return cost[:, :-1].min(axis=1)


def _stored_blocks(benchmark: DataFrame, id_column: str, text_column: str) -> list[str]:
    """Store the benchmark's items in folders of about BLOCK_BYTES of text; returns their paths."""
    size = F.octet_length(text_column)
    items = benchmark.where(size > 0).select(F.col(id_column).alias("item"), F.col(text_column).alias("text")).distinct()
    count = (benchmark.agg(F.sum(size)).first()[0] or 0) // BLOCK_BYTES + 1
    path = scratch_path(benchmark.sparkSession, "benchmark-blocks")
    # Numbered, as the number of files depends on how Spark cuts the table.
    (items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(count))).repartition("block")
     .write.partitionBy("block").parquet(path))
    fs, base = filesystem(path)
    return sorted(f"{path}/{f.base_name}" for f in fs.get_file_info(pafs.FileSelector(base)) if f.base_name.startswith("block="))


@lru_cache(maxsize=1)
def _probes(path: str) -> Probes:
    """The index of one stored block, built once for all tasks that a Python worker runs on it."""
    fs, base = filesystem(path)
    block = pq.read_table(base, filesystem=fs, partitioning=None)
    return Probes(block["item"].to_pylist(), block["text"].to_pylist(), block.schema.field("item").type)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a passage of a benchmark item, up to a few edits.

    Letters A-Z compare as lower case and any white space as one blank. Returns a row
    per document row and item found: id_column, item_id, n_windows (passages of
    WINDOW bytes found), first_byte (of the first one, in the item), edits (the
    fewest of any).

    Items under SHORTEST bytes count where all their words stand in a row. Null
    and empty texts match nothing. Repeated documents are reported each; equal benchmark rows count once. The benchmark is
    compared in stored blocks, with one pass over the documents for each.
    """
    kind, item_kind = docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    schema = f"id {kind}, item {item_kind}, n_windows bigint, first_byte bigint, edits bigint"

    def scan(block: str):
        def work(batches):
            probes = _probes(block)
            for batch in batches:
                for at, part in W.slices(batch.column(1), 2 << 20):
                    best: dict[tuple[int, int], dict[int, int]] = {}
                    for row, item, place, edits in itertools.chain(probes.search(part), probes.search_short(part)):
                        places = best.setdefault((row, item), {})
                        places[place] = min(edits, places.get(place, edits))
                    if best:
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array([at + r for r, _ in best])),
                             probes.ids.take(pa.array([i for _, i in best])),
                             *(pa.array([f(p) for p in best.values()], pa.int64())
                               for f in (len, min, lambda p: min(p.values())))],
                            ["id", "item", "n_windows", "first_byte", "edits"])
        return work

    out = None
    for block in _stored_blocks(benchmark, item_id, item_text):
        found = per_batch(docs.select(id_column, text_column), scan(block), schema)
        out = found if out is None else out.unionByName(found)
    if out is None:
        out = docs.sparkSession.createDataFrame([], schema)
    return out.withColumnsRenamed({"id": id_column, "item": "item_id"})


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of `docs` without a passage of a benchmark item, with all their columns.

    Items under SHORTEST bytes remove nothing: clean texts hold a few common words by chance.
    """
    place = docs.columns.index(text_column)

    def drop(block: str):
        def work(batches):
            probes = _probes(block)
            for batch in batches:
                keep = np.ones(len(batch), dtype=bool)
                for at, part in W.slices(batch.column(place), 2 << 20):
                    for row, *_ in probes.search(part):
                        keep[at + row] = False
                yield batch.filter(pa.array(keep))
        return work

    for block in _stored_blocks(benchmark, item_id, item_text):
        docs = per_batch(docs, drop(block), docs.schema)
    return docs
