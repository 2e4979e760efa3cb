"""Exact token counts of byte-level BPE tokenizers, without building the tokens.

Texts are split into pre-tokens, and the distinct ones of a batch are merged
together in ragged numpy arrays: each round finds every sequence's pair of
lowest rank and merges that pair wherever it stands in the sequence. What
counts in the end is how many symbols are left.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from silverkiln.llm import words as W
from silverkiln.llm.stages import per_batch

# The split rule of byte-level BPE vocabularies, with words first as they are most frequent.
SPLIT = r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
# Pre-tokens held at once, and remembered with their counts.
PART, REMEMBERED = 1 << 18, 1 << 19
_NONE = np.int64(1) << 40


@dataclass(frozen=True)
class Merges:
    """Merge rules as arrays sorted by pair, the symbol of each byte, and the special strings."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    byte_symbols: np.ndarray
    specials: tuple[str, ...]


def load_merges(path: str) -> Merges:
    """Read a `tokenizer.json` whose model is a byte-level BPE without normalizer."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if (model["type"], split.get("type"), spec["normalizer"]) != ("BPE", "ByteLevel", None) or split["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = model["vocab"]
    rules = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in rules], dtype=np.int64)
    order = np.argsort(pairs)
    # Printable Latin-1 bytes stand for themselves, the others for U+0100 and up in order.
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    letters = [chr(b if b in plain else next(others)) for b in range(256)]
    return Merges(pairs[order], order.astype(np.int64), np.array([ids[a + b] for a, b in rules])[order],
                  np.array([ids[c] for c in letters]), tuple(t["content"] for t in spec["added_tokens"]))


def merged_lengths(tokens: list[str], merges: Merges) -> np.ndarray:
    """How many symbols of each pre-token survive all merges."""
    raw, borders = W.utf8(pa.array(tokens, pa.large_string()))
    symbols, lengths = merges.byte_symbols[raw], np.diff(borders)
    out = np.zeros(len(tokens), dtype=np.int64)
    at = np.arange(len(tokens))
    while True:
        ends = np.cumsum(lengths)
        pairs = symbols[:-1] << 32 | symbols[1:]
        found = np.minimum(np.searchsorted(merges.pairs, pairs), len(merges.pairs) - 1)
        ranks = np.append(np.where(merges.pairs[found] == pairs, merges.ranks[found], _NONE), _NONE)
        ranks[ends - 1] = _NONE
        lowest = np.minimum.reduceat(ranks, ends - lengths)
        done = lowest == _NONE
        out[at[done]] = lengths[done]
        if done.all():
            return out
        hit = (ranks == np.repeat(lowest, lengths)) & (ranks < _NONE)
        # Of equal symbols in a row, a pair starts at every second one.
        places = np.flatnonzero(hit)
        run = np.flatnonzero(np.r_[True, np.diff(places) != 1])
        places = places[(np.arange(len(places)) - np.repeat(run, np.diff(np.r_[run, len(places)]))) % 2 == 0]
        symbols[places] = merges.results[found[places]]
        keep = np.repeat(~done, lengths)
        keep[places + 1] = False
        lost = np.add.reduceat(np.bincount(places, minlength=len(ranks)), ends - lengths)
        symbols, lengths, at = symbols[keep], (lengths - lost)[~done], at[~done]


class Counter:
    """Counts the tokens of texts; frequent pre-tokens are merged once."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.split = regex.compile(SPLIT)
        self.special = re.compile("(" + "|".join(map(re.escape, merges.specials)) + ")") if merges.specials else None
        self.known: dict[str, int] = {}

    def _parts(self, text: str) -> Iterator[list[str]]:
        if len(text) < PART:
            yield self.split.findall(text)
        else:
            found = (m.group() for m in self.split.finditer(text))
            while part := list(islice(found, PART)):
                yield part

    def _counts(self, part: list[str]) -> int:
        return sum(map(self.known.__getitem__, part))

    def _learn(self, parts: list[list[str]]) -> None:
        new = set().union(*parts)
        if len(self.known) > REMEMBERED:
            self.known = {}
        if new := list(new.difference(self.known)):
            self.known.update(zip(new, merged_lengths(new, self.merges).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        out, held, owners, size = [0] * len(texts), [], [], 0
        for i, text in enumerate(texts):
            pieces = self.special.split(text) if self.special else [text]
            out[i] += len(pieces) // 2
            for piece in pieces[::2]:
                for part in self._parts(piece):
                    held.append(part)
                    owners.append(i)
                    size += len(part)
                    if size >= PART:
                        self._add(out, held, owners)
                        held, owners, size = [], [], 0
        self._add(out, held, owners)
        return out

    def _add(self, out: list[int], held: list[list[str]], owners: list[int]) -> None:
        self._learn(held)
        for i, part in zip(owners, held):
            out[i] += self._counts(part)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Count the tokens of every text as the `tokenizers` library does for the file `tokenizer`.

    No begin, end or other special token is added; a special string inside a
    text is one token. Returns a row per input row: id_column, n_bytes (UTF-8),
    n_tokens, over_limit (n_tokens > limit). Null and empty texts have 0 bytes
    and tokens, repeated rows are counted each, other columns are ignored.
    """
    merges = load_merges(tokenizer)
    kind = docs.schema[id_column].dataType.simpleString()

    def work(batches):
        counter = Counter(merges)
        for batch in batches:
            for at, part in W.slices(batch.column(1)):
                n = pa.array(counter.count([t or "" for t in part.to_pylist()]), pa.int64())
                size = pa.array(np.diff(W.utf8(part)[1]), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), size, n, pc.greater(n, limit)],
                    ["id", "n_bytes", "n_tokens", "over_limit"])

    return per_batch(docs.select(id_column, text_column), work,
                     f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean").withColumnRenamed("id", id_column)
