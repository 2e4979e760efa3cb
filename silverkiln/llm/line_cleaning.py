"""Quality rules that clean a document line by line before judging it as a whole.

Lines that break a rule (no sentence end, navigation, boilerplate) are taken
out, and a document that loses too much of its text is rejected. Documents that
are too short or repeat themselves fail whatever their lines are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from silverkiln.llm import words as W
from silverkiln.llm.stages import per_batch

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STARTS = np.array([b & 0xC0 != 0x80 for b in range(256)])
_SENTENCE_BREAK = re.compile(r"\w[.!?…。]\s")
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Bytes of text that are judged at once; a longer text is judged by itself.
SLICE = 1 << 20

SCHEMA = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "base_failed boolean, n_lines bigint, n_lines_removed bigint, words_kept bigint, kept boolean, "
          "clean_text string")


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    min_words and max_repeat (share of words in repeated runs of `run` words)
    hold for the whole document. A line passes if it holds the end of a sentence, at
    most max_symbols symbol characters and max_links separators a word, and no
    boilerplate phrase. A document that keeps less than
    min_kept of its words is rejected.
    """

    min_words: int = 20
    run: int = 8
    max_repeat: float = 0.30
    sentence_ends: str = ".!?…\"'”’»):;。！？"
    max_symbols: float = 0.5
    link_marks: str = r"[|»>•·]"
    max_links: float = 0.2
    boilerplate: str = (r"(?i)\b(?:cookie policy|accept (?:all )?cookies|enable javascript|terms of (?:use|service)"
                        r"|privacy policy|all rights reserved|skip to (?:main )?content|lorem ipsum|sign up for our newsletter)\b")
    min_kept: float = 0.5


def _sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[borders[1:]] - total[borders[:-1]]


def _counts(marked: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Marked bytes per row, without a running sum that takes eight bytes for each."""
    return np.array([np.count_nonzero(marked[a:b]) for a, b in zip(borders[:-1], borders[1:])], dtype=np.int64)


def _repeated_words(hashes: np.ndarray, rows: np.ndarray, run: int) -> np.ndarray:
    """Per row, the words inside runs of `run` words that stand in the row twice or more."""
    if len(hashes) < run:
        return np.zeros(len(rows) - 1, dtype=np.int64)
    runs = W.shingle_hashes(hashes, run)
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    whole = np.flatnonzero(owner[:len(runs)] == owner[run - 1:])
    keys = W.mix(runs[whole] ^ W.mix(owner[whole].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    twice = whole[order[np.r_[False, equal] | np.r_[equal, False]]] if len(whole) else whole
    edge = np.bincount(twice, minlength=len(hashes) + 1) - np.bincount(twice + run, minlength=len(hashes) + 1)
    return _sums(np.cumsum(edge)[:-1] > 0, rows)


def line_spans(raw: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line that a line feed or the text's border ends, and the rows' borders."""
    feeds = np.flatnonzero(raw == 0x0A)
    starts = np.sort(np.concatenate((borders[:-1], feeds + 1)), kind="stable")
    ends = np.sort(np.concatenate((feeds, borders[1:])), kind="stable")
    counts = np.searchsorted(feeds, borders[1:]) - np.searchsorted(feeds, borders[:-1]) + 1
    return starts, ends, np.concatenate(([0], np.cumsum(counts)))


def _line_passes(line: str, n_words: int, rules: LineRules, boilerplate, links) -> bool:
    if line.rstrip()[-1:] not in rules.sentence_ends and not _SENTENCE_BREAK.search(line):
        return False
    if sum(map(line.count, "#*$%&|<>")) > rules.max_symbols * n_words:
        return False
    return len(links.findall(line)) <= rules.max_links * n_words and not boilerplate.search(line)


def _judge(part: pa.Array, rules: LineRules, boilerplate, links) -> list[pa.Array]:
    raw, borders = W.utf8(part)
    starts, ends, rows = W.word_spans(raw, borders)
    hashes = W.word_hashes(raw, starts, ends)
    n_words = np.diff(rows)
    repeated = _repeated_words(hashes, rows, rules.run)
    failed = (n_words < rules.min_words) | (repeated > rules.max_repeat * n_words + 1e-9)

    first, last, lines = line_spans(raw, borders)
    in_line = np.searchsorted(starts, last) - np.searchsorted(starts, first)
    full = np.flatnonzero(in_line > 0)
    text_row = np.repeat(np.arange(len(part)), np.diff(lines))[full]
    same = W.mix(W.word_hashes(raw, first[full], last[full]) ^ W.mix(text_row.astype(np.uint64) + np.uint64(1)))
    seen = np.ones(len(full), dtype=np.int64)
    seen[np.unique(same, return_index=True)[1]] = 0
    n_dup = np.bincount(text_row, weights=seen, minlength=len(part)).astype(np.int64)

    removed, words_kept, clean = [], [], []
    for text, a, b in zip(part.to_pylist(), lines[:-1], lines[1:]):
        parts = (text or "").split("\n")
        keep = [n == 0 or _line_passes(line, n, rules, boilerplate, links)
                for line, n in zip(parts, in_line[a:b].tolist())]
        removed.append(len(keep) - sum(keep))
        words_kept.append(int(in_line[a:b][keep].sum()))
        clean.append(text if all(keep) else "\n".join(line for line, k in zip(parts, keep) if k))
    kept = ~failed & (np.array(words_kept) >= rules.min_kept * n_words)
    return [pa.array(n_words), pa.array(_counts(_STARTS[raw] & ~_SPACE[raw], borders)), pa.array(_counts(_SYMBOL[raw], borders)),
            pa.array(n_dup), pa.array(repeated), pa.array(failed), pa.array(np.diff(lines)), pa.array(removed, pa.int64()),
            pa.array(words_kept, pa.int64()), pa.array(kept), pa.array(clean, pa.string())]


def judge_lines(docs: DataFrame, rules: LineRules = LineRules(), id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Measure, clean and judge every document.

    Returns a row per input row: id_column; n_words; word_chars (code points in
    words); n_symbols; n_dup_lines (lines with a word that repeat an earlier
    one); n_repeat_words; base_failed (too short or too repetitive); n_lines,
    n_lines_removed, words_kept; kept; clean_text (the lines that passed).

    A null or empty text has no words and is rejected. Repeated rows are judged
    each by itself, other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    names = ["id", *(c.split()[0] for c in SCHEMA.split(", "))]

    def work(batches):
        boilerplate, links = re.compile(rules.boilerplate), re.compile(rules.link_marks)
        for batch in batches:
            for at, part in W.slices(batch.column(1), SLICE):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), *_judge(part, rules, boilerplate, links)], names)

    return per_batch(docs.select(id_column, text_column), work, f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_column)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules(), text_column: str = "text") -> DataFrame:
    """The accepted rows of `docs` with all their columns, the text reduced to the lines that passed."""
    place = docs.columns.index(text_column)

    def work(batches):
        boilerplate, links = re.compile(rules.boilerplate), re.compile(rules.link_marks)
        for batch in batches:
            for at, part in W.slices(batch.column(place), SLICE):
                *_, kept, clean = _judge(part, rules, boilerplate, links)
                rows = batch.slice(at, len(part))
                yield rows.set_column(place, rows.schema.field(place), clean.cast(part.type)).filter(kept)

    return per_batch(docs, work, docs.schema)
