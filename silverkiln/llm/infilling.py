"""Rearrange documents so that a model learns to fill in their middle, with a piece table.

A document is a list of pieces: stretches of two buffers that never change, its
own text and the marks. Cutting splits a piece, an arrangement puts the pieces
in another order, and reading the marks gives the way back. Digests run over
the pieces, so no text is put together to be hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverkiln.llm import words as W
from silverkiln.llm.stages import per_batch

# Marks of the prefix, the suffix and the middle.
MARKS = b"<P><S><M>"
TEXT, MARK = 0, 1
PLACES = {part: (MARK, MARKS.index(b"<" + part), MARKS.index(b"<" + part) + 3) for part in (b"P", b"S", b"M")}
# The order of the parts in a text, and in each form.
READING = (b"P", b"M", b"S")
FORMS = {"psm": (b"P", b"S", b"M"), "spm": (b"S", b"P", b"M")}

Piece = tuple[int, int, int]


def cut(piece: Piece, points: Sequence[int]) -> list[Piece]:
    """Split a piece at offsets of its buffer, in ascending order."""
    buffer, start, end = piece
    return [(buffer, a, b) for a, b in zip([start, *points], [*points, end])]


def arrange(text: Piece, points: Sequence[int], form: str) -> list[Piece]:
    """Cut a text into prefix, middle and suffix and put them in the order of a form, each behind its mark."""
    parts = dict(zip(READING, cut(text, points)))
    return [piece for part in FORMS[form] for piece in (PLACES[part], parts[part])]


def original(output: bytes, form: str) -> list[Piece]:
    """The pieces of an arranged text that make up the text it came from."""
    if form not in FORMS:
        return [(TEXT, 0, len(output))]
    found, at = [], 0
    for part in FORMS[form]:
        at = output.index(b"<" + part + b">", at)
        found.append(at)
    ends = dict(zip(FORMS[form], [*found[1:], len(output)]))
    starts = dict(zip(FORMS[form], found))
    return [(TEXT, starts[part] + 3, ends[part]) for part in READING]


def digest(text: bytes, pieces: list[Piece]) -> str:
    """SHA-256 of what the pieces spell."""
    out, buffers = hashlib.sha256(), (memoryview(text), MARKS)
    for buffer, start, end in pieces:
        out.update(buffers[buffer][start:end])
    return out.hexdigest()


def spell(text: bytes, pieces: list[Piece]) -> bytes:
    return b"".join((text, MARKS)[buffer][start:end] for buffer, start, end in pieces)


def _chars(text: bytes, piece: Piece) -> int:
    part = np.frombuffer(text, np.uint8)[piece[1]:piece[2]]
    return int(np.count_nonzero(part & 0xC0 != 0x80))


def _draw(seed: int, row_id) -> list[int]:
    """Four numbers that depend on the seed and the row's id only."""
    drawn = hashlib.sha256(f"{seed}:{'' if row_id is None else row_id}".encode()).hexdigest()
    return [int(drawn[k:k + 8], 16) for k in range(0, 32, 8)]


def arrange_documents(docs: DataFrame, percent: int = 50, spm_percent: int = 80, seed: int = 42,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut `percent` of 100 documents into prefix, middle and suffix and put them in another order.

    Cuts lie between words, each with the white space before it. In form psm the
    text reads prefix, suffix, middle; in form spm (`spm_percent` of 100 of those
    cut) suffix, prefix, middle; each part follows its mark. Returns a row per
    input row: id_column, n_units (words, and white space at the end), form,
    prefix_chars, middle_chars, output, output_sha256.

    The choice depends on the seed and the id only, so reruns agree and rows
    that repeat an id are treated alike. A null text is empty. Empty texts and
    those that hold a mark stay plain, without prefix_chars and middle_chars.
    Other columns are ignored.
    """
    names = ["id", "n_units", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]

    def work(batches):
        for batch in batches:
            for at, column in W.slices(batch.column(1)):
                raw, borders = W.utf8(column)
                _, ends, rows = W.word_spans(raw, borders)
                out = []
                for i, row_id in enumerate(batch.column(0).slice(at, len(column)).to_pylist()):
                    text, stops = raw[borders[i]:borders[i + 1]].tobytes(), ends[rows[i]:rows[i + 1]] - borders[i]
                    if text and (not len(stops) or stops[-1] < len(text)):
                        stops = np.append(stops, len(text))
                    n, (one, two, cuts, order) = len(stops), _draw(seed, row_id)
                    if not text or cuts % 100 >= percent or any(m in text for m in (b"<P>", b"<S>", b"<M>")):
                        pieces, form, sizes = [(TEXT, 0, len(text))], "plain", (None, None)
                    else:
                        points = [int(stops[k - 1]) if k else 0 for k in sorted((one % (n + 1), two % (n + 1)))]
                        form = "spm" if order % 100 < spm_percent else "psm"
                        pieces = arrange((TEXT, 0, len(text)), points, form)
                        sizes = tuple(_chars(text, p) for p in cut((TEXT, 0, len(text)), points)[:2])
                    out.append((n, form, *sizes, spell(text, pieces), digest(text, pieces)))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
                columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
                columns[4] = columns[4].cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(column)), *columns], names)

    kind = docs.schema[id_column].dataType.simpleString()
    return per_batch(docs.select(id_column, text_column), work,
                     f"id {kind}, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string, output_sha256 string"
                     ).withColumnRenamed("id", id_column)


def restore_documents(arranged: DataFrame, output_column: str = "output", form_column: str = "form") -> DataFrame:
    """Rebuild the texts from their arranged form.

    Returns all columns but the output, with text (replaced if there is one)
    and text_sha256. A null output is empty; any form but psm and spm is plain.
    """
    others = [c for c in arranged.columns if c not in (output_column, "text", "text_sha256")]

    def work(batches):
        for batch in batches:
            for at, column in W.slices(batch.column(0)):
                raw, borders = W.utf8(column)
                texts, digests = [], []
                for a, b, form in zip(borders[:-1], borders[1:], batch.column(1).slice(at, len(column)).to_pylist()):
                    output = raw[a:b].tobytes()
                    pieces = original(output, form)
                    texts.append(spell(output, pieces))
                    digests.append(digest(output, pieces))
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(at, len(column)) for k in range(2, batch.num_columns)),
                                                  pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
                                                 [*others, "text", "text_sha256"])

    quoted = [F.col(f"`{c}`") for c in others]
    given = arranged.select(F.col(f"`{output_column}`").alias("_output"), F.col(f"`{form_column}`").alias("_form"), *quoted)
    schema = arranged.select(*quoted).schema.add("text", "string").add("text_sha256", "string")
    return per_batch(given, work, schema)
