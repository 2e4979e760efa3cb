"""Each corpus operator against a brute-force version, on small invented texts and odd rows."""

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from silverkiln.llm import (decontamination, licenses, line_cleaning, mixing, ngram_join, passages, secrets, sharding,
                            stages, token_counts, warc)

SCHEMA = "doc_id long, text string, source string, row string, key int, id string, shard string, bits int, size string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "su") for b in ("ran", "del", "pos", "vi", "nu", "hem", "gat")]


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n)]


def table(spark, texts, source="web"):
    rows = [(i, t, source, "r", 1, "i", "s", 2, "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, one word, repeated rows and ids, and a very long text."""
    long = " ".join(prose(1, 60_000)) + "."
    same = " ".join(prose(2, 80)) + "."
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (5, same), (5, same), (6, same), (7, long), (None, same), (None, None)]
    return spark.createDataFrame([(i, t, None if i == 6 else "a", "r", 1, "i", "s", 2, "z") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, " ".join(prose(9, 30))), (2, None), (3, ""), (3, "short")], "item_id int, text string")


OPERATORS = {
    "secrets": lambda d, b: secrets.find_secrets(d),
    "tokens": lambda d, b: token_counts.token_counts(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    "lines": lambda d, b: line_cleaning.judge_lines(d),
    "mix": lambda d, b: mixing.mix_sources(d),
    "shards": lambda d, b: sharding.assign_shards(d, 1000),
    "similar": lambda d, b: ngram_join.similar_documents(d),
}
FILTERS = {
    "leaks": lambda d, b: decontamination.benchmark_leaks(d, b),
    "licences": lambda d, b: licenses.find_licenses(d),
    "passages": lambda d, b: passages.shared_passages(d),
    "clean": lambda d, b: line_cleaning.clean_documents(d),
    "without_leaks": lambda d, b: decontamination.without_leaks(d, b),
    "without_near": lambda d, b: ngram_join.without_near_duplicates(d),
    "mixed": lambda d, b: mixing.mixed_documents(d),
    "archives": lambda d, b: warc.payload_summary(warc.read_chunks(warc.write_archives(d, None, "doc_id", "source", "text"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_keep_one_result_each(odd, benchmark, name):
    ids = lambda df: sorted((r[0] is None, r[0] or 0) for r in df.select("doc_id").collect())
    assert ids(OPERATORS[name](odd, benchmark)) == ids(odd)


@pytest.mark.parametrize("name", FILTERS)
def test_odd_rows_do_not_break_filters(odd, benchmark, name):
    FILTERS[name](odd, benchmark).collect()


@pytest.mark.parametrize("name", [*OPERATORS, *FILTERS])
def test_empty_table(odd, benchmark, name):
    assert (OPERATORS | FILTERS)[name](odd.where("false"), benchmark.where("false")).count() == 0


def test_stages_keep_columns(odd, benchmark):
    for name in ("clean", "without_leaks", "without_near", "mixed"):
        assert FILTERS[name](odd, benchmark).columns == odd.columns


def test_similar_documents_match_all_pairs(spark):
    rng, texts = random.Random(3), []
    for group in range(12):
        base = prose(100 + group, rng.choice([3, 6, 40, 90]))
        for _ in range(rng.randrange(1, 7)):
            words = list(base)
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words).upper() if rng.random() < 0.2 else "  ".join(words))
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or {tuple(w)})
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(table(spark, texts)).collect()}
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_leaks_survive_edits_and_clean_texts_pass(spark):
    item = " ".join(prose(20, 30))
    edited = item[:60] + "X" + item[61:120] + item[122:]
    filler = " ".join(prose(21, 200))
    docs = table(spark, [filler, f"{filler} {item} {filler}", f"{filler}\n{edited.upper()}", item[:200] + filler, "".join(reversed(item))])
    items = spark.createDataFrame([(7, item)], "item_id int, text string")
    assert {r.doc_id for r in decontamination.benchmark_leaks(docs, items).collect()} == {1, 2, 3}
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {0, 4}


def test_leaks_start_anywhere_in_an_item(spark):
    item = " ".join(prose(22, 90))
    starts = range(0, len(item) - 80, 7)
    docs = table(spark, [f"{' '.join(prose(200 + s, 40))} {item[s:s + 80]} {' '.join(prose(300 + s, 40))}" for s in starts])
    items = spark.createDataFrame([(7, item)], "item_id int, text string")
    rows = decontamination.benchmark_leaks(docs, items).collect()
    assert len(rows) == len(starts) and all(r.first_byte <= starts[r.doc_id] for r in rows)
    assert decontamination.without_leaks(docs, items).count() == 0


def test_benchmark_blocks_give_the_result_of_one(spark, monkeypatch):
    items = [(i, " ".join(prose(100 + i, 30))) for i in range(12)] + [(12, None), (13, "")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = table(spark, [" ".join(prose(200 + i, 40)) + " " + items[i][1] for i in range(12)] + [" ".join(prose(300, 60))])
    whole = sorted(map(tuple, decontamination.benchmark_leaks(docs, benchmark).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    assert len(decontamination._stored_blocks(benchmark, "item_id", "text")) > 2
    assert sorted(map(tuple, decontamination.benchmark_leaks(docs, benchmark).collect())) == whole
    assert [r[:2] for r in whole] == [(i, i) for i in range(12)]
    assert [r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()] == [12]


def test_shared_passages(spark):
    passage = prose(30, 60)
    texts = [" ".join(prose(40 + i, 150) + (passage if i % 2 else []) + prose(60 + i, 150)) for i in range(8)]
    found = passages.shared_passages(table(spark, texts)).collect()
    assert {i for r in found for i in (r.doc_id, r.other_id)} == {1, 3, 5, 7} and len(found) == 3


def test_each_shared_passage_has_its_place(spark):
    one, two = prose(31, 60), prose(32, 90)
    texts = [" ".join(prose(70, 30) + one + prose(71, 300) + two + prose(72, 20)), " ".join(prose(73, 100) + one + prose(74, 200) + two + prose(75, 40))]
    found = [tuple(r)[:7] for r in passages.shared_passages(table(spark, texts)).collect()]
    # Either document may be the one that the other links to.
    found = sorted(r if r[0] else (r[1], r[0], *r[4:6], *r[2:4], r[6]) for r in found)
    assert found == [(1, 0, 100, 159, 30, 89, 1.0), (1, 0, 360, 449, 390, 479, 1.0)]


def test_passages_behind_common_phrases_are_found(spark):
    texts, phrase_at = [], {}
    for i in range(30):
        phrase = prose(5000 + i, 30)
        texts += [" ".join(prose(6000 + 40 * i + k, 40) + phrase + prose(8000 + 40 * i + k, 40)) for k in range(20)]
        passage = prose(10_000 + i, 10) + phrase + prose(11_000 + i, 10)
        phrase_at[i] = len(texts)
        texts += [" ".join(prose(12_000 + 2 * i + k, 60) + passage + prose(13_000 + 2 * i + k, 60)) for k in range(2)]
    found = passages.shared_passages(table(spark, texts)).collect()
    pairs = {frozenset((r.doc_id, r.other_id)): r for r in found}
    assert len(pairs) == len(found)
    want = {frozenset((at, at + 1)) for at in phrase_at.values()}
    assert pairs.keys() <= want and len(pairs) >= 0.95 * len(want)
    assert all((r.first_word, r.last_word, r.other_word, r.other_last_word, r.share) == (60, 109, 60, 109, 1.0) for r in found)


def test_every_passage_with_one_changed_word_is_found(spark):
    rng, texts, want = random.Random(4), [], set()
    for i in range(240):
        one = prose(20_000 + i, 50 + i % 11)
        two, at = list(one), rng.randrange(1, 49)
        two[at:at + (i % 3 > 0)] = [] if i % 3 == 2 else ["other"]
        want.add((len(texts), len(texts) + 1))
        texts += [" ".join(prose(21_000 + 2 * i + k, 60) + p + prose(22_000 + 2 * i + k, 60)) for k, p in enumerate((one, two))]
    found = passages.shared_passages(table(spark, texts)).collect()
    assert {tuple(sorted((r.doc_id, r.other_id))) for r in found} == want


def test_tokens_match_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Hello, world's  end \n\n x", "<|endoftext|>a<|endoftext|>", "aaaaaaaaaaaaaaa !!!!!!", "é ü 漢字 😀 ½ 12345", " ".join(prose(5, 3000))]
    want = [len(e) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [r.n_tokens for r in token_counts.token_counts(table(spark, texts), path).orderBy("doc_id").collect()] == want


def test_line_measures_match_plain_python(spark):
    words = prose(6, 60)
    texts = [" ".join(words) + ".", "\n".join(["One line of text."] * 4), "Home | About | Contact | Login\n" + " ".join(words) + ".",
             " ".join(words[:12] * 3), "# $ % & " * 10]

    def measure(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        runs = collections.Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        repeated = {k for i in range(len(w) - 7) if runs[tuple(w[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in t.split("\n") if x.strip()]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated),
                len(w) < 20 or 100 * len(repeated) > 30 * len(w))

    rows = line_cleaning.judge_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in rows] == [measure(t) for t in texts]
    assert [r.kept for r in rows] == [True, False, True, False, False]
    assert rows[2].clean_text == " ".join(words) + "."


def test_secrets_of_known_and_random_form(spark):
    # The strings below are made up for this test and open nothing.
    texts = ['x secret=token: abcdefgh PASSWORD : "hunter2x" é😀 token="x1234567"', "AKIA" + "ABCD1234" * 2 + " " + "ab12" * 7,
             "q8Zr+3kLm0PxWv7TtYb2NcJd5Sf9Ghq1Re and thandntionststingereandingly", "zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz"]
    rows = secrets.find_secrets(table(spark, texts)).orderBy("doc_id").collect()
    got = [[(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in rows]
    assert got == [[("assign", 'PASSWORD : "hunter2x'), ("assign", 'token="x1234567')], [("access", texts[1][:20]), ("hex", "ab12" * 7)],
                   [("random", texts[2].split()[0])], []]


def known_secrets(text):
    """The spans of known formats by plain regular expressions."""
    out = []
    for rank, (kind, pattern, group, least) in enumerate((
            ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24))):
        out += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(out)


def made_up_secrets(seed, n):
    """Words, keys and near misses in any order, made up for the tests; they open nothing."""
    rng = random.Random(seed)
    draw = lambda letters, k: "".join(rng.choice(letters) for _ in range(k))
    kinds = [lambda: rng.choice(WORDS), lambda: draw("0123456789abcdef", rng.choice([8, 23, 24, 40])), lambda: "AKIA" + draw("ABCDEFGH234", rng.choice([15, 16, 20])),
             lambda: rng.choice(["token", "API_KEY", "passwd"]) + rng.choice(["=", ": '", ' = "', " "]) + draw("abcXYZ019+/", rng.choice([5, 6, 30])),
             lambda: draw("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", 40), lambda: "é😀"]
    return "".join(rng.choice(kinds)() + rng.choice([" ", " ", "\n", ""]) for _ in range(n))


def test_secrets_match_plain_patterns(spark):
    texts = [made_up_secrets(i, 3 + i * 40) for i in range(30)]
    for r in secrets.find_secrets(table(spark, texts)).collect():
        spans = [tuple(s) for s in r.spans]
        assert spans == sorted(spans) and [s for s in spans if s[3] != "random"] == known_secrets(texts[r.doc_id])
        for start, _, end, kind in spans:
            assert kind != "random" or not any(a < end and start < b for a, _, b, k in spans if k != "random")


def test_secret_scan_takes_time_in_proportion(spark):
    rng = random.Random(4)
    # Made-up digests, as in a long list of checksums.
    text = " ".join(f"{rng.getrandbits(160):040x} {rng.getrandbits(160):040X}" for _ in range(20_000))
    started = time.monotonic()
    spans = secrets.find_secrets(table(spark, [text])).first().spans
    assert time.monotonic() - started < 60
    assert [tuple(s) for s in spans if s.kind != "random"] == known_secrets(text) and len(spans) > 30_000


def test_licences(spark):
    mit = licenses.TEMPLATES["MIT"][1]
    texts = ["Text.\nreleased under THE mit license", " ".join(prose(7, 50)) + " " + mit, mit[:120], "a license to fish in the public lake"]
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(table(spark, texts)).collect()} == {(0, "MIT"), (1, "MIT")}


def test_licence_notices_in_usual_wordings(spark):
    # Notices made up for the test, in the words that projects and sites commonly use.
    gnu = ("it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} "
           "of the License, or (at your option) any later version.")
    want = {
        "Licensed under the MIT License": {"MIT"}, "SPDX-License-Identifier: MIT": {"MIT"}, "Available under an MIT-style licence.": {"MIT"},
        "Licensed under the Apache License 2.0": {"Apache-2.0"}, "Released under Apache 2.0.": {"Apache-2.0"},
        "(c) 2020 Example Ltd. All rights reserved.": {"Proprietary"},
        "This program is free software: you can redistribute it and/or modify " + gnu.format("", 2): {"GPL-2.0"},
        "This program is free software: you can redistribute it and/or modify " + gnu.format("", 3): {"GPL-3.0"},
        "This library is free software; you can redistribute it and/or modify " + gnu.format("Lesser ", "2.1"): {"LGPL-2.1"},
        "Distributed under the GNU Affero General Public License v3.0": {"AGPL-3.0"}, "The code is under the GPLv3": {"GPL-3.0"},
        "Licensed under the GPL.": {"GPL"}, "Use it under the MPL 2.0": {"MPL-2.0"}, "under the terms of the Eclipse Public License v2.0": {"EPL-2.0"},
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
        "License: CC BY-NC 4.0": {"CC-BY-NC-4.0"}, "Licensed under CC BY-SA 3.0": {"CC-BY-SA-3.0"}, "Published under CC0 1.0": {"CC0-1.0"},
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": {"CC-BY-4.0"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "released under the 3-clause BSD license": {"BSD"}, "She studied under the MIT professor of public law": set(),
        "Under the new rules, all public rights are reserved": set(),
    }
    got = collections.defaultdict(set)
    for r in licenses.find_licenses(table(spark, list(want))).collect():
        got[list(want)[r.doc_id]].add(r.license)
    assert {t: got[t] for t in want} == want


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    parts = [table(spark, [" ".join(prose(i, rng.randrange(1, 120))) for i in range(n)], s).withColumn("doc_id", F.col("doc_id") + k)
             for n, s, k in ((400, "a", 0), (60, "b", 1000), (5, "c", 2000))]
    mix = mixing.mix_sources(parts[0].union(parts[1]).union(parts[2]))
    rows = mix.groupBy("source").agg(F.sum("size"), F.first("target"), F.sum("taken"), F.max("copies")).collect()
    total = sum(r[1] for r in rows)
    assert sum(r[2] for r in rows) == pytest.approx(total)
    assert all(abs(r[3] - r[2]) <= 120 and r[4] <= 3 and r[2] <= 3 * r[1] + 1e-6 for r in rows)
    assert sorted(mix.collect()) == sorted(mix.collect())


def test_targets_refill_below_the_limit(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 10), ("c", 90), (None, 0)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == {"a": pytest.approx(700), "b": 30, "c": 270, None: 0}


def test_shards_split_only_where_too_large(spark):
    docs = table(spark, ["x" * (i % 90) for i in range(900)]).union(table(spark, ["y" * 50] * 100).withColumn("doc_id", F.lit(5)))
    rows = sharding.assign_shards(docs, 1000).select("shard", F.length("text").alias("n"), "shard_bytes").collect()
    sizes = collections.Counter()
    for r in rows:
        sizes[r.shard] += r.n
    assert len(rows) == 1000 and max(sizes.values()) <= 1000 and {r.shard: r.shard_bytes for r in rows} == dict(sizes)
    for shard in sizes:
        assert sum(n for s, n in sizes.items() if s.startswith(shard[:-1])) > 1000


def test_archives_round_trip_in_chunks(spark):
    big = "é" * 700_000
    pages = spark.createDataFrame([(1, "http://x/a b", big), (3, None, big), (2, "u", None), (4, "u", "WARC/1.1\r\n\r\nx"), (5, "u", "WARC/1.1\r\n\r\nx")],
                                  "page_id long, url string, html string")
    chunks = warc.read_chunks(warc.write_archives(pages), 300_000).cache()
    kept = {r.record_id: r for r in warc.payload_summary(chunks).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in kept.items()} == {
        "urn:page:1": ("revisit", "urn:page:3", 1_400_000), "urn:page:2": ("response", None, 0), "urn:page:3": ("response", None, 1_400_000),
        "urn:page:4": ("response", None, 13), "urn:page:5": ("response", None, 13)}
    parts = chunks.where("record_id = 'urn:page:3'").orderBy("chunk_no").collect()
    seen = b""
    for part in parts:
        seen += bytes(part.data)
        assert part.payload_digest == hashlib.sha1(seen).hexdigest() and len(part.data) <= 300_000
    assert seen.decode() == big and kept["urn:page:1"].payload_digest == parts[-1].payload_digest


def test_archives_keep_pages_that_repeat_an_id(spark):
    big, other = "x" * 1500, "y" * 1200
    rows = [(1, "u", big), (1, "u", big), (1, "v", other), (1, "w", "small"), (None, "u", big), (None, "u", "small"), (2, "u", None), (2, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.payload_summary(warc.read_chunks(warc.write_archives(pages))).select(
        warc.page_of("record_id").cast("long").alias("id"), "payload_digest", "record_type", warc.page_of("refers_to").cast("long").alias("to")).collect()
    sha = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    assert collections.Counter((r.id, r.payload_digest) for r in found) == collections.Counter((i, sha(t)) for i, _, t in rows)
    assert sorted((r.id or 0, r.to) for r in found if r.record_type == "revisit") == [(0, 1), (1, 1)]


def test_short_benchmark_items_match_whole_words(spark):
    items = spark.createDataFrame([(1, "Paris"), (2, "forty two, or so"), (3, "?!"), (4, "Paris")], "item_id int, text string")
    docs = table(spark, ["In paris.", "comparison", "(Forty  two) or\nso they say", "forty two or", None])
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items).collect()} == {(0, 1), (0, 4), (2, 2)}
    assert decontamination.without_leaks(docs, items).count() == 5


def test_indented_code_is_searched_in_time(spark):
    def code(seed, lines):
        rng = random.Random(seed)
        return "\n".join(" " * 4 * rng.randrange(1, 6) + f"{rng.choice(WORDS)}_{rng.randrange(10**6)} = {rng.choice(WORDS)}({rng.random()})" for _ in range(lines))

    items = spark.createDataFrame([(i, code(i, 12)) for i in range(300)], "item_id int, text string")
    docs = table(spark, [code(1000, 15_000), code(1001, 20) + "\n" + code(7, 12).replace("\n", "\n\t")])
    started = time.monotonic()
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items).collect()} == {(1, 7)}
    assert time.monotonic() - started < 60


@pytest.mark.parametrize("name", ["without_near", "mixed", "passages"])
def test_results_do_not_depend_on_how_files_are_cut(spark, tmp_path, monkeypatch, name):
    texts = [" ".join(prose(i // 3, 70 + i % 3)) for i in range(600)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        table(spark, texts).repartition(7).write.parquet(str(tmp_path / "docs"))
        docs, results = spark.read.parquet(str(tmp_path / "docs")), []
        plain = stages.stored
        for cut_again in (False, True):
            def stored(df, label):
                # Executors that join during a run make Spark cut files into more tasks.
                out = plain(df, label)
                if cut_again:
                    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
                    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "64")
                return out
            for module in (ngram_join, mixing, passages):
                monkeypatch.setattr(module, "stored", stored)
            results.append(sorted(FILTERS[name](docs, None).select("doc_id").collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert results[0] == results[1]
    assert name != "without_near" or len(results[0]) == 200


@pytest.mark.parametrize("broadcast", [0, 10_000])
def test_marks_reach_their_rows(spark, monkeypatch, broadcast):
    monkeypatch.setattr(stages, "BROADCAST_BLOCKS", broadcast)
    rows = stages.numbered(stages.stored(spark.range(70_000).repartition(1), "rows"))
    times = F.when(F.col("doc.id") % 7 < 4, F.col("doc.id") % 7)
    got = stages.marked(rows, rows.select("row", times.alias("times")).where("times > 0"), 3)
    assert got.count() == 70_000
    assert got.where(F.col("times") != F.coalesce(times, F.lit(0))).isEmpty()


@pytest.mark.parametrize("job", [ngram_join.without_near_duplicates, mixing.mixed_documents])
def test_texts_stay_in_place(spark, job):
    """Dropping and repeating documents doesn't shuffle them, however many there are."""
    docs = stages.stored(spark.range(300).selectExpr(
        "id as doc_id", "cast(id % 3 as string) as source", "concat_ws(' ', transform(sequence(1, 20), x -> x * (id div 2))) as text"), "docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = job(docs)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and left.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_sets_share_the_rows_of_a_fragment():
    """The number of rows that a fragment returns doesn't grow with its sets."""
    sets = {i << 54: np.array([5, 9, 1000 + i], dtype=np.uint64) for i in range(400)}
    shared = ngram_join._shared(2)(pa.Table.from_batches([ngram_join._cut(sets, 0)]))
    assert shared.num_rows <= 4
    whole = pa.concat_tables([ngram_join._candidates(60)(shared.slice(k, 1)) for k in range(shared.num_rows)])
    assert sorted(whole["set_id"].to_pylist()) == sorted(sets)
    assert whole["hashes"].to_pylist()[0] == [[5, 9], [], [], []]
    assert whole["frequencies"].to_pylist()[0] == [[400, 400], [], [], []]
