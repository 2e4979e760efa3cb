"""Spelling variants, infilling and fingerprints against plain Python, with odd rows."""

import collections
import hashlib
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from compare import data_root
from silverkiln.llm import fingerprints, infilling, queries, spelling

ODD_TEXTS = [None, "", " \n\t", "word", "two words", " lead and trail \r\n", "a <S> b c d e f", "<", "é ü 漢字 😀 ½\x0bz", "x" * 300_000 + " y " * 50_000]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(occurrences, least_chars, least_count, ratio):
    """All pairs of words compared."""
    counts = {w: n for w, n in collections.Counter(occurrences).items() if w and len(w) >= least_chars and n >= least_count}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for w, those in near.items():
        best = min(those, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(2, 7))) for _ in range(150)]
    occurrences = [w for w in words for _ in range(int(3 ** rng.uniform(0, 6)))] + [None, "", "aaaa", "aaa", "aaa", "aab😀", "aab😀"]
    table = spark.createDataFrame([(w, 1, "x") for w in occurrences], "word string, n int, prefix string")
    got = spelling.spelling_variants(table, 3, 2, 3).select("word", "n", "n_near", "form", "form_n", "root").collect()
    want = variants(occurrences, 3, 2, 3)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(r.form != r.root for r in got if r.form)
    assert spelling.spelling_variants(table.where("false")).count() == 0


def infilled(text, row_id):
    """The same arrangement, put together as plain text."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    drawn = hashlib.sha256(f"42:{row_id}".encode()).hexdigest()
    a, b, c, d = (int(drawn[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if d % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_round_trip(spark):
    rows = [(i, t, "plain", "o") for i, t in enumerate(ODD_TEXTS * 12)]
    docs = spark.createDataFrame(rows + rows[3:5], "doc_id int, text string, form string, output string")
    arranged = infilling.arrange_documents(docs)
    got = [tuple(r)[:6] for r in arranged.orderBy("doc_id").collect()]
    assert got == [(i, *infilled(t, i)) for i, t, *_ in sorted(rows + rows[3:5], key=lambda r: r[0])]
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    back = infilling.restore_documents(arranged).orderBy("doc_id").collect()
    assert [r.text for r in back] == [t or "" for _, t, *_ in sorted(rows + rows[3:5], key=lambda r: r[0])]
    assert infilling.restore_documents(infilling.arrange_documents(docs.where("false"))).count() == 0
    assert infilling.arrange_documents(spark.createDataFrame([(None, "a b c")], "doc_id int, text string")).count() == 1


def test_infilled_documents_of_a_table(spark):
    folder = os.path.join(data_root(), "sf0.001")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = set()
    for row_id, text in queries.documents(spark, folder).select("doc_id", "text").collect():
        *shape, output = infilled(text, row_id)
        want.add((row_id, *shape, sha(output), sha(text or "")))
    assert {tuple(r) for r in queries.infilled_documents(spark, folder).collect()} == want


def jaccard(a: str, b: str) -> float:
    def runs(t):
        w = t.lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}
    return len(runs(a) & runs(b)) / len(runs(a) | runs(b))


def test_fingerprints_estimate_jaccard(spark):
    rng, pairs = random.Random(4), []
    for n, share in itertools.product([20, 90, 400, 3000], [0.0, 0.2, 0.5, 0.8, 0.95]):
        for _ in range(8):
            words = [str(rng.random()) for _ in range(n)]
            keep = int(n * share)
            pairs.append((" ".join(words), " ".join(words[:keep] + [str(rng.random()) for _ in range(n - keep)])))
    table = spark.createDataFrame(pairs, "a string, b string").select("*", *[fingerprints.fingerprint(F.col(c)).alias("f" + c) for c in "ab"])
    errors = [r.near - jaccard(r.a, r.b) for r in table.withColumn("near", fingerprints.likeness(F.col("fa"), F.col("fb"))).collect()]
    assert sum(e * e for e in errors) / len(errors) < 0.04 ** 2 and abs(sum(errors) / len(errors)) < 0.01
    assert max(map(abs, errors)) < 0.16


def test_fingerprints_of_odd_texts(spark):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS * 2)], "i int, text string").repartition(3)
    found = {r.i: r.f for r in table.select("i", fingerprints.fingerprint(F.col("text")).alias("f")).collect()}
    n = len(ODD_TEXTS)
    assert all(found[i] == found[i + n] for i in range(n))
    assert [len(found[i]) for i in range(n)] == [0, 0, 0] + [fingerprints.BINS] * (n - 3)
    assert len({found[i] for i in range(3, n)}) == n - 3
    near = lambda a, b: spark.range(1).select(fingerprints.likeness(F.lit(a), F.lit(b))).first()[0]
    assert near("", "") == 1 and near("", found[3]) == 0 and near(found[3], found[3]) == 1 and near(None, "") is None
    assert near(found[3], found[4]) == pytest.approx(0, abs=0.05)
