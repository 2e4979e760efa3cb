"""Find secrets in texts: known key formats, and strings that a randomness test battery accepts.

Everything runs as Spark expressions. Offsets count code points, ends are
exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverkiln.llm.stages import stored

# Formats of known secrets, in the order in which spans at the same place are listed:
# the pattern, the group whose length counts, and its least length.
FORMATS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Strings that are tested for randomness.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
# What an encoding looks like, its alphabet in order, and by how much ordinary text of that
# alphabet departs from equal use of its eighths (chi-squared per character).
ENCODINGS = {
    "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.6),
    "base32": (r"^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567", 1.5),
    "base64": (r"^[A-Za-z0-9+/_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 1.5),
}
CELLS = 8
# Strings with a runs or correlation test below this are not random.
LEAST_P = 0.001
# Accepted share of ordinary strings among those reported.
FALSE_DISCOVERIES = 0.05
# p-values are ranked in steps of this many per power of ten.
STEPS = 20
# Matches whose offsets are summed together.
RUN = 200


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, x: a + x)


def _spans(text: Column, pattern: str, group: int) -> Column:
    """Every match of a pattern as (start, end, value of the group), leftmost first.

    Offsets are sums of the lengths before a match. They are taken per run of
    RUN matches and then within it, as each step of a sum copies the array that
    it adds to.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    parts = F.transform(F.arrays_zip(matches.alias("m"), values.alias("v"), gaps.alias("gap")), lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.length(p["m"]).alias("length"), p["v"].alias("value")))
    first = F.sequence(F.lit(0), F.greatest(F.size(matches) - 1, F.lit(0)), F.lit(RUN))
    # One array of matches is shared by all runs, so it isn't computed again for each.
    runs = F.transform(F.array(parts), lambda p: F.transform(first, lambda i: F.slice(p, i + 1, F.lit(RUN))))[0]
    no_runs = F.expr("cast(array() as array<struct<at:int,run:array<struct<gap:int,length:int,value:string>>>>)")
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def place_run(state, run):
        length = _total(F.transform(run, lambda p: p["gap"] + p["length"]))
        return F.struct((state["at"] + length).alias("at"), F.concat(state["found"], F.array(
            F.struct(state["at"].alias("at"), run.alias("run")))).alias("found"))

    def place(state, part):
        start = state["at"] + part["gap"]
        end = start + part["length"]
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), part["value"].alias("value")))).alias("found"))

    placed = F.aggregate(runs, F.struct(F.lit(0).alias("at"), no_runs.alias("found")), place_run, lambda s: s["found"])
    found = F.flatten(F.transform(placed, lambda r: F.aggregate(
        r["run"], F.struct(r["at"].alias("at"), none.alias("found")), place, lambda s: s["found"])))
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def _long_enough(kind: str, rank: int, least: int) -> Column:
    """The matches of a format whose value is long enough, in the form in which all spans are given."""
    return F.transform(F.filter(kind, lambda s: F.length(s["value"]) >= least), lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution (Page's approximation)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _codes(value: Column) -> Column:
    """Each character's place in the alphabet of the string's encoding, as a number in [0, 1)."""
    def places(name, alphabet):
        folded = F.translate(value, "-_", "+/") if name == "base64" else F.lower(value)
        return F.transform(F.split(folded, "(?!^)"), lambda c: (F.position(c, F.lit(alphabet)) - 1) / len(alphabet))

    return F.coalesce(*[F.when(value.rlike(pattern), places(name, alphabet)) for name, (pattern, alphabet, _) in ENCODINGS.items()])


def _tested(spans: DataFrame) -> DataFrame:
    """Add encoding and step to candidate strings; step ranks the evidence against ordinary text."""
    by_kind = lambda values: F.coalesce(*[F.when(F.col("value").rlike(ENCODINGS[k][0]), F.lit(v)) for k, v in values.items()])
    n, total = F.size("codes"), lambda array: F.aggregate(array, F.lit(0.0), lambda a, x: a + x)
    count = lambda test: F.size(F.filter("codes", test))
    spans = spans.withColumn("encoding", by_kind({k: k for k in ENCODINGS})).withColumn("codes", _codes(F.col("value")))

    # Uniformity: chi-squared over eighths of the alphabet, against what ordinary text of this length has.
    in_cell = lambda k: count(lambda x: F.floor(x * CELLS) == k)
    squares = sum((F.pow(in_cell(k), 2) for k in range(CELLS)), F.lit(0.0))
    skew = by_kind({k: v[2] for k, v in ENCODINGS.items()}) * n
    uniform = _tail(-(squares * CELLS / n - n - (CELLS - 1) - skew) / F.sqrt(2 * (CELLS - 1) + 4 * skew))

    # Runs above and below the middle of the alphabet.
    high = count(lambda x: x >= 0.5)
    low = n - high
    pairs = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.struct(F.get("codes", i - 1).alias("a"), F.get("codes", i).alias("b")))
    runs = 1 + F.size(F.filter("pairs", lambda p: (p["a"] >= 0.5) != (p["b"] >= 0.5)))
    expected = 2 * high * low / n + 1
    runs_z = F.abs(runs - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))

    # Correlation of each character with the next.
    spread = total(F.transform("codes", lambda x: F.pow(x - F.col("mean"), 2)))
    serial = total(F.transform("pairs", lambda p: (p["a"] - F.col("mean")) * (p["b"] - F.col("mean"))))
    serial_z = F.abs(serial / F.greatest(spread, F.lit(1e-9))) * F.sqrt(n)

    random = (2 * _tail(F.col("runs_z")) >= LEAST_P) & (2 * _tail(F.col("serial_z")) >= LEAST_P)
    step = F.least(F.floor(-F.log10(F.greatest("p", F.lit(1e-15))) * STEPS), F.lit(15 * STEPS)).cast("int")
    return (spans.withColumn("pairs", pairs).withColumn("mean", total("codes") / n)
            .withColumn("p", uniform).withColumn("runs_z", runs_z).withColumn("serial_z", serial_z)
            .withColumn("step", F.when(random, step).otherwise(F.lit(0)))
            .select("row", "start", "end", "encoding", "step"))


def _apart(found: DataFrame) -> DataFrame:
    """The candidates (row, start, end, value) that no span of a known format overlaps.

    Spans are read in order of their starts: an overlap shows in the last end
    before a candidate or in the next start after it.
    """
    known = found.select("row", F.explode("known").alias("s")).select("row", "s.start", "s.end", F.lit(None).cast("string").alias("value"))
    others = found.select("row", F.explode("others").alias("s")).select("row", "s.start", "s.end", "s.value")
    is_known = F.col("value").isNull()
    order = Window.partitionBy("row").orderBy("start", F.col("value").isNotNull())
    spans = others.unionByName(known).select(
        "*", F.max(F.when(is_known, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("last_end"),
        F.lead(F.when(is_known, F.col("start")), 1).over(order).alias("next_start"))
    return spans.where(~is_known & (F.coalesce("last_end", F.lit(0)) <= F.col("start")) & (
        F.col("next_start").isNull() | (F.col("next_start") >= F.col("end")))).select("row", "start", "end", "value")


def _least_steps(tested: DataFrame) -> dict[str, int]:
    """Benjamini-Hochberg per encoding: the least evidence that keeps false discoveries rare.

    Only counts per encoding and step come to the driver, at most 1,000 numbers.
    """
    counts: dict[str, dict[int, int]] = {}
    for encoding, step, n in tested.groupBy("encoding", "step").count().collect():
        counts.setdefault(encoding, {})[step] = n
    least = {}
    for encoding, by_step in counts.items():
        total, above = sum(by_step.values()), 0
        for step in sorted(by_step, reverse=True):
            above += by_step[step]
            if step and 10 ** (-step / STEPS) * total <= FALSE_DISCOVERIES * above:
                least[encoding] = step
    return least


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All secrets of every text.

    Strings of known formats (FORMATS) always count. Other strings of 20 and
    more characters count when they look drawn at random from the alphabet of
    their encoding: their characters are used evenly, and neither the runs nor
    the correlation of neighbours shows a pattern. Long strings give more
    evidence, and the evidence asked for keeps ordinary strings below
    FALSE_DISCOVERIES of those reported per encoding.

    Returns a row per input row: id_column and spans, an array of (start, rank,
    end, kind) by start and then format; kind is a format or "random". Null and
    empty texts have no spans; repeated rows get theirs each; other columns are
    ignored.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    found = docs.select(F.col(f"`{id_column}`").alias("id"), F.monotonically_increasing_id().alias("row"), *[
        _spans(text, pattern, group).alias(kind) for kind, (pattern, group, _) in FORMATS.items()],
        _spans(text, CANDIDATE, 0).alias("random"))
    known = F.sort_array(F.concat(*[_long_enough(kind, rank, least) for rank, (kind, (_, _, least)) in enumerate(FORMATS.items())]))
    found = stored(found.select("id", "row", known.alias("known"), F.col("random").alias("others")), "secret-spans")
    tested = stored(_tested(_apart(found)), "randomness-tests")
    least = _least_steps(tested)
    passed = F.lit(False)
    for encoding, step in least.items():
        passed = passed | ((F.col("encoding") == encoding) & (F.col("step") >= step))
    random = tested.where(passed).groupBy("row").agg(F.collect_list(F.struct(
        "start", F.lit(len(FORMATS)).alias("rank"), "end", F.lit("random").alias("kind"))).alias("added"))
    return found.join(random, "row", "left").select(
        F.col("id").alias(id_column), F.when(F.col("added").isNull(), F.col("known")).otherwise(
            F.sort_array(F.concat("known", "added"))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
