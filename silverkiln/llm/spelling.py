"""Group the spelling variants of a vocabulary by permuterm rotations.

A word followed by an end mark is turned round so that each of its characters
comes last once. What precedes that character is then a prefix, and two words
that differ by one replaced character share it. The word without the character
is a rotation of its own that equals the prefix. So all words one edit apart
meet under a common prefix, in a group that holds at most one word for each
character of the alphabet and one more.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverkiln.llm.stages import stored

END = "\0"


def rotations(vocabulary: DataFrame) -> DataFrame:
    """All prefix groups of (word, n): prefix, word, n, skipped (the character that the prefix
    leaves out, null for the word itself) and first (whether it differs from the one before it)."""
    turned = vocabulary.where(~F.contains("word", F.lit(END))).select(
        "word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("k"))
    tail, head = F.expr("substring(word, k + 1)"), F.expr("substring(word, 1, k - 1)")
    skipped, before = F.expr("substring(word, k, 1)"), F.expr("substring(word, k - 1, 1)")
    whole = F.struct(F.concat(tail, F.lit(END), F.expr("substring(word, 1, k)")).alias("prefix"),
                     F.lit(None).cast("string").alias("skipped"), F.lit(False).alias("first"))
    part = F.struct(F.concat(tail, F.lit(END), head).alias("prefix"), skipped.alias("skipped"),
                    ((F.col("k") == 1) | (skipped != before)).alias("first"))
    return turned.select("word", "n", F.inline(F.when(F.col("k") == 0, F.array(whole)).otherwise(F.array(whole, part))))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Per word of (word, n) with a word one edit away: word, n_near (how many) and
    near (rank and word of the one with the greatest n, of several the smallest)."""
    group = Window.partitionBy("prefix")
    ranked = group.orderBy("rank", "word")
    me = F.struct("rank", "word")
    skips, is_whole = F.col("skipped").isNotNull(), F.col("skipped").isNull()
    total = lambda condition: F.sum(condition.cast("bigint")).over(group)
    # Removing any of several equal characters in a row gives one word, which counts at the first of them.
    near = (F.when(is_whole, total(F.col("first")))
            .otherwise(total(skips) - 1 + F.when(F.col("first"), total(is_whole)).otherwise(F.lit(0))))
    other = F.when(F.row_number().over(ranked) == 1, F.lead(me).over(ranked)).otherwise(F.first(me).over(ranked))
    members = rotations(vocabulary).withColumn("rank", -F.col("n"))
    return (members.select("word", near.alias("near"), other.alias("other")).where(F.col("other").isNotNull())
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("other").alias("near")))


def _roots(forms: DataFrame, ratio: float) -> DataFrame:
    """Follow (word, form, n) to the last form: word, root. Each step multiplies n by `ratio` at
    least, so chains are short, and every round doubles the steps taken."""
    most = forms.agg(F.max("n")).first()[0] or 1
    links = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio)))) + 1):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return links


def spelling_variants(words: DataFrame, least_chars: int = 6, least_count: int = 5, ratio: float = 5,
                      word_column: str = "word") -> DataFrame:
    """Find the usual spelling of each word that occurs in `words`, one row for each occurrence.

    Words of at least `least_chars` characters and `least_count` occurrences
    count. Two are near if one inserted, deleted or replaced character turns one
    into the other. A word's form is its most frequent near word, if that is at
    least `ratio` (over 1) times as frequent. Returns per word: word, n, n_near,
    form and form_n (null without one), root (the form's form and so on, or the
    word itself).

    Equally frequent near words count in code point order. Null words are left
    out; upper and lower case differ; other columns are ignored. A word that
    holds U+0000 has no near words.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    word = F.col(f"`{word_column}`")
    vocabulary = stored(words.where(F.length(word) >= least_chars).groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") >= least_count), "vocabulary")
    usual = -F.col("near.rank") >= ratio * F.col("n")
    found = stored(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near.word")).alias("form"), F.when(usual, -F.col("near.rank")).alias("form_n")), "near-words")
    roots = _roots(found.where("form is not null").select("word", "form", F.col("form_n").alias("n")), ratio)
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
