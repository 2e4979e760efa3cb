"""Fingerprints of documents by one-permutation MinHash, as column expressions.

Each run of five words is hashed once. The upper bits of the hash choose one of
BINS bins, and a bin keeps its least hash. An empty bin takes the value of
another one, chosen at random but alike for all texts. Of each value only the
low bits are stored; the share of bins that agree by chance is known and
taken off when two fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
# Bits stored of each bin: one hexadecimal digit.
KEPT_BITS = 4
# Places where an empty bin looks for a value before all bins are compared.
PROBES = 12
_BLANKS = " \t\n\x0b\f\r"
_LOW = 64 - BIN_BITS
_TOP = (1 << _LOW) - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` applied to a value that is computed once, however often it stands there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of SHINGLE words, in lower case; a shorter text is one run."""
    plain = F.btrim(F.lower(text), F.lit(_BLANKS))
    words = F.when(plain != "", F.split(plain, r"[\x20\x09-\x0D]+"))

    def runs(w: Column) -> Column:
        at = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)])
        return (F.when(F.size(w) >= SHINGLE, F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), at))
                .when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.expr("cast(array() as array<bigint>)")))

    return _with(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _least_of_bins(hashes: Column) -> Column:
    """The least hash of each bin in order, null where there is none."""
    # One mark at the upper end of each bin keeps empty bins in their place.
    marks = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                        lambda b: F.shiftleft(b.cast("bigint"), _LOW).bitwiseOR(F.lit(_TOP)))
    bin_of = lambda h: F.shiftright(h, _LOW)

    def firsts(ordered: Column) -> Column:
        return F.filter(ordered, lambda h, i: ~bin_of(h).eqNullSafe(bin_of(F.get(ordered, i - 1))))

    return F.transform(_with(F.sort_array(F.concat(hashes, marks)), firsts),
                       lambda h: F.when(h.bitwiseAND(F.lit(_TOP)) != _TOP, h))


def _filled(bins: Column) -> Column:
    """Give each empty bin the value of a full one; all stay null if all are empty.

    A borrowed value is hashed with its bin, so that its low bits agree by chance in each bin apart.
    """
    def donors(i: Column) -> list[Column]:
        return [F.get(bins, F.xxhash64(F.lit(r), i).bitwiseAND(F.lit(BINS - 1)).cast("int")) for r in range(PROBES)]

    def last_resort(i: Column) -> Column:
        return F.array_min(F.transform(bins, lambda value, b: F.when(value.isNotNull(), F.struct(
            F.xxhash64(i, b).alias("order"), value.alias("value")))))["value"]

    def borrowed(i: Column) -> Column:
        return _with(F.coalesce(*donors(i), last_resort(i)), lambda value: F.when(value.isNotNull(), F.xxhash64(value, i)))

    return F.transform(bins, lambda value, i: F.coalesce(value, borrowed(i)))


def fingerprint(text: Column) -> Column:
    """BINS hexadecimal digits that tell how much two texts have in common; '' for a text without words or null.

    Equal texts have equal fingerprints, whatever other columns or rows there are.
    """
    digit = lambda value: F.hex(value.bitwiseAND(F.lit((1 << KEPT_BITS) - 1)))
    filled = _with(_least_of_bins(shingle_hashes(F.coalesce(text, F.lit("")))), _filled)
    return F.lower(F.array_join(F.transform(filled, digit), ""))


def likeness(one: Column, other: Column) -> Column:
    """The Jaccard similarity of two texts' sets of word runs, estimated from their fingerprints.

    Equal fingerprints give 1, also those of two texts without words; a text
    without words has 0 in common with any other. Null if either is null. The
    standard error is about 0.03.
    """
    per_word = 64 // KEPT_BITS
    as_long = lambda f, k: F.conv(F.substring(f, k * per_word + 1, per_word), 16, -10).cast("bigint")

    def unlike(k: int) -> Column:
        def digits(x: Column) -> Column:
            any_bit = x.bitwiseOR(F.shiftrightunsigned(x, 1))
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(any_bit, 2))
            return F.bit_count(any_bit.bitwiseAND(F.lit(0x1111111111111111)))
        return _with(as_long(one, k).bitwiseXOR(as_long(other, k)), digits)

    alike = 1 - sum((unlike(k) for k in range(BINS // per_word)), F.lit(0)) / F.lit(float(BINS))
    by_chance = 2.0 ** -KEPT_BITS
    return (F.when(one.isNull() | other.isNull(), F.lit(None)).when(one == other, F.lit(1.0)).when((one == "") | (other == ""), F.lit(0.0))
            .otherwise(F.greatest(F.lit(0.0), (alike - by_chance) / (1 - by_chance))))
