"""Text and JSON expressions over record fields and notification keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from silverkiln.config import NULL_TOKENS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(value, tokens=NULL_TOKENS) -> Column:
    """Null when the field text equals one of the missing-value tokens exactly."""
    v = _col(value)
    return F.when(~v.isin(list(tokens)), v)


def strip_ws(value) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(value), r"^\s+|\s+$", "")


def squeeze_ws(value) -> Column:
    """Trim outer white space and turn inner runs of it into one space."""
    return F.regexp_replace(strip_ws(value), r"\s+", " ")


def decode_object_key(key) -> Column:
    """Key of a bucket notification, URL-decoded.

    '+' is a space and %XX sequences are UTF-8 bytes; a key whose escapes are
    malformed is kept as stored.
    """
    k = _col(key)
    return F.coalesce(F.try_url_decode(k), k)


# --- JSON through the VARIANT type -------------------------------------------
# try_parse_json gives null for text that is not JSON; schema_of_variant tells
# an object from an array, a string from a number, without Python.

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMERIC_ARRAY = r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID)>$"


def parse_json_object(text) -> Column:
    """VARIANT of a text that is one JSON object (white space around allowed),
    else null. Only texts starting with '{' are parsed at all.

    The parser stops after the first value, so the text is parsed as the first
    element of an array with a known end: anything after the object shows.
    """
    t = _col(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"end"]')))
    second, third = (lambda v: F.try_variant_get(v, "$[1]", "string")), (lambda v: F.try_variant_get(v, "$[2]", "string"))
    alone = F.transform(F.array(wrapped), lambda v: F.when(
        (second(v) == "end") & third(v).isNull(), F.try_variant_get(v, "$[0]", "variant")))
    return F.when(t.rlike(r"^[ \t\r\n]*\{"), F.get(alone, F.lit(0)))


def with_json_object(df, text: str, name: str):
    """`df` plus column `name`: the VARIANT of `text` when it is a JSON object.

    The parse sits in a one-row `explode`, a Generate node: filters on values
    derived from it stay above it, so the optimizer cannot push them below
    and parse every text again for each one.
    """
    return df.select("*", F.explode(F.array(parse_json_object(text))).alias(name))


def is_json_object(v) -> Column:
    """The VARIANT from `parse_json_object` is present (the text was an object)."""
    return _col(v).isNotNull()


def _member(v, name: str) -> Column:
    return F.try_variant_get(_col(v), f"$.{name}", "variant")


def _member_type(v, name: str) -> Column:
    return F.schema_of_variant(_member(v, name))


def json_string_member(v, name: str) -> Column:
    """Member `name` of a JSON object when it is a string, else null."""
    return F.when(_member_type(v, name) == "STRING",
                  F.try_variant_get(_col(v), f"$.{name}", "string"))


def json_number_member(v, name: str) -> Column:
    """Member `name` as a double when it is a JSON number, else null."""
    return F.when(_member_type(v, name).rlike(_NUMERIC),
                  F.try_variant_get(_col(v), f"$.{name}", "double"))


def json_integer_member(v, name: str) -> Column:
    """Member `name` as a bigint when it is an integral JSON number, else null."""
    return F.when(_member_type(v, name).rlike(_INTEGRAL),
                  F.try_variant_get(_col(v), f"$.{name}", "bigint"))


def json_number_array_member(v, name: str) -> Column:
    """Member `name` as array<double> when it is an array of numbers only, else null."""
    return F.when(_member_type(v, name).rlike(_NUMERIC_ARRAY),
                  F.try_variant_get(_col(v), f"$.{name}", "array<double>"))
