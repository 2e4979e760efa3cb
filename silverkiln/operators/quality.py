"""Generic data tests run after a load: not-null, unique, accepted values and
relationships, one failure count per test.

All tests come from one pass of partial aggregations plus one anti join to the
registry; a failing test never stops the others because none raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverkiln.config import ACCEPTED_GRADES
from silverkiln.functions.text import json_string_member, with_json_object


def unique(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values found on more than one row."""
    dup = (df.where(F.col(column).isNotNull()).groupBy(column)
           .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    return dup.select(F.count(F.lit(1)).alias("failures"))


def data_tests(loaded: DataFrame, devices: DataFrame) -> DataFrame:
    """The five generic tests of the loaded table: test_name, failures, status.

    The not-null, accepted-values and relationship counts share one scan and
    one aggregation (after a join to the registry's serials);
    uniqueness needs its own grouping on record_id.
    """
    parsed = with_json_object(with_json_object(
        loaded.select("record_id", "results", "intrinsics"), "results", "rv"), "intrinsics", "iv")
    fields = parsed.select("record_id", "results",
                           json_string_member("rv", "grade").alias("grade"),
                           json_string_member("iv", "serial").alias("serial"))
    known = devices.select("serial", F.lit(True).alias("registered")).distinct()
    grade = F.col("grade")
    one_pass = fields.join(known, "serial", "left").agg(
        F.count_if(F.col("record_id").isNull()).alias("not_null_record_id"),
        F.count_if(F.col("results").isNull()).alias("not_null_results"),
        F.count_distinct(F.when(grade.isNotNull() & ~grade.isin(list(ACCEPTED_GRADES)), grade))
        .alias("accepted_values_grade"),
        F.count_if(F.col("serial").isNotNull() & F.col("registered").isNull())
        .alias("relationships_serial"),
    )
    names = ["not_null_record_id", "not_null_results", "accepted_values_grade",
             "relationships_serial"]
    stacked = one_pass.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("test_name"), F.col(n).cast("bigint").alias("failures"))
        for n in names])).alias("t")).select("t.*")
    uniq = unique(loaded, "record_id").select(F.lit("unique_record_id").alias("test_name"),
                                              F.col("failures").cast("bigint"))
    return (stacked.unionByName(uniq)
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")))
