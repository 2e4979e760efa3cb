"""Lake layout and job constants.

One frozen object carries every name the jobs depend on, so a deployment with
other zone roots, marker names or table names passes its own instance instead
of editing code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Record columns of a conformed data file, in output order.
RECORD_COLUMNS = ("record_id", "timestamp", "intrinsics", "results")

# Partition columns of the loaded table.
DAY_COLUMNS = ("year", "month", "day")

# Field texts read as null: the empty string plus the default missing-value
# markers of the pandas CSV reader, which the upload format follows.
NULL_TOKENS = (
    "",
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Accepted carcass grades of the grading model.
ACCEPTED_GRADES = ("E", "U", "R", "O", "P")

# Record id written by a camera whose tag reader failed.
PLACEHOLDER_ID = "00000000"


@dataclass(frozen=True)
class LakeConfig:
    """Names and limits of one lake deployment."""

    landing: str = "uploads/"
    bronze: str = "data/"
    silver: str = "silver/"
    marker_name: str = "intrinsics.json"
    data_file_name: str = "data.csv"
    consolidated_dir: str = "_consolidated"
    consolidated_name: str = "data_consolidated.csv"
    silver_file_name: str = "data_consolidated.parquet"
    time_zone: str = "Europe/Madrid"
    batch_cap: int = 500
    ingest_job: str = "ingest_job"
    consolidation_job: str = "consolidation_job"
    run_key_prefix: str = "ingest_"
    table_name: str = "data_consolidated"
    table_provider: str = "parquet"
    consolidate_offset_days: int = 0


DEFAULT = LakeConfig()
