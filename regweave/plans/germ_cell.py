"""Germ-cell job: patients expanded by follow-ups and diagnoses, decoded, with follow-up ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regweave.functions.codes import decode
from regweave.functions.dates import age_after, parse_timestamp, stamp_version, years_between
from regweave.functions.numbers import parse_decimal, round_half_even
from regweave.functions.text import null_tokens, prefixed_id
from regweave.operators.mapping import lookup_replace
from regweave.operators.relate import expand_children
from regweave.plans.common import GERM_CELL_PROJECT, VERSION_PREFIX

KEY = "PatientID"
RECORD_PREFIX = "REG_GCT_"
# The source's death flag: 0 means dead and 1 alive, as exported.
DEATH_CODES = {"0": "Dead", "1": "Alive"}
MISSING_STATUS = "Unknown"
UNKNOWN_SEX = "Unknown"

OUTPUT = [
    "source_record_id", "source_project_patient_id", "sex", "race", "ethnicity", "age_last_followup",
    "last_vital_status", "age_diagnosis", "dx_group", "metastasis_diagnosis", "pathimg", "n_pathimg",
    "source_project", "data_version",
]


def expand_followups(patients: DataFrame, followups: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Every patient with every pairing of its follow-ups and diagnoses (max(1,f) x max(1,d) rows)."""
    return expand_children(patients, KEY, followups, diagnoses)


def age_years(col: str = "AgeAtDiagnosis_year") -> F.Column:
    """Age text as a double: missing tokens and anything but a plain decimal give null."""
    return parse_decimal(null_tokens(F.col(col)))


def followup_years(diagnosis_date: str = "DateDiagnosis", followup_date: str = "DateFollowup") -> F.Column:
    """Rounded years from diagnosis to follow-up, from text dates; reversed intervals give null."""
    return years_between(parse_timestamp(followup_date), parse_timestamp(diagnosis_date))


def gender_lookup(crosswalk: DataFrame) -> DataFrame:
    """Gender code -> sex label rows of the crosswalk (destination text kept as stored)."""
    return crosswalk.filter((F.col("source_name") == "gct") & (F.col("source_var_name") == "Gender")
                            & (F.col("destination_var_name") == "Initial"))


def germ_cell_source(patients: DataFrame, followups: DataFrame, diagnoses: DataFrame, crosswalk: DataFrame,
                     run_date: dt.date) -> DataFrame:
    """Registry rows of the germ-cell source: one row per follow-up and diagnosis pairing."""
    people = patients.select(KEY, "Gender", "Race", "AgeAtDiagnosis_year")
    people = lookup_replace(people, "Gender", gender_lookup(crosswalk), "source_var_value",
                            "destination_var_value", "line_no", out_col="_sex")
    rows = expand_followups(people, followups.select(KEY, "FollowupID", "DateFollowup", "Death"),
                            diagnoses.select(KEY, "TumorDiagnosisID", "DateDiagnosis"))
    age = age_years()
    shaped = rows.select(
        prefixed_id(KEY, RECORD_PREFIX).alias("source_record_id"),
        F.col(KEY).alias("source_project_patient_id"),
        F.coalesce(F.col("_sex"), F.lit(UNKNOWN_SEX)).alias("sex"),
        F.col("Race").alias("race"),
        F.lit(None).cast("string").alias("ethnicity"),
        age_after(age, followup_years()).alias("age_last_followup"),
        decode("Death", DEATH_CODES, MISSING_STATUS).alias("last_vital_status"),
        round_half_even(age).alias("age_diagnosis"),
        F.lit("Germ cell tumor").alias("dx_group"),
        F.lit(None).cast("string").alias("metastasis_diagnosis"),
        F.lit(None).cast("string").alias("pathimg"),
        F.lit(None).cast("long").alias("n_pathimg"),
        F.lit(GERM_CELL_PROJECT).alias("source_project"),
        stamp_version(VERSION_PREFIX, run_date).alias("data_version"),
    )
    return shaped.select(*OUTPUT)
