"""Osteosarcoma job: one flat export recoded into registry names and codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regweave.functions.codes import flag_by_prefix
from regweave.functions.dates import stamp_version
from regweave.functions.numbers import days_to_years
from regweave.operators.mapping import crosswalk_rules, recode_crosswalk
from regweave.plans.common import DX_VOCAB, OSTEOSARCOMA_PROJECT, VERSION_PREFIX

CROSSWALK_SOURCE = "os"
# Records of the site whose slides were scanned carry this literal prefix.
IMAGED_PREFIX = "SITEA_"

OUTPUT = [
    "source_record_id", "source_project_patient_id", "sex", "race", "ethnicity", "age_diagnosis",
    "age_last_followup", "age_first_event", "first_event_type", "last_vital_status",
    "metastasis_diagnosis", "source_project", "dx_vocab", "dx_group", "dx_code", "dx_name",
    "pathimg", "n_pathimg", "data_version",
]


def base_days(clinical: DataFrame) -> F.Column:
    """Age at diagnosis in days, or at enrolment where diagnosis is missing."""
    return F.coalesce(F.col("age_at_diagnosis_in_days"), F.col("age_at_enrollment_in_days"))


def offset_ages(clinical: DataFrame) -> DataFrame:
    """Ages at diagnosis, first event and last follow-up from a base age plus day offsets.

    Offsets are added in days before converting to years, so each age is rounded once.
    """
    base = base_days(clinical)
    return clinical.withColumns({
        "age_diagnosis": days_to_years(base),
        "age_first_event": days_to_years(base + F.col("time_to_first_event_in_days")),
        "age_last_followup": days_to_years(base + F.col("overall_survival_time_in_days")),
    })


def osteosarcoma_source(clinical: DataFrame, crosswalk: DataFrame, run_date: dt.date) -> DataFrame:
    """Registry rows of the osteosarcoma export: one row per export row, no shuffle."""
    aged = offset_ages(clinical)
    recoded = recode_crosswalk(aged, crosswalk_rules(crosswalk, CROSSWALK_SOURCE))
    flag, count = flag_by_prefix("source_record_id", IMAGED_PREFIX)
    shaped = recoded.withColumns({
        "source_project": F.lit(OSTEOSARCOMA_PROJECT),
        "dx_vocab": F.lit(DX_VOCAB),
        "dx_group": F.lit("Osteosarcoma"),
        "dx_code": F.lit("9180/3"),
        "dx_name": F.lit("Osteosarcoma, NOS"),
        "pathimg": flag,
        "n_pathimg": count,
        "data_version": stamp_version(VERSION_PREFIX, run_date),
    })
    return shaped.select(*OUTPUT)
