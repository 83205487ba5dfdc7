"""Rhabdomyosarcoma job: two cohorts with ages, status, collapsed events, histology and images."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regweave.functions.codes import status_from_presence
from regweave.functions.dates import stamp_version
from regweave.functions.numbers import days_to_years
from regweave.functions.text import strip
from regweave.operators.events import collapse_events
from regweave.operators.mapping import crosswalk_rules, recode_crosswalk, recode_crosswalk_by
from regweave.plans.common import DX_VOCAB, RHABDOMYOSARCOMA_PROJECT, VERSION_PREFIX

COHORTS = ("COG", "INSTRUCT")
# The cohort whose first event comes from the separate event table.
EVENT_COHORT = "INSTRUCT"
# Label given to patients with more than one event row.
MULTIPLE_EVENTS = "Event, NOS"
HISTOLOGY_SOURCE = "rms_histology"
IMAGE_COLLECTION = "rms"

OUTPUT = [
    "source_record_id", "source_project_patient_id", "sex", "race", "ethnicity", "age_diagnosis",
    "age_first_event", "age_last_followup", "last_vital_status", "first_event_type",
    "metastasis_diagnosis", "dx_code", "dx_name", "source_project", "dx_vocab", "dx_group",
    "pathimg", "n_pathimg", "data_version",
]


def cohort_ages(clinical: DataFrame) -> DataFrame:
    """Cohort rows with ages in years and vital status.

    The first cohort records diagnosis age as its enrolment age in days; the second has its own
    diagnosis age in days. A recorded death age, whatever its value, means the patient died.
    """
    rows = clinical.filter(F.col("cohort").isin(*COHORTS))
    diagnosis_days = F.when(F.col("cohort") == "COG", F.col("age_at_enrollment_days")).otherwise(F.col("age_at_diagnosis"))
    return rows.withColumns({
        "age_diagnosis": days_to_years(diagnosis_days),
        "age_first_event": days_to_years("age_at_event"),
        "age_last_followup": days_to_years("age_at_follow_up"),
        "last_vital_status": status_from_presence("age_at_death"),
    })


def collapsed_events(events: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One event label per patient record: recoded, trimmed key, several rows give the generic label."""
    rows = events.select("source_record_id", strip("patient_usi").alias("patient_usi"), "event_type")
    recoded = recode_crosswalk(rows, crosswalk_rules(crosswalk, EVENT_COHORT))
    return collapse_events(recoded, "source_project_patient_id", "first_event_type", MULTIPLE_EVENTS)


def cohort_events(clinical: DataFrame, events: DataFrame) -> DataFrame:
    """Second-cohort patients with their collapsed events on record ID and patient key."""
    rows = clinical.filter(F.col("cohort") == EVENT_COHORT).select("source_record_id", "patient_usi")
    ev = events.select(F.col("source_record_id").alias("_ev_rid"), F.col("source_project_patient_id").alias("_ev_key"),
                       "first_event_type")
    joined = rows.join(ev, (rows["source_record_id"] == ev["_ev_rid"]) & (rows["patient_usi"] == ev["_ev_key"]), "left")
    return joined.select("source_record_id", "patient_usi", "first_event_type")


def histology_codes(crosswalk: DataFrame) -> DataFrame:
    """Histology value -> (dx_code, dx_name). Repeated code rules stay repeated; names take the
    highest-numbered rule."""
    rules = crosswalk.filter((F.col("source_name") == HISTOLOGY_SOURCE)
                             & (F.col("source_var_name") == "patient_histology")
                             & F.col("source_var_value").isNotNull())
    codes = rules.filter(F.col("destination_var_name") == "dx_code").select(
        F.col("source_var_value").alias("_hist_value"), F.col("destination_var_value").alias("dx_code"))
    names = (rules.filter(F.col("destination_var_name") == "dx_name")
             .groupBy(F.col("source_var_value").alias("_hist_name_value"))
             .agg(F.max_by("destination_var_value", "line_no").alias("dx_name")))
    return codes.join(names, codes["_hist_value"] == names["_hist_name_value"], "left").drop("_hist_name_value")


def join_histology(df: DataFrame, crosswalk: DataFrame, column: str = "patient_histology") -> DataFrame:
    """Attach dx_code and dx_name by exact histology text; a value with two code rules gives two rows.

    The code table comes from the crosswalk, a metadata table; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles it otherwise.
    """
    codes = histology_codes(crosswalk)
    joined = df.join(codes, df[column] == codes["_hist_value"], "left")
    return joined.drop("_hist_value")


def cohort_image_counts(images: DataFrame) -> DataFrame:
    """Cohort-collection images per trimmed patient key, counted before any join."""
    own = images.filter(F.col("collection") == IMAGE_COLLECTION)
    return (own.select(strip("patient_usi").alias("_img_key")).filter(F.col("_img_key").isNotNull())
            .groupBy("_img_key").agg(F.count(F.lit(1)).alias("_img_n")))


def cohort_source(clinical: DataFrame, events: DataFrame, images: DataFrame, crosswalk: DataFrame,
                  run_date: dt.date) -> DataFrame:
    """Registry rows of both cohorts, stacked without deduplication."""
    aged = cohort_ages(clinical)
    rules = {c: crosswalk_rules(crosswalk, c) for c in COHORTS}
    recoded = recode_crosswalk_by(aged, "cohort", rules)

    ev = collapsed_events(events, crosswalk).select(
        F.col("source_record_id").alias("_ev_rid"), F.col("source_project_patient_id").alias("_ev_key"),
        F.col("first_event_type").alias("_ev_type"))
    with_events = recoded.join(
        ev, (F.col("cohort") == EVENT_COHORT) & (recoded["source_record_id"] == ev["_ev_rid"])
        & (recoded["source_project_patient_id"] == ev["_ev_key"]), "left")
    with_events = with_events.withColumn(
        "first_event_type",
        F.when(F.col("cohort") == EVENT_COHORT, F.col("_ev_type")).otherwise(F.col("first_event_type")))

    with_dx = join_histology(with_events, crosswalk)
    counts = cohort_image_counts(images)
    with_images = with_dx.join(counts, with_dx["source_project_patient_id"] == counts["_img_key"], "left")
    n = F.coalesce(F.col("_img_n"), F.lit(0)).cast("long")
    shaped = with_images.withColumns({
        "pathimg": F.when(n > 0, F.lit("Yes")).otherwise(F.lit("No")),
        "n_pathimg": n,
        "source_project": F.lit(RHABDOMYOSARCOMA_PROJECT),
        "dx_vocab": F.lit(DX_VOCAB),
        "dx_group": F.lit("Rhabdomyosarcoma"),
        "data_version": stamp_version(VERSION_PREFIX, run_date),
    })
    return shaped.select(*OUTPUT)
