"""Core site job: patient records with specimen image flags and counts, conformed and numbered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regweave.functions.text import format_id
from regweave.operators.columns import conform
from regweave.operators.dictionary import TableSpec
from regweave.operators.identity import continue_ids, number_rows
from regweave.operators.relate import attach_availability
from regweave.plans.common import CORE_PROJECT, PATIENT_ID_PREFIX, PATIENT_ID_WIDTH

KEY = "patient_record_id"


def core_availability(patients: DataFrame, specimens: DataFrame, images: DataFrame,
                      collection: str = "core") -> DataFrame:
    """Patients with each distinct specimen image flag and the image count, without zero fill."""
    own_images = images.filter(F.col("collection") == collection).select(KEY)
    return attach_availability(patients, specimens.select(KEY, "availability_pathimg"), own_images,
                               key=KEY, flag="availability_pathimg")


def core_source(patients: DataFrame, specimens: DataFrame, images: DataFrame, spec: TableSpec,
                one_id_per_patient: bool = False) -> DataFrame:
    """Registry rows of the core site, with first system patient IDs.

    ``patients`` carries ``data_version`` (the folder its file was read from). Rows are numbered
    1..N by record ID, image flag and then every other output column, nulls first, so the IDs do
    not depend on file order or partitioning. A patient with both a positive and a negative
    specimen flag gets two rows and two IDs, unless ``one_id_per_patient`` numbers the record IDs instead.
    """
    rows = core_availability(patients, specimens, images).withColumns({
        "source_project_patient_id": F.col(KEY),
        "source_project": F.lit(CORE_PROJECT),
    })
    if one_id_per_patient:
        return continue_ids(conform(rows.drop("system_patient_id"), spec), "system_patient_id", [KEY], PATIENT_ID_PREFIX,
                            PATIENT_ID_WIDTH, start_after=0)
    conformed = conform(rows, spec).drop("system_patient_id")
    numbered = number_rows(conformed, [KEY, "pathimg"], "_core_n")
    return numbered.select(
        *[format_id("_core_n", PATIENT_ID_PREFIX, PATIENT_ID_WIDTH).alias(c) if c == "system_patient_id"
          else F.col(c) for c in spec.names])
