"""Source jobs and the registry merge on small hand-built rows with known answers.

All patient keys, codes and dates below are made up for the tests.
"""

import datetime as dt

import pytest

from regweave.operators.columns import conform
from regweave.operators.dictionary import table_spec
from regweave.plans.core import core_source
from regweave.plans.germ_cell import germ_cell_source
from regweave.plans.osteosarcoma import osteosarcoma_source
from regweave.plans.registry import merge_registry, refresh_registry
from tests.compare import data_dir

RUN = dt.date(2026, 3, 5)
CROSSWALK = ("line_no int, source_name string, source_var_name string, source_var_value string, "
             "destination_var_name string, destination_var_value string, notes string")


@pytest.fixture(scope="module")
def spec(spark):
    return table_spec(spark.read.parquet(str(data_dir("sf0.001") / "data_dictionary.parquet")), "reg_patient")


def test_osteosarcoma_ages_events_and_images(spark):
    cw = spark.createDataFrame([(1, "os", "system_patient_id", None, "source_project_patient_id", None, None),
                                (2, "os", "first_event", "Relapse", "first_event_type", "Recurrence", None),
                                (3, "os", "gender", None, "sex", None, None),
                                (4, "os", "vital_status", None, "last_vital_status", None, None),
                                (5, "os", "disease_at_diagnosis", None, "metastasis_diagnosis", None, None)], CROSSWALK)
    cols = ("source_record_id string, system_patient_id string, gender string, race string, ethnicity string, "
            "age_at_diagnosis double, age_at_diagnosis_in_days double, first_event string, "
            "time_to_first_event_in_days double, vital_status string, overall_survival_time_in_days double, "
            "disease_at_diagnosis string, age_at_enrollment_in_days double, data_source string, data_version string")
    rows = [("SITEA_1", "p1", None, None, None, None, 3650.0, "Relapse", 400.0, None, 1000.0, None, 3700.0, "s", "v"),
            ("SITEAX2", "p2", None, None, None, None, None, "Odd", None, None, 100.0, None, 5000.0, "s", "v"),
            ("EXT_3", "p3", None, None, None, None, None, None, 10.0, None, 20.0, None, None, "s", "v")]
    out = {r["source_record_id"]: r for r in osteosarcoma_source(spark.createDataFrame(rows, cols), cw, RUN).collect()}
    a = out["SITEA_1"]
    assert (a.age_diagnosis, a.age_first_event, a.age_last_followup) == (10.0, 11.1, 12.7)
    assert (a.first_event_type, a.pathimg, a.n_pathimg, a.source_project_patient_id) == ("Recurrence", "Yes", 1, "p1")
    b = out["SITEAX2"]
    assert (b.age_diagnosis, b.age_first_event, b.age_last_followup, b.first_event_type) == (13.7, None, 14.0, "Odd")
    assert (b.pathimg, b.n_pathimg) == ("No", 0)
    c = out["EXT_3"]
    assert (c.age_diagnosis, c.age_first_event, c.age_last_followup, c.pathimg) == (None, None, None, "No")
    assert a.data_version == "reg_v20260305"


def test_germ_cell_followup_ages_and_status(spark):
    cw = spark.createDataFrame([(1, "gct", "Gender", "1", "Initial", "Male", None)], CROSSWALK)
    patients = spark.createDataFrame([("7", None, "1", "White", "1.1"), ("8", None, "9", None, "4")],
                                      "PatientID string, OldPatientID string, Gender string, Race string, AgeAtDiagnosis_year string")
    followups = spark.createDataFrame([("f1", "7", "2017-04-03", "1"), ("f2", "7", "2020-01-20", "0")],
                                      "FollowupID string, PatientID string, DateFollowup string, Death string")
    diagnoses = spark.createDataFrame([("d1", "7", "2015-01-20", "ovary")],
                                      "TumorDiagnosisID string, PatientID string, DateDiagnosis string, Site string")
    out = sorted((r.source_project_patient_id, r.sex, r.last_vital_status, r.age_last_followup, r.age_diagnosis)
                 for r in germ_cell_source(patients, followups, diagnoses, cw, RUN).collect())
    assert out == [("7", "Male", "Alive", 3.3, 1.1), ("7", "Male", "Dead", 6.1, 1.1),
                   ("8", "Unknown", "Unknown", None, 4.0)]


def test_core_ids_and_merge_numbering(spark, spec):
    patients = spark.createDataFrame([("B1",), ("B2",), ("B3",)], "patient_record_id string") \
        .selectExpr("*", "'v1' AS data_version", "CAST(1.0 AS DOUBLE) AS upi")
    specimens = spark.createDataFrame([("B1", "Yes"), ("B1", "Yes"), ("B2", "No"), ("B2", "Yes")],
                                      "patient_record_id string, availability_pathimg string")
    images = spark.createDataFrame([("core", "B1"), ("core", "B1"), ("core", "B2"), ("core", "B3")],
                                   "collection string, patient_record_id string")
    core = core_source(patients, specimens, images, spec)
    got = sorted((r.system_patient_id, r.patient_record_id, r.pathimg, r.n_pathimg) for r in core.collect())
    assert got == [("REG_P000001", "B1", "Yes", 2), ("REG_P000002", "B2", "No", 1), ("REG_P000003", "B2", "Yes", 1),
                   ("REG_P000004", "B3", None, None)]
    first = spark.createDataFrame([("r1", "k9", "a"), ("r2", "k1", "b"), ("r3", "k9", "c")],
                                  "source_record_id string, source_project_patient_id string, sex string") \
        .selectExpr("*", "'Osteosarcoma Source' AS source_project")
    second = spark.createDataFrame([("r4", " k1 ")], "source_record_id string, source_project_patient_id string") \
        .selectExpr("*", "'Germ Cell Tumor Source' AS source_project")
    merged = merge_registry(core, [first, second], spec)
    ids = sorted((r.source_project, r.patient_record_id, r.system_patient_id) for r in merged.collect()
                 if r.source_project != "Core Children's Registry")
    assert ids == [("Germ Cell Tumor Source", "r4", "REG_P000007"), ("Osteosarcoma Source", "r1", "REG_P000006"),
                   ("Osteosarcoma Source", "r2", "REG_P000005"), ("Osteosarcoma Source", "r3", "REG_P000006")]
    assert [r.source_project_patient_id for r in merged.collect() if r.patient_record_id == "r4"] == ["k1"]
    assert merged.columns == spec.names


def test_cohorts_events_images_and_no_dedup(spark):
    from regweave.plans.rhabdomyosarcoma import cohort_source
    cw = spark.createDataFrame([
        (1, "COG", "patient_usi", None, "source_project_patient_id", None, None),
        (2, "COG", "metastasis_status", None, "metastasis_diagnosis", None, None),
        (3, "COG", "event_type", "Local recurrence", "first_event_type", "Recurrence", None),
        (4, "INSTRUCT", "patient_usi", None, "source_project_patient_id", None, None),
        (5, "INSTRUCT", "metastasis_status", None, "metastasis_diagnosis", None, None),
        (6, "INSTRUCT", "event_type", "Local recurrence", "first_event_type", "Recurrence", None),
        (7, "rms_histology", "patient_histology", "embryonal", "dx_code", "ST-110", None),
        (8, "rms_histology", "patient_histology", "embryonal", "dx_name", "Embryonal rhabdomyosarcoma", None)], CROSSWALK)
    cols = ("source_record_id string, patient_usi string, cohort string, sex string, race string, ethnicity string, "
            "metastasis_status string, patient_histology string, event_type string, age_at_enrollment_days double, "
            "age_at_diagnosis double, age_at_event double, age_at_follow_up double, age_at_death double")
    clinical = spark.createDataFrame([
        ("rc1", "C1", "COG", None, None, None, None, "embryonal", "Local recurrence", 1000.0, None, 1400.0, 2000.0, 2000.0),
        ("ri1", "I1", "INSTRUCT", None, None, None, None, None, None, None, 730.0, None, None, None),
        ("ri2", "I2", "INSTRUCT", None, None, None, None, None, None, None, 365.0, None, None, None),
        ("ri3", "I3", "INSTRUCT", None, None, None, None, None, None, None, 365.0, None, None, None),
        ("rx", "X", "OTHER", None, None, None, None, None, None, None, 1.0, None, None, None)], cols)
    events = spark.createDataFrame([("ri1", "I1", "Metastatic", 1, None), ("ri1", "I1 ", "Death", 2, None),
                                    ("ri2", "I2", "Local recurrence", 1, None), ("ri3", "I3", "Death", 1, None),
                                    ("ri3", "I3", "Death", 1, None)],
                                   "source_record_id string, patient_usi string, event_type string, event_seq long, event_note string")
    images = spark.createDataFrame([("rms", "C1"), ("rms", "C1"), ("rms", " I2\u3000"), ("rms", "Z9"), ("core", "C1")],
                                   "collection string, patient_usi string").selectExpr("*", "CAST(NULL AS STRING) AS patient_record_id")
    out = {r.source_project_patient_id: r for r in cohort_source(clinical, events, images, cw, RUN).collect()}
    assert set(out) == {"C1", "I1", "I2", "I3"}
    c1 = out["C1"]
    assert (c1.age_diagnosis, c1.age_first_event, c1.age_last_followup, c1.last_vital_status) == (2.7, 3.8, 5.5, "Dead")
    assert (c1.pathimg, c1.n_pathimg, c1.first_event_type, c1.dx_code) == ("Yes", 2, "Recurrence", "ST-110")
    assert (out["I1"].age_diagnosis, out["I1"].last_vital_status, out["I1"].first_event_type) == (2.0, "Alive", "Event, NOS")
    assert (out["I2"].first_event_type, out["I2"].pathimg, out["I2"].n_pathimg) == ("Recurrence", "Yes", 1)
    assert (out["I3"].first_event_type, out["I3"].pathimg) == ("Event, NOS", "No")


def test_refresh_never_moves_or_reuses_core_ids(spark, spec):
    def core(*rows):
        ids = [(f"REG_P{i:06d}", record, flag, "Core Children's Registry") for i, (record, flag) in enumerate(rows, start=1)]
        return conform(spark.createDataFrame(ids, "system_patient_id string, patient_record_id string, pathimg string, "
                                                  "source_project string"), spec)

    source = spark.createDataFrame([("k1", "S")], "source_project_patient_id string, source_project string")
    first = merge_registry(core(("C1", "No"), ("C1", "Yes"), ("C3", None), ("C4", "No")), [source], spec)
    # C0 and C2 are new, C4 has left, C1 keeps only its second flag, and the flag of C3 has changed.
    later = core(("C0", None), ("C1", " Yes "), ("C2", None), ("C3", "Yes"))
    second = refresh_registry(first, later, [source], spec)
    got = {r.patient_record_id or r.source_project_patient_id: r.system_patient_id for r in second.collect()}
    assert got == {"C1": "REG_P000002", "C3": "REG_P000003", "k1": "REG_P000005", "C0": "REG_P000006", "C2": "REG_P000007"}
    assert {tuple(r) for r in refresh_registry(second, later, [source], spec).collect()} == {tuple(r) for r in second.collect()}
