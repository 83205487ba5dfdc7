"""The jobs also match their reference SQL on the small tables with nulls, copies and repeated keys."""

import pytest

from regweave.jobs import linking, registry, shaping, sources
from tests.compare import assert_same

ODD_CASES = [
    (sources.osteosarcoma_rows, sources.OSTEOSARCOMA_ROWS_SQL),
    (sources.rhabdomyosarcoma_rows, sources.RHABDOMYOSARCOMA_ROWS_SQL),
    (sources.germ_cell_rows, sources.GERM_CELL_ROWS_SQL),
    (registry.continued_source_ids, registry.CONTINUED_SOURCE_IDS_SQL),
    (linking.followup_record_ids, linking.FOLLOWUP_RECORD_IDS_SQL),
    (linking.pairing_record_ids, linking.PAIRING_RECORD_IDS_SQL),
    (linking.patient_events, linking.PATIENT_EVENTS_SQL),
    (linking.core_image_availability, linking.CORE_IMAGE_AVAILABILITY_SQL),
    (shaping.input_table_summary, shaping.INPUT_TABLE_SUMMARY_SQL),
    (shaping.core_trimmed, shaping.CORE_TRIMMED_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, str(odd)), sql, odd)
