"""Runs see the data as it is now, and recode alike whatever the number of rules."""

import pytest
from pyspark.sql import functions as F

from regweave.functions.dates import parse_timestamp
from regweave.functions.text import format_digits, id_number
from regweave.operators.mapping import crosswalk_rules, recode_crosswalk, recode_crosswalk_by
from regweave.operators.quality import approx_profile
from regweave.session import scratch_folder
from regweave.sources.tables import read_table, read_with_folder

RULES = "line_no int, source_name string, source_var_name string, source_var_value string, destination_var_name string, destination_var_value string"


@pytest.mark.parametrize("n", [3, 10_001])
def test_rules_of_any_number_recode(spark, n):
    rules = spark.range(n).selectExpr("int(id) as line_no", "'s' as source_name", "'code' as source_var_name",
                                      "concat('v', id) as source_var_value", "'out' as destination_var_name",
                                      "concat('w', id) as destination_var_value")
    df = spark.createDataFrame([("a", "v1"), ("a", "x"), ("b", "v1"), (None, "v1"), ("a", None)], "cohort string, code string")
    found = crosswalk_rules(rules, "s")
    assert sorted(str(r.out) for r in recode_crosswalk(df, found).collect()) == ["None", "w1", "w1", "w1", "x"]
    rows = recode_crosswalk_by(df, "cohort", {"a": found}).collect()
    assert sorted((str(r.cohort), str(r.out)) for r in rows) == [("None", "v1"), ("a", "None"), ("a", "w1"), ("a", "x"), ("b", "v1")]


def test_new_files_of_a_table_are_read(spark):
    root = scratch_folder(spark, "tables") + "/v1+2"
    for n in (1, 2):
        spark.range(5).write.mode("append").parquet(f"{root}/t.parquet")
        assert read_table(spark, root, "t").count() == 5 * n
    # Part files lie in the table's own folder.
    spark.range(1).write.parquet(f"{root}/t+1")
    assert read_with_folder(spark, f"{root}/t+1").first()["data_version"] == "t+1"


def test_dates_ids_and_profiles_of_odd_text(spark):
    df = spark.createDataFrame([("2019-01-02",), ("+12019-01-01",), ("01/02/2019",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        found = [r[0] for r in df.select(F.unix_seconds(parse_timestamp("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [1546387200, None, 1546387200]
    ids = spark.createDataFrame([("00012345678901234567890",), ("123\n",), ("000",), ("7",)], "t string")
    assert [r[0] for r in ids.select(format_digits("t", "P")).collect()] == ["P12345678901234567890", None, "P000000", "P000007"]
    assert spark.createDataFrame([("P12\n",)], "t string").select(id_number("t", "P")).first()[0] is None
    values = spark.createDataFrame([("g", "", ""), ("g", "", "x"), ("g", None, None)], "g string, a string, b string")
    counts = {r.column_name: round(r.approx_distinct) for r in approx_profile(values, "g").collect()}
    assert counts == {"a": 1, "b": 2}
