"""Published tables, the stored refresh and the registry history. Rows are made up for the tests."""

import datetime as dt
import random

import pytest

from regweave.operators.crosswalk import audit_crosswalk, value_uses
from regweave.operators.dictionary import table_spec
from regweave.plans.registry import refresh_store
from regweave.session import scratch_folder
from regweave.sources.published import PublishedTable


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_tables_without_a_version(spark):
    table = PublishedTable(spark, scratch_folder(spark, "none"))
    assert table.versions() == []
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.fixture(scope="module")
def spec(spark, sf0001):
    return table_spec(spark.read.parquet(f"{sf0001}/data_dictionary.parquet"), "reg_patient")


def test_issued_ids_outlive_the_rows_that_had_them(spark, spec):
    def source(project, keys):
        return spark.createDataFrame([(f"{project}-{k}", k, project, "Female") for k in keys],
                                     "source_record_id string, source_project_patient_id string, source_project string, sex string")

    core = spark.createDataFrame([("REG_P000001", "c1", "c1", "Core", "Yes"), ("REG_P000002", "c1", "c1", "Core", "No")],
                                 "system_patient_id string, patient_record_id string, source_project_patient_id string, source_project string, pathimg string")
    root = scratch_folder(spark, "store")

    def ids(*sources):
        stored = refresh_store(spark, root, core, [source(*s) for s in sources], spec)
        assert rows(stored) == rows(PublishedTable(spark, f"{root}/registry").read())
        return {(r.source_project, r.source_project_patient_id, r.pathimg): r.system_patient_id for r in stored.collect()}

    first = ids(("A", "xy"), ("B", "x"))
    assert sorted(first.values()) == [f"REG_P00000{i}" for i in range(1, 6)] and first["Core", "c1", "Yes"] == "REG_P000001"
    assert ids(("A", "xy"), ("B", "x")) == first
    without = ids(("A", "x"), ("B", "xw"))
    assert without.pop(("B", "w", None)) == "REG_P000006" and without == {k: v for k, v in first.items() if k != ("A", "y", None)}
    again = ids(("A", "xyz"), ("B", "xw"))
    assert again["A", "y", None] == first["A", "y", None] and again["A", "z", None] == "REG_P000007"
    ledger = PublishedTable(spark, f"{root}/issued_ids").read()
    assert ledger.count() == ledger.select("system_patient_id").distinct().count() == 7


def test_crosswalk_audit_equals_a_plain_walk(spark):
    rng = random.Random(9)
    values = [None, *"abcdefgh", *(f"v{i}" for i in range(40))]
    rules = [(i, rng.choice(["s", "t"]), "x", rng.choice(["y", "z"]), rng.choice(values[:9]), rng.choice(values[:9])) for i in range(60)]
    rules += [(100 + i, "s", "x", "long", f"v{i}", f"v{i + 1}") for i in range(39)]  # one chain of 39 rules
    rules += [(200 + i, "s", "n", "loop", f"v{i}", f"v{(i + 1) % 5}") for i in range(5)] + [(300, "u", "x", "y", "a", "b"), (301, "s", "gone", "y", "a", "a")]
    crosswalk = spark.createDataFrame(rules, "line_no int, source_name string, source_var_name string, destination_var_name string, "
                                      "source_var_value string, destination_var_value string")
    data = {"s": [(rng.choice(values), i) for i in range(300)], "t": [(rng.choice(values), i) for i in range(50)]}
    uses = value_uses({(name, None): spark.createDataFrame(r, "x string, n int") for name, r in data.items()})
    last = {r[1:5]: r for r in sorted(r for r in rules if r[4] is not None)}
    expected = []
    for line, source, column, to, value, end in rules:
        if value is None:
            continue
        seen = set()
        while end not in seen and (source, column, to, end) in last:
            seen.add(end)
            end = last[source, column, to, end][5]
        cycle = end in seen and last[source, column, to, end][5] != end
        known = column == "x" and source in data
        expected.append((line, last[source, column, to, value][0], None if cycle else end, cycle,
                         sum(x == value for x, _ in data[source]) if known else None))
    found = audit_crosswalk(crosswalk, uses)
    assert found.columns == ["line_no", "decided_by", "final_value", "is_cycle", "n_rows"] and rows(found) == sorted(expected, key=str)
