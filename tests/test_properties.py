"""Properties over generated rows: row counts kept, idempotence, dense numbering on any partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regweave.functions.text import WHITESPACE, strip
from regweave.operators.identity import number_rows
from regweave.operators.mapping import crosswalk_rules, recode_crosswalk

CROSSWALK_DDL = ("line_no int, source_name string, source_var_name string, source_var_value string, "
                 "destination_var_name string, destination_var_value string")
TEXT = st.text(alphabet=st.sampled_from(list("ab ") + [WHITESPACE[0], WHITESPACE[-1]]), max_size=4)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), max_size=12))
def test_recode_keeps_row_count(spark, values):
    rules = spark.createDataFrame([(1, "s", "c", "a", "c", "b"), (2, "s", "c", "b", "c", None)], CROSSWALK_DDL)
    df = spark.createDataFrame([(v,) for v in values], "c string")
    assert recode_crosswalk(df, crosswalk_rules(rules, "s")).count() == len(values)


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=12))
def test_strip_is_idempotent_and_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    once = [r[0] for r in df.select(strip("c")).collect()]
    twice = [r[0] for r in df.select(strip(strip("c"))).collect()]
    assert once == twice == [None if v is None else v.strip() for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(0, 3)), min_size=1, max_size=30),
       st.integers(1, 9))
def test_numbering_dense_for_any_partitioning(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k string, v long").repartition(partitions)
    numbers = sorted(r["n"] for r in number_rows(df, ["k"], "n", partitions=4).collect())
    assert numbers == list(range(1, len(rows) + 1))
