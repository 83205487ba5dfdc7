"""Operators on small rows built here; order-dependent results are checked on several partitionings."""

import random

import pytest
from pyspark.sql import functions as F

from regweave.operators.clusters import connected_components, shared_value_links
from regweave.operators.columns import conform, rename_columns, select_listed, stack, strip_all
from regweave.operators.dictionary import Field, TableSpec
from regweave.operators.events import collapse_events, flag_repeated
from regweave.operators.identity import continue_ids, number_rows, number_within, rank_keys, record_suffix
from regweave.operators.mapping import (crosswalk_rules, forward_fill, lookup_replace, recode_crosswalk,
                                        recode_values)
from regweave.operators.quality import (approx_profile, check_codebook, check_not_null, check_one_to_many,
                                        check_one_to_one, check_temporal)
from regweave.operators.relate import attach_availability, attach_child_count, expand_children, keep_if_in_any

CROSSWALK_DDL = ("line_no int, source_name string, source_var_name string, source_var_value string, "
                 "destination_var_name string, destination_var_value string")


def test_crosswalk_replaces_once_and_passes_unmatched(spark):
    rules = spark.createDataFrame([(1, "s", "c", "a", "d", "b"), (2, "s", "c", "b", "d", "c"),
                                   (3, "s", "k", None, "key", None), (4, "s", "absent", "x", "y", "z")], CROSSWALK_DDL)
    df = spark.createDataFrame([("a", 1), ("b", 2), ("z", 3), (None, 4)], "c string, k long")
    out = recode_crosswalk(df, crosswalk_rules(rules, "s"))
    assert out.columns == ["d", "key"]
    assert [r["d"] for r in out.orderBy("key").collect()] == ["b", "c", "z", None]


def test_crosswalk_highest_line_wins(spark):
    rules = spark.createDataFrame([(5, "t", "c", "p", "c", "late"), (2, "t", "c", "p", "c", "early")], CROSSWALK_DDL)
    df = spark.createDataFrame([("p",)], "c string")
    assert recode_crosswalk(df, crosswalk_rules(rules, "t")).first()["c"] == "late"


def test_lookup_replace_nulls_unmapped_and_keeps_rows(spark):
    lookup = spark.createDataFrame([("a", "1", 1), ("a", "2", 2)], "k string, v string, o int")
    df = spark.createDataFrame([("a",), ("z",), (None,)], "x string")
    out = lookup_replace(df, "x", lookup, "k", "v", "o")
    assert sorted([r["x"] for r in out.collect()], key=str) == ["2", "None", "None"] or \
        sorted([str(r["x"]) for r in out.collect()]) == ["2", "None", "None"]
    assert out.count() == 3


def test_recode_values_exact_and_unchained(spark):
    df = spark.createDataFrame([("male",), ("M",), (" male",), ("Male",), (None,)], "sex string")
    out = recode_values(df, {"sex": {"male": "Male", "M": "Male"}})
    assert [r["sex"] for r in out.collect()] == ["Male", "Male", " male", "Male", None]


def test_rename_is_simultaneous_and_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a long, b long, Race long")
    out = rename_columns(df, {"a": "b", "b": "a", "race": "x"})
    assert out.columns == ["b", "a", "Race"] and out.first()["b"] == 1


def test_select_listed_keeps_table_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "c long, a long, b long")
    assert select_listed(df, ["b", "a", "missing"]).columns == ["a", "b"]


SPEC = TableSpec("t", (Field("id", "String", False, None), Field("age", "Float", True, None),
                       Field("n", "Integer", True, None), Field("sex", "Code", True, ("Male", "Female"))))


def test_conform_adds_drops_orders_and_casts(spark):
    df = spark.createDataFrame([("x", "1.5", "extra"), ("y", "bad", None)], "id string, age string, other string")
    out = conform(df, SPEC)
    assert out.columns == ["id", "age", "n", "sex"]
    assert [r["age"] for r in out.collect()] == [1.5, None]
    assert conform(out, SPEC).collect() == out.collect()


def test_stack_template_fills_and_drops(spark):
    from pyspark.sql import types as T
    template = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType())])
    one = spark.createDataFrame([("x", 9)], "a string, extra long")
    two = spark.createDataFrame([(5,)], "n long")
    rows = stack(template, [one, two]).collect()
    assert [tuple(r) for r in rows] == [("x", None), (None, 5)]


def test_strip_all_only_strings(spark):
    df = spark.createDataFrame([(" a　", 1.5)], "s string, d double")
    assert tuple(strip_all(df).first()) == ("a", 1.5)


def numbered_positions(df):
    return sorted((tuple(r[:-1]), r[-1]) for r in df.collect())


@pytest.mark.parametrize("partitions", [1, 16])
def test_number_rows_dense_and_partition_independent(spark, partitions):
    random.seed(partitions)
    rows = [(random.choice(["b", "a", None, "a "]), random.choice([2.0, None, 1.0])) for _ in range(200)]
    rows += [("hot", 1.0)] * 150  # one key with a large share of the rows
    df = spark.createDataFrame(rows, "k string, v double").repartition(partitions)
    out = number_rows(df, ["k"], "n", partitions=5, chunk_rows=32)
    got = sorted(r["n"] for r in out.collect())
    assert got == list(range(1, len(rows) + 1))

    def key(r):
        return ((r[0] is not None, r[0] or ""), (r[1] is not None, r[1] or 0.0))
    expected = sorted(rows, key=key)
    by_number = [tuple(r[:2]) for r in sorted(out.collect(), key=lambda r: r["n"])]
    assert by_number == expected


def test_continue_ids_numbers_new_keys_in_key_order(spark):
    # Existing IDs stay; new keys get the next numbers in ascending key order, shared by their rows,
    # and a key's existing ID elsewhere is not reused.
    df = spark.createDataFrame([("a", "P005"), ("b", None), ("a", None), ("b", None)], "key string, id string")
    out = continue_ids(df, "id", ["key"], "P", width=3)
    assert sorted(tuple(r) for r in out.collect()) == [("a", "P005"), ("a", "P006"), ("b", "P007"), ("b", "P007")]


def test_record_suffix_fixture(spark):
    df = spark.createDataFrame([("A", 1), ("B", 2), ("A", 3), ("A", 4)], "rid string, pos long")
    out = record_suffix(df, "rid", ["rid"], ["pos"], partitions=4)
    assert sorted((r["pos"], r["record_id"]) for r in out.collect()) == [
        (1, "A"), (2, "B"), (3, "A_Dx2"), (4, "A_Dx3")]


def test_number_within_groups(spark):
    df = spark.createDataFrame([("g", 3), ("g", 1), ("h", 2), (None, 5), (None, 4)], "g string, v long")
    out = number_within(df, ["g"], ["v"], "k", partitions=4)
    assert sorted((str(r["g"]), r["v"], r["k"]) for r in out.collect()) == [
        ("None", 4, 1), ("None", 5, 2), ("g", 1, 1), ("g", 3, 2), ("h", 2, 1)]


def test_numbered_rows_are_not_sorted_again_when_read(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("a", 2), (None, 3)], "sort_key string, v int")
    for out in (number_rows(df, ["sort_key"], "n"), rank_keys(df, ["sort_key"], "n")):
        plan = out._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Window" in line and "sort_key" in line]
    assert [r["n"] for r in number_rows(df, ["sort_key"], "n").orderBy("n").collect()] == [1, 2, 3, 4]


def test_rank_keys_nulls_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "k string")
    ranked = rank_keys(df, ["k"])
    assert sorted((str(r["k"]), r["key_rank"]) for r in ranked.collect()) == [
        ("None", 1), ("a", 2), ("b", 3)]


def test_forward_fill_across_ranges(spark):
    rows = [(i, "G" + str(i) if i % 7 == 0 else None) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "line int, g string")
    out = {r["line"]: r["filled"] for r in forward_fill(df, "g", "line", "filled", n_ranges=6).collect()}
    last = None
    for i, g in rows:
        last = g or last
        assert out[i] == last


def test_forward_fill_ranges_hold_equal_shares_of_clustered_lines(spark):
    lines = [*range(3000), 10**12, 10**15]
    df = spark.createDataFrame([(i, f"G{i}" if i in (5, 10**12) else None) for i in lines], "line long, g string")
    out = forward_fill(df, "g", "line", n_ranges=4)
    assert {r["line"]: r["g"] for r in out.collect()} == {i: None if i < 5 else "G5" if i < 10**12 else f"G{10**12}" for i in lines}


def test_collapse_events_fixture(spark):
    df = spark.createDataFrame([("r1", "I1", "Metastasis"), ("r1", "I1", "Death"), ("r3", "I3", "Death"),
                                ("r3", "I3", "Death"), ("r2", "I2", "Recurrence")], "rid string, k string, t string")
    out = sorted(tuple(r) for r in collapse_events(df, "k", "t", "Event, NOS").collect())
    assert out == [("r1", "I1", "Event, NOS"), ("r2", "I2", "Recurrence"), ("r3", "I3", "Event, NOS")]


def test_flag_repeated_counts_copies(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    assert sorted((r["k"], r["repeated"]) for r in flag_repeated(df, "k").collect()) == [
        ("a", True), ("a", True), ("b", False)]


def test_child_count_and_availability(spark):
    parent = spark.createDataFrame([("B1",), ("B2",), ("B3",), ("B1",)], "k string")
    specimens = spark.createDataFrame([("B1", "Yes"), ("B1", "Yes"), ("B2", "No"), ("B2", "Yes"), (None, "Yes")],
                                      "k string, flag string")
    images = spark.createDataFrame([("B1",), ("B1",), ("B2",), ("B3",), (None,)], "k string")
    counted = sorted(tuple(r) for r in attach_child_count(parent, images, "k").collect())
    assert counted == [("B1", "Yes", 2), ("B1", "Yes", 2), ("B2", "Yes", 1), ("B3", "Yes", 1)]
    avail = sorted((r["k"], str(r["pathimg"]), r["n_pathimg"]) for r in
                   attach_availability(parent, specimens, images, "k", "flag").collect())
    assert avail == [("B1", "Yes", 2), ("B1", "Yes", 2), ("B2", "No", 1), ("B2", "Yes", 1), ("B3", "None", None)]


def test_expand_children_product(spark):
    parent = spark.createDataFrame([("p1",), ("p2",), ("p3",)], "k string")
    first = spark.createDataFrame([("p1", "f1"), ("p1", "f2"), ("p2", "f3"), ("zz", "f9"), (None, "f0")], "k string, f string")
    second = spark.createDataFrame([("p1", "d1"), ("p1", "d2"), ("p1", "d3"), ("p3", "d4")], "k string, d string")
    out = expand_children(parent, "k", first, second)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"p1": 6, "p2": 1, "p3": 1}


def test_expand_children_pairs_large_keys_in_blocks(spark):
    parent = spark.createDataFrame([("big", 1), ("big", 1), ("wide", 2), ("small", 3), ("alone", 4), (None, 5)], "k string, p int")
    first = spark.createDataFrame([("big", i // 2) for i in range(23)] + [("small", 1), ("zz", 1), (None, 1)], "k string, f int")
    second = spark.createDataFrame([("big", i) for i in range(17)] + [("wide", i) for i in range(40)] + [("small", 1), (None, 1)], "k string, d int")
    whole, blocks = (sorted(map(tuple, expand_children(parent, "k", first, second, n).collect()), key=str) for n in (1000, 5))
    assert blocks == whole and len(whole) == 2 * 23 * 17 + 40 + 3


def test_keep_if_in_any_trims_both_sides(spark):
    images = spark.createDataFrame([(1, " I2"), (2, "Z9"), (3, None)], "id long, k string")
    a = spark.createDataFrame([("I2　",)], "k string")
    b = spark.createDataFrame([("I2",)], "k string")
    assert [r["id"] for r in keep_if_in_any(images, "k", [(a, "k"), (b, "k")]).collect()] == [1]


def test_checks_fixtures(spark):
    df = spark.createDataFrame([("Male", "P1", "x", 1.0, 2.0), ("male", "P1", "y", 2.0, 2.0),
                                (None, "P2", None, None, 2.0), (None, "P3", None, 3.0, None)],
                               "sex string, id string, rec string, later double, earlier double")
    assert [tuple(r) for r in check_codebook(df, SPEC).collect()] == [("sex", "male", 1)]
    many = check_one_to_many(df.select(F.col("id"), F.col("rec")), "id", "rec").collect()
    assert [(r["rec"], r["n_ids"]) for r in many] == [(None, 2)]
    assert [r["later"] for r in check_temporal(df, "later", "earlier", ["id"]).collect()] == [1.0]
    one_one = sorted((r["side"], r["value"], r["n_linked"]) for r in check_one_to_one(df, "id", "rec").collect())
    assert one_one == [("id", "P1", 2), ("rec", None, 2)]
    nn = check_not_null(df.withColumnRenamed("id", "id"), SPEC).collect()
    assert [(r["column_name"], r["n_null"], r["passed"]) for r in nn] == [("id", 0, True)]


def test_approx_profile_is_close_and_zero_for_empty(spark):
    rows = [("s1", f"v{i % 300}", None) for i in range(3000)] + [("s2", "a", None)]
    df = spark.createDataFrame(rows, "src string, v string, empty string")
    got = {(r["src"], r["column_name"]): (r["n_null"], r["approx_distinct"]) for r in approx_profile(df, "src").collect()}
    assert abs(got[("s1", "v")][1] - 300) <= 15 and got[("s1", "v")][0] == 0
    assert got[("s1", "empty")] == (3000, 0.0) and got[("s2", "v")] == (0, 1.0)


def test_connected_components_match_union_find(spark):
    random.seed(3)
    edges = [(f"n{random.randint(0, 60):02d}", f"n{random.randint(0, 60):02d}") for _ in range(50)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(20)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for n in list(parent):
        members.setdefault(find(n), []).append(n)
    expected = {n: min(group) for group in members.values() for n in group}
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == expected


def test_exclude_value_keeps_nulls_and_set_where(spark):
    from regweave.operators.columns import exclude_value, set_where
    df = spark.createDataFrame([("x",), (None,), ("x ",), ("y",)], "g string")
    assert sorted(str(r["g"]) for r in exclude_value(df, "g", "x").collect()) == ["None", "x ", "y"]
    out = set_where(df, F.col("g") == "y", "g", "z")
    assert sorted(str(r["g"]) for r in out.collect()) == ["None", "x", "x ", "z"]


def test_join_composite_rejects_overlapping_columns(spark):
    from regweave.operators.relate import join_composite
    a = spark.createDataFrame([("r", "k", "e1")], "rid string, key string, event_type string")
    b = spark.createDataFrame([("r", "k", "e2")], "rid string, key string, event_type string")
    with pytest.raises(ValueError, match="event_type"):
        join_composite(a, b, ["rid", "key"])
    assert join_composite(a, b.withColumnRenamed("event_type", "t"), ["rid", "key"]).first()["t"] == "e2"


def test_number_rows_orders_timestamp_and_date_keys_across_buckets(spark):
    import datetime as dt
    random.seed(11)
    base = dt.datetime(2020, 1, 1)
    rows = [(base + dt.timedelta(hours=random.randint(-5000, 5000)) if random.random() > 0.1 else None,
             dt.date(2020, 1, 1) + dt.timedelta(days=random.randint(0, 9))) for _ in range(120)]
    df = spark.createDataFrame(rows, "t timestamp, d date").repartition(5)
    out = number_rows(df, ["t", "d"], "n", partitions=5)
    ordered = [(r["t"], r["d"]) for r in sorted(out.collect(), key=lambda r: r["n"])]
    expected = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or base), r[1]))
    assert ordered == expected and sorted(r["n"] for r in out.collect()) == list(range(1, 121))


def test_only_shared_values_link_nodes(spark):
    rows = [("a", "x"), ("b", "x"), ("c", "x"), ("c", "x"), ("c", "y"), ("d", "y"), ("e", "alone"), ("f", None), ("g", None)]
    links = shared_value_links(spark.createDataFrame(rows, "node string, value string"))
    assert sorted(tuple(r) for r in links.collect()) == [("b", "a"), ("c", "a"), ("d", "c")]
