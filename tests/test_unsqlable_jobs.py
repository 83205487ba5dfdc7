"""Jobs that SQL cannot state simply, checked against brute force on the smallest tables."""

from collections import defaultdict

from pyspark.sql import functions as F

from regweave.jobs import registry


def test_identity_clusters_match_union_find(spark, sf0001):
    root = str(sf0001)
    reg = registry.merged_registry(spark, root).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for r in reg:
        tokens = []
        if r.system_patient_id is not None:
            tokens.append(("S", r.system_patient_id))
        if r.patient_record_id is not None:
            tokens.append(("R", r.patient_record_id))
        if r.source_project_patient_id is not None:
            tokens.append(("K", r.source_project, r.source_project_patient_id))
        for t in tokens:
            find(t)
        for t in tokens[1:]:
            union(tokens[0], t)
    groups = defaultdict(set)
    for r in reg:
        if r.system_patient_id is not None:
            groups[find(("S", r.system_patient_id))].add(r.system_patient_id)
    expected = {sid: (min(ids), len(ids)) for ids in groups.values() for sid in ids}
    got = {r.system_patient_id: (r.cluster_id, r.n_ids) for r in registry.identity_clusters(spark, root).collect()}
    assert got == expected


def test_column_profile_within_five_percent(spark, sf0001):
    root = str(sf0001)
    reg = registry.merged_registry(spark, root)
    got = {(r.source_project, r.column_name): (r.n_null, r.approx_distinct)
           for r in registry.column_profile(spark, root).collect()}
    for c in reg.columns:
        if c == "source_project":
            continue
        exact = {r[0]: (r[1], r[2]) for r in reg.groupBy("source_project").agg(
            F.count_if(F.col(c).isNull()), F.count_distinct(c)).collect()}
        for project, (n_null, n_distinct) in exact.items():
            est_null, est = got[(project, c)]
            assert est_null == n_null
            assert (est == 0) == (n_distinct == 0)
            assert abs(est - n_distinct) <= 0.05 * n_distinct
