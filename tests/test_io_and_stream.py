"""Round trips through CSV and snapshots, restartable streaming counts, and plan properties."""

import datetime as dt
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from regweave.jobs import registry, sources
from regweave.streaming.image_counts import compact_image_counts, read_image_counts, start_image_counts


def test_stream_restart_neither_loses_nor_double_counts(spark, sf0001):
    work = Path(tempfile.mkdtemp(prefix="regweave-stream-"))
    manifest = spark.read.parquet(str(sf0001 / "pathology_image.parquet"))
    cut = manifest.approxQuantile("image_id", [0.5], 0.0)[0]
    # The lower half of the manifest arrives in the first file, the rest after the restart.
    first, second = manifest.filter(F.col("image_id") <= cut), manifest.filter(F.col("image_id") > cut)
    first.coalesce(1).write.parquet(str(work / "in" / "a"))
    files = list((work / "in" / "a").glob("*.parquet"))
    inbox = work / "inbox"
    inbox.mkdir()
    files[0].rename(inbox / "part-a.parquet")
    q = start_image_counts(spark, str(inbox), str(work / "result"), str(work / "ckpt"))
    q.awaitTermination()
    second.coalesce(1).write.parquet(str(work / "in" / "b"))
    list((work / "in" / "b").glob("*.parquet"))[0].rename(inbox / "part-b.parquet")
    q = start_image_counts(spark, str(inbox), str(work / "result"), str(work / "ckpt"))
    q.awaitTermination()
    got = read_image_counts(spark, str(work / "result"))
    from regweave.streaming.image_counts import image_counts
    expected = image_counts(manifest)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    compacted = compact_image_counts(spark, str(work / "result"), str(work / "compacted"))
    assert sorted(map(tuple, compacted.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    shutil.rmtree(work)


def test_stream_reads_a_manifest_stored_as_a_folder(spark, sf0001):
    from regweave.streaming.image_counts import image_counts, image_counts_from_folder
    root = Path(tempfile.mkdtemp(prefix="regweave-stream-"))
    manifest = spark.read.parquet(str(sf0001 / "pathology_image.parquet"))
    manifest.repartition(3).write.parquet(str(root / "pathology_image.parquet"))
    manifest.limit(1).write.parquet(str(root / "other.parquet"))
    got = image_counts_from_folder(spark, str(root))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, image_counts(manifest).collect()), key=str)
    shutil.rmtree(root)


def test_registry_plan_has_no_python_udfs(spark, sf0001):
    plan = registry.merged_registry(spark, str(sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_source_scans_prune_columns(spark, sf0001):
    plan = sources.osteosarcoma_rows(spark, str(sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "data_source" not in plan.split("ReadSchema")[1].split("\n")[0]
