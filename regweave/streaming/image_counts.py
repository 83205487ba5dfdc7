"""Per-patient pathology image counts kept current while manifest rows keep arriving.

The manifest is read as a file stream. A stateful aggregation keeps, per collection and patient
key, the image count, first and last scan time and total bytes; there is no watermark, so rows
loaded long after their scan still count. Each micro-batch emits the keys it changed, and
``foreachBatch`` writes them under their batch ID into an upsert log, replacing any earlier
attempt of the same batch. Reading the table keeps each key's latest row. Progress and state
live in the checkpoint folder, so a restart resumes where it stopped without losing or
counting rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.functions.text import strip
from regweave.session import scratch_folder

KEYS = ["collection", "patient_key"]


def patient_key(collection: str = "collection") -> F.Column:
    """The owner key: the record ID for core images, the trimmed cohort key for cohort images."""
    c = F.col(collection)
    return (F.when(c == "core", F.col("patient_record_id"))
            .when(c == "rms", strip("patient_usi")))


def image_counts(manifest: DataFrame) -> DataFrame:
    """Aggregate manifest rows (batch or stream) to one row per collection and patient key."""
    keyed = manifest.select("collection", patient_key().alias("patient_key"), "scanned_at", "file_size_bytes")
    return (keyed.filter(F.col("patient_key").isNotNull())
            .groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("n_images"), F.min("scanned_at").alias("first_scanned_at"),
                 F.max("scanned_at").alias("last_scanned_at"), F.sum("file_size_bytes").alias("total_bytes")))


def _upsert_batch(result_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(result_path))
    return write


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_image_counts(spark: SparkSession, manifest_folder: str, result_path: str, checkpoint_path: str,
                       file_glob: str = "*.parquet", files_per_batch: int = 100, available_now: bool = True):
    """Start the streaming count over Parquet manifests arriving in ``manifest_folder``.

    ``file_glob`` picks manifests by name; each is a file or a table folder of part files.

    One row of state is kept per collection and patient; unless the session names a state store,
    the RocksDB store is used so that state lives off the JVM heap and checkpoints incrementally.
    """
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)
    manifests = f"{manifest_folder.rstrip('/')}/{file_glob}"
    schema = spark.read.parquet(manifests).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(manifests)
    writer = (image_counts(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(_upsert_batch(result_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_image_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The current counts: each key's row from its latest batch."""
    log = spark.read.parquet(result_path)
    latest = log.groupBy(*KEYS).agg(F.max_by(F.struct("n_images", "first_scanned_at", "last_scanned_at",
                                                      "total_bytes"), "batch_id").alias("r"))
    return latest.select(*KEYS, "r.n_images", "r.first_scanned_at", "r.last_scanned_at", "r.total_bytes")


def compact_image_counts(spark: SparkSession, result_path: str, compacted_path: str) -> DataFrame:
    """Write the current counts (latest row per key) as a plain table at ``compacted_path``.

    Run between stream restarts to keep the upsert log short for readers; the log itself is
    left untouched, so the stream keeps writing to it.
    """
    read_image_counts(spark, result_path).write.mode("overwrite").parquet(compacted_path)
    return spark.read.parquet(compacted_path)


def image_counts_from_folder(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the manifest file of ``root`` into a fresh result table and read it."""
    out = scratch_folder(spark, "image-counts")
    query = start_image_counts(spark, root, f"{out}/result", f"{out}/checkpoint", file_glob="pathology_image*.parquet")
    query.awaitTermination()
    return read_image_counts(spark, f"{out}/result")


# Reference SQL (DuckDB): the same counts over the whole manifest at once.
IMAGE_COUNTS_SQL = """
WITH k AS (SELECT collection, CASE WHEN collection = 'core' THEN patient_record_id
                                   WHEN collection = 'rms' THEN trim(patient_usi, chr(9) || chr(10) || chr(11) || chr(12)
                                     || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133)
                                     || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
                                     || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201)
                                     || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))
                              END AS patient_key, scanned_at, file_size_bytes FROM pathology_image)
SELECT collection, patient_key, count(*) AS n_images, min(scanned_at) AS first_scanned_at,
  max(scanned_at) AS last_scanned_at, sum(file_size_bytes) AS total_bytes
FROM k WHERE patient_key IS NOT NULL GROUP BY 1, 2
"""
