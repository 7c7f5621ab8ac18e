"""Continuous scoring of the request log, with a quarantine for rejected requests.

Requests arrive as files in a landing folder.  The stream validates every body with the
same expression as the batch job, drops repeated deliveries of a request id with
Spark's stateful deduplication, and scores accepted requests with the Production model
compiled once into a column expression before the stream starts.

No watermark applies: a request may arrive any time after it was made and is still
answered, once.  The state therefore keeps every request id seen, and nothing else of the
request; sessions from ``build_session`` hold it in RocksDB, on disk instead of the heap.

Each micro-batch writes its scores and its rejected requests to folders named after the
batch id, overwriting them, so a batch replayed after a restart rewrites the same rows:
with the checkpointed offsets and deduplication state every request is answered exactly
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskflow.operators import trees as TR
from riskflow.operators.requests import validate_requests
from riskflow.sources.tables import SCHEMAS


def start_scoring(spark: SparkSession, source_dir: str, ens: TR.TreeEnsemble, output_dir: str,
                  checkpoint_dir: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Start the scoring stream; scores go to ``output_dir/scores``, rejects to ``quarantine``."""
    reader = spark.readStream.schema(SCHEMAS["score_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.parquet(source_dir).dropDuplicates(["request_id"])
    checked = validate_requests(raw, len(ens.feature_names))
    value_of = TR.vector_by_position(ens, "features")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid = batch.where(F.col("reason").isNull())
        scored = TR.score(valid, ens, value_of=value_of, keep=["request_id", "client_id"])
        scored.select("request_id", "client_id", "probability", "decision", "threshold") \
            .write.mode("overwrite").parquet(f"{output_dir}/scores/batch={batch_id}")
        batch.where(F.col("reason").isNotNull()).select("request_id", "received_at", "body",
                                                         "reason") \
            .write.mode("overwrite").parquet(f"{output_dir}/quarantine/batch={batch_id}")
        batch.unpersist()

    writer = (checked.writeStream.outputMode("append").foreachBatch(handle)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def batch_latency(spark: SparkSession, runs: list[StreamingQuery]) -> DataFrame:
    """Latency and throughput of the batches that ``runs`` of the stream have answered.

    One row per batch, from the progress events that Spark keeps with each run (by default the
    last hundred, see ``spark.sql.streaming.numRecentProgressUpdates``): ``batch_id``,
    ``started_at``, ``n_requests`` read, ``seconds`` until their answers were stored, the part
    of them spent in ``answering_seconds``, and ``requests_per_second``.
    """
    rows = [(p.batchId, p.timestamp, p.numInputRows, p.durationMs["triggerExecution"] / 1000,
             p.durationMs["addBatch"] / 1000)
            for run in runs for p in run.recentProgress if "addBatch" in p.durationMs]
    listed = spark.createDataFrame(rows, "batch_id long, started_at string, n_requests long, seconds double, "
                                         "answering_seconds double")
    return (listed.withColumn("started_at", F.to_timestamp("started_at"))
            .withColumn("requests_per_second", F.try_divide("n_requests", "seconds")))


def read_output(spark: SparkSession, output_dir: str, name: str = "scores") -> DataFrame:
    """All rows written so far to ``scores`` or ``quarantine``."""
    return spark.read.option("basePath", f"{output_dir}/{name}").parquet(
        f"{output_dir}/{name}/batch=*").drop("batch")
