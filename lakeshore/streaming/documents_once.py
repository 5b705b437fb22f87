"""Order documents streamed into a table that holds each of them once.

A document is known by a digest of all its values but the file and time of its arrival.
Spark's state store keeps the digests seen so far, each under a key of its own, so a batch
costs as much as its own documents, however late a document comes again. Each batch writes a
folder of its own: a batch that runs again replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.session import avoid_union_partition_zip, state_settings

ARRIVAL = ["received_at", "source_file"]


def with_first_sightings(docs: DataFrame) -> DataFrame:
    """The stream's documents with their ``digest``, and one row without document for each digest
    that comes for the first time."""
    values = [c for c in docs.columns if c not in ARRIVAL]
    keyed = docs.select(F.sha2(F.to_json(F.struct(*values)), 256).alias("digest"), F.struct(*values, "received_at").alias("doc"))
    first = keyed.select("digest").dropDuplicates(["digest"])
    return keyed.unionByName(first, allowMissingColumns=True)


def start_documents_once(docs: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append the documents that aren't in ``table`` yet, from all files since the last start.

    ``docs`` has ``received_at``; of equal documents in one batch, the earliest is kept."""
    avoid_union_partition_zip(docs.sparkSession)

    def sink(batch: DataFrame, batch_id: int) -> None:
        found = batch.groupBy("digest").agg(F.min_by("doc", "doc.received_at").alias("doc"), F.count_if(F.col("doc").isNull()).alias("new"))
        found.where("new > 0").select("doc.*").write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = with_first_sightings(docs).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    with state_settings(docs.sparkSession):
        return writer.trigger(availableNow=True).start()


def read_documents(spark: SparkSession, table: str) -> DataFrame:
    """The documents so far."""
    return spark.read.parquet(table).drop("batch")
