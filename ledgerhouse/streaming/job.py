"""Shared streaming job support: file ingestion, checkpointing and table replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerhouse.sinks.folders import replace_folder
from ledgerhouse.storage import Storage
from ledgerhouse.workspace import new_folder


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from an input directory.

    Output and checkpoints are stored under ``location``. After a crash, Spark retries the
    uncommitted micro-batch with the same ID, so ``store`` must be idempotent.
    """

    input_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to ``store``."""
        return stream_df

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current output."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        max_files_per_batch: int = 10_000,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists.

        Triggers every ``interval`` if set; otherwise processes all available files and stops.
        Stateful jobs permanently keep the ``spark.sql.shuffle.partitions`` of their first run.
        """
        reader = self.spark.readStream.schema(self.input_schema).options(
            maxFilesPerTrigger=max_files_per_batch, recursiveFileLookup=True
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/progress")
            .trigger(**trigger)
            .foreachBatch(self.store)
            .start()
        )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a reused micro-batch to avoid expensive or stateful recomputation."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def replay(
    df: DataFrame, job: StreamJob, num_chunks: int = 3, seed: int = 0
) -> DataFrame:
    """Replay a static table through a new streaming job and return the job's output.

    Rows are unchanged but split into random chunks to simulate late data, duplicates across batches
    and interleaved deliveries. The job stops after the first chunk and resumes from its checkpoint
    to process the rest.
    """
    temp_dir = new_folder(job.spark, "outbox")
    input_dir = new_folder(job.spark, "inbox")
    input_df = df.select(*StructType.fromDDL(job.input_schema).names)
    replace_folder(
        input_df.withColumn("piece", F.floor(F.rand(seed) * num_chunks)),
        temp_dir,
        ["piece"],
    )

    storage = Storage(job.spark, input_dir)
    storage.make_folder(input_dir)
    chunk_dirs = storage.glob(f"{temp_dir}/piece=*")
    for chunk_no, chunk_dir in enumerate(chunk_dirs, 1):
        file_count = len(storage.glob(f"{chunk_dir}/part-*"))
        storage.move(chunk_dir, f"{input_dir}/{chunk_no}")
        if chunk_no in (1, len(chunk_dirs)):
            job.start(input_dir, max_files_per_batch=file_count).awaitTermination()
    return job.read()
