"""Structured Streaming ingest: dropped export files merged into the store batch by batch.

Every micro-batch is merged with `Store.merge_raw` under a load id derived from the stream
and the batch id. A batch that is run again after a failure or restart finds its rows stored, and
rows that were stored earlier are not added twice, so the stored table is exact for any batch split.
There is no watermark: exports can be years late, and every play is merged whatever its age.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.plans.ingest import LIBRARY_TABLES
from encore.sources.exports import fields_in_files
from encore.sources.store import Store

BatchHook = Callable[[DataFrame, str], None]


def file_stream(spark: SparkSession, landing: str, schema: T.StructType, fmt: str = "json",
                glob: str | None = None, max_files_per_trigger: int | None = None,
                archive_dir: str | None = None, multi_line: bool = False,
                fields: Mapping[str, str] | None = None) -> DataFrame:
    """Files dropped into `landing`, each consumed once; consumed files move to `archive_dir`.

    `fields` maps a column to the files' field where the two are named differently.
    """
    reader = spark.readStream.schema(fields_in_files(schema, fields)).format(fmt)
    if fmt == "json":
        reader = reader.option("multiLine", multi_line).option("mode", "FAILFAST")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(landing).toDF(*schema.fieldNames())


def batch_load_id(checkpoint: str, batch_id: int) -> str:
    """Load id of one micro-batch: stable across restarts of the same checkpoint."""
    return f"stream-{hashlib.sha1(checkpoint.encode()).hexdigest()[:10]}-{batch_id:012d}"


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
         available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def consume_landing(spark: SparkSession, landing: str, start: Callable[[], StreamingQuery]) -> None:
    """Run a stream over all files of `landing`, then have it archive the last of them too.

    `start` starts an available-now stream over `landing` whose files are archived. Spark moves a
    batch's files away when the next batch begins, so the last batch needs one more: an empty file is
    added and the stream runs again. Only that file stays, until the next run.
    """
    start().awaitTermination()
    last = spark._jvm.org.apache.hadoop.fs.Path(landing, f"closing-{uuid.uuid4().hex}.json")
    last.getFileSystem(spark._jsc.hadoopConfiguration()).create(last).close()
    start().awaitTermination()


def start_incremental_ingest(stream: DataFrame, store: Store, checkpoint: str,
                             table: str = schemas.EXTENDED_TABLE, schema: T.StructType = schemas.RAW_PLAYS,
                             on_batch: BatchHook | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of `stream` into raw table `table`, with one audit event per batch.

    `on_batch` receives the rows the batch added (and its load id), for incremental results.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        load_id = batch_load_id(checkpoint, batch_id)
        state, appended = store.merge_raw(table, batch, schema, load_id)
        n_row, n_col = store.shape(table, schema)
        if on_batch:
            on_batch(appended, load_id)
        store.record(load_id, table, schemas.STATUS_SUCCESS, state, n_row=n_row, n_col=n_col)
    return _run(stream, checkpoint, handle, available_now)


def start_library_ingest(stream: DataFrame, store: Store, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Merge the entries of each micro-batch of library documents into the three library tables."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        load_id = batch_load_id(checkpoint, batch_id)
        docs = batch.persist()
        try:
            for table, (entries, schema) in LIBRARY_TABLES.items():
                state, _ = store.merge_raw(table, entries(docs), schema, load_id)
                n_row, n_col = store.shape(table, schema)
                store.record(load_id, table, schemas.STATUS_SUCCESS, state, n_row=n_row, n_col=n_col)
        finally:
            docs.unpersist()
    return _run(stream, checkpoint, handle, available_now)
