"""Streaming jobs for the photo service: publishers append to a landing table, and workers consume it."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.streaming import StreamingQuery

from citeplate import schemas
from citeplate.functions.reports import DEFAULT_THRESHOLD
from citeplate.photos import recognition
from citeplate.photos.direct_sender import DirectSender
from citeplate.photos.recognizers import DEFAULT_RECOGNIZER, Recognizer
from citeplate.photos.uploads import (
    FIRST_DIRECT_SEQ,
    build_upload_messages,
    reads_photos,
    build_receipts,
    get_rejected_uploads,
)
from citeplate.sources.filesystem import make_folder
from citeplate.sources.sinks import append_once
from citeplate.sources.tables import stream_table
from citeplate.streaming import results
from citeplate.streaming.runner import (
    MicroBatch,
    start_append_query,
    for_each_batch,
    on_each_trigger,
    await_queries,
)


@reads_photos
def stream_upload_publish(
    spark: SparkSession,
    uploads: str,
    landing: str,
    store: str,
    restart: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Filter incoming uploads by file extension, sanitize their names, hash them and append them to a landing table.

    Under ``store``, rejected uploads go to ``rejected`` and one JSON line per message goes to ``receipts``.
    Receipts are built from the landing table, so none is issued before its message is committed.
    """
    make_folder(spark, landing)
    upload_stream = stream_table(spark, uploads, schemas.UPLOADS_SCHEMA)
    seq_error = raise_error(
        f"an upload's seq must be below {FIRST_DIRECT_SEQ}, where the direct sender's numbers begin"
    )
    seq = when(col("seq") >= FIRST_DIRECT_SEQ, seq_error).otherwise(col("seq"))

    def publish_batch(batch: MicroBatch) -> None:
        published = append_once(batch.rows, landing, batch.name)
        append_once(build_receipts(published), f"{store}/receipts", batch.name, "text")

    return [
        for_each_batch(
            build_upload_messages(upload_stream).withColumn("seq", seq),
            publish_batch,
            f"{restart}/landing",
            interval,
        ),
        start_append_query(
            get_rejected_uploads(upload_stream),
            f"{store}/rejected",
            f"{restart}/rejected",
            interval,
        ),
    ]


def stream_folder_publish(
    spark: SparkSession,
    folder: str,
    landing: str,
    restart: str,
    interval: str | None = None,
    unfinished: str | None = None,
) -> list[StreamingQuery]:
    """Append each new file in ``folder`` to a landing table exactly once, without validating names or content.

    Producers should move each file into the directory only once it is fully written. If they write there
    under temporary names instead, pass a regex matching those names as ``unfinished``. Files excluded by
    this pattern are listed in the landing table's ``_sender/skipped``.
    """
    make_folder(spark, landing)
    sender = DirectSender(spark, landing)
    return [
        on_each_trigger(
            spark, lambda: sender.publish_new(folder, unfinished), restart, interval
        )
    ]


@reads_photos
def stream_photo_worker(
    spark: SparkSession,
    landing: str,
    store: str,
    restart: str,
    recognizer: Recognizer = DEFAULT_RECOGNIZER,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
    more_formats: bool = False,
    log: str | None = None,
) -> list[StreamingQuery]:
    """Run recognition and geotagging on each published photo, log the result, and store deduplicated sightings.

    Sightings are derived from the log, so photos that are already logged aren't reprocessed after a restart.
    The log is written under ``log`` if given, otherwise under ``store``. With ``more_formats``, TIFF, BMP and
    JPEG 2000 files are also passed to the recognizer. If the recognizer fails to start, the worker stops
    without committing its batch. Any number of workers can consume the same landing table, each with its
    own store and checkpoint directory.
    """
    messages = stream_table(spark, landing, schemas.MESSAGES_SCHEMA)
    log_table = results.worker_log(spark, log or store)

    def process_batch(batch: MicroBatch) -> None:
        batch.merge_once(log_table, batch.rows)
        results.merge_new_sightings(spark, store, log_table)

    log_entries = recognition.build_log_entries(
        messages, recognizer, threshold, more_formats
    )
    return [for_each_batch(log_entries, process_batch, restart, interval)]


def stream_photo_service(
    spark: SparkSession,
    uploads: str,
    folder: str,
    landing: str,
    store: str,
    restart: str,
    recognizer: Recognizer = DEFAULT_RECOGNIZER,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
    more_formats: bool = False,
) -> list[StreamingQuery]:
    """Run the full service: the upload and folder publishers write to one landing table, consumed by one worker."""
    publisher_queries = [
        *stream_upload_publish(
            spark, uploads, landing, store, f"{restart}/web", interval
        ),
        *stream_folder_publish(spark, folder, landing, f"{restart}/folder", interval),
    ]
    if interval is None:
        await_queries(publisher_queries)
    worker_args = recognizer, threshold, interval, more_formats
    return [
        *publisher_queries,
        *stream_photo_worker(spark, landing, store, f"{restart}/worker", *worker_args),
    ]
