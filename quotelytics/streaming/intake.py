"""Ingestion streams: page archiving, the relay between topics, and message decoding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.operators import envelopes, pages
from quotelytics.operators.envelopes import ORIGIN_COLUMNS
from quotelytics.rules import BY_NAME, AlertScope
from quotelytics.session import cached, narrowed_shuffles
from quotelytics.sources import archive, folders
from quotelytics.sources.tables import BatchTable, Table, schema_of
from quotelytics.sources.topics import FolderTopic, Topic
from quotelytics.streaming.app import StreamApp
from quotelytics.streaming.carried import StateTables, StateSpec
from quotelytics.streaming.ordered import get_task_count
from quotelytics.streaming.repeats import deduplicate_by_origin

_ROUNDS_PER_PART = 64


def decode(
    app: StreamApp, messages: DataFrame, scope: AlertScope = BY_NAME
) -> DataFrame:
    """Return the stream of valid quotes and start a query that quarantines invalid messages."""
    app.append(
        envelopes.find_invalid_messages(messages, scope.needed), "rejected_messages"
    )
    return envelopes.valid_quotes(envelopes.validate_messages(messages, scope.needed))


def decode_once(
    app: StreamApp, messages: DataFrame, scope: AlertScope = BY_NAME
) -> DataFrame:
    """Like :func:`decode`, but parse in a single query whose output several jobs can share."""
    validated = envelopes.validate_messages(messages, scope.needed)
    decoded_topic = FolderTopic(
        app.path("decoded_quotes"), schema_of(envelopes.valid_quotes(validated))
    )
    rejects = app.batch_table(
        "invalid_messages", schema_of(envelopes.get_rejected_messages(validated))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), narrowed_shuffles(
            batch.sparkSession, get_task_count(batch.count())
        ):
            rejects.write(envelopes.get_rejected_messages(batch), batch_id)
            decoded_topic.load(
                envelopes.valid_quotes(batch), f"batch-{batch_id}", min_triggers=1
            )

    value_if_invalid = F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    app.on_each_batch(
        validated.withColumn("msg_value", value_if_invalid).drop("line"),
        "decode",
        write_batch,
    )
    app.settle()
    return decoded_topic.read_stream(app.spark)


def start_quote_table(app: StreamApp, quotes: DataFrame) -> Table:
    """Append decoded quotes to a typed table partitioned by trade date."""
    return app.append(
        quotes.drop("partition_id", "record_ts"), "quotes", partition_by="trade_date"
    )


def start_page_archive(
    app: StreamApp, raw_pages: DataFrame, archive_dir: str
) -> BatchTable:
    """Archive responses incrementally, producing the same files as a full batch ingest.

    Pages may be out of order, duplicated or arbitrarily late: each batch rewrites the snapshots of
    the affected rounds. Snapshot lines do not record their source page, so the extracted quotes
    are also kept as state in the checkpoint. Returns the table of rejected pages.
    """
    parsed = pages.parse_pages(raw_pages)
    rejects = app.batch_table(
        "rejected_pages", schema_of(pages.get_rejected_pages(parsed))
    )
    partition_key = F.concat_ws(
        "_", "trade_date", F.floor(F.col("round_no") / _ROUNDS_PER_PART)
    )
    state_spec = StateSpec(
        "listings", schema_of(pages.extract_quotes(parsed)), partition_key
    )
    state_tables = StateTables(f"{app.checkpoint('archive')}/carried")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            rejects.write(pages.get_rejected_pages(batch), batch_id)
            new_quotes = pages.extract_quotes(batch)
            partitions = state_spec.parts_of(new_quotes)
            previous_quotes = state_tables.recall(
                batch.sparkSession, state_spec, partitions, batch_id
            )
            merged = pages.deduplicate_round_quotes(
                new_quotes.unionByName(previous_quotes)
            )
            stored = state_tables.save(merged, state_spec, partitions, batch_id)
            affected_rounds = new_quotes.select(*pages.ROUND_KEY).distinct()
            archive.write_snapshots(
                stored.join(affected_rounds, affected_rounds.columns, "left_semi"),
                archive_dir,
            )

    folders.create(app.spark, archive_dir)
    app.on_each_batch(parsed, "archive", write_batch)
    return rejects


def start_relay(app: StreamApp, records: DataFrame, topic: Topic) -> None:
    """Wrap each raw record in an envelope and send it to ``topic`` once, even if it is reread.

    Records that are not UTF-8 are quarantined. Payloads bypass the stateful deduplication, which
    emits a null-valued marker row for each new origin. Markers are unioned with the envelopes.
    """

    def send_batch(batch: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so it has the same lifetime as the batch ids.
        query_id = app.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        deduplicated = batch.groupBy(*ORIGIN_COLUMNS).agg(
            *(
                F.min(column).alias(column)
                for column in ("source_time_us", "msg_key", "msg_value")
            ),
            F.bool_or(F.col("msg_value").isNull()).alias("is_new"),
        )
        with cached(deduplicated.where("is_new").drop("is_new")) as new_messages:
            # Force evaluation so that state is committed even if the topic already has this batch.
            new_messages.count()
            topic.send(
                new_messages,
                ["source_time_us", *ORIGIN_COLUMNS],
                delivery=f"relay-{query_id}-{batch_id}",
            )

    app.append(envelopes.undecodable_records(records), "undecodable_records")
    wrapped = envelopes.wrap_records(records)
    new_origins = deduplicate_by_origin(
        wrapped.select(*ORIGIN_COLUMNS, "source_time_us"), arrival="source_time_us"
    )
    app.on_each_batch(
        wrapped.unionByName(new_origins, allowMissingColumns=True), "relay", send_batch
    )


def start_deduplication(app: StreamApp, messages: DataFrame) -> Table:
    """Write the first envelope of each raw record, plus all messages without an origin."""
    unwrapped = envelopes.unwrap(messages, with_origin=True).select(
        "msg_offset", *ORIGIN_COLUMNS, "msg_value"
    )
    return app.append(
        deduplicate_by_origin(unwrapped, arrival="msg_offset"), "unique_messages"
    )
