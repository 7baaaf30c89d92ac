"""Serialize and parse the quote topic's JSON envelopes, for both batch and streaming DataFrames."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.clock import trade_date
from quotelytics.functions.evaluation import with_columns_evaluated_once
from quotelytics.functions.text import (
    is_utf8,
    get_json_field,
    to_json_object,
    with_parsed_json,
)
from quotelytics.operators.lines import filter_valid, parse_lines, filter_rejected
from quotelytics.schema import QUOTE_FIELDS

# All quotes share this message key, so they go to one partition and stay totally ordered.
MESSAGE_KEY = "key"

# Columns that identify the source record of a relayed envelope.
ORIGIN_COLUMNS = ("source_topic", "source_partition", "source_offset")

# Matches an envelope in the relay's or publisher's format that holds a complete, unquoted line.
_INTEGER_PATTERN = r" ?(?:0|[1-9]\d{0,17})"
_TEXT_PATTERN = r'(?:[^,"\\\x00-\x1f]|\\u[1-9a-cef][0-9a-f]{3}){1,200}+'
_VALID_ENVELOPE_PATTERN = (
    rf'\A\{{(?:"topic": ?"[\w.-]{{0,249}}+", ?"partition":{_INTEGER_PATTERN}, ?"offset":{_INTEGER_PATTERN}, ?)?'
    rf'"value": ?"(?:{_TEXT_PATTERN},){{2}}\d{{1,15}}(?:\.\d{{1,20}})?(?:,{_TEXT_PATTERN}){{9}},[1-9]\d{{0,9}}'
    r'(?:\\n)?"\}\z'
)


def decode_raw_records(records: DataFrame) -> DataFrame:
    """Return the raw records that are valid UTF-8, with the decoded payload as ``line``."""
    payload = F.col("msg_value")
    return records.where(is_utf8(payload)).withColumn("line", payload.cast("string"))


def undecodable_records(records: DataFrame) -> DataFrame:
    """Return exactly the raw records that :func:`decode_raw_records` filters out."""
    return records.where(~is_utf8(F.col("msg_value")))


def wrap_records(records: DataFrame) -> DataFrame:
    """Wrap each decodable raw record in an envelope with its source topic, partition and offset."""
    envelope = to_json_object(
        "topic",
        F.col("partition_id").alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.col("line").alias("value"),
    )
    return decode_raw_records(records).select(
        F.col("topic").alias("source_topic"),
        F.col("partition_id").alias("source_partition"),
        F.col("msg_offset").alias("source_offset"),
        F.unix_micros("record_ts").alias("source_time_us"),
        F.lit(MESSAGE_KEY).alias("msg_key"),
        envelope.alias("msg_value"),
    )


def wrap_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with an envelope that contains the line and a trailing newline."""
    envelope = to_json_object(F.concat("line", F.lit("\n")).alias("value"))
    return lines.withColumns(
        {"msg_key": F.lit(MESSAGE_KEY), "msg_value": envelope}
    ).drop("line")


def unwrap(messages: DataFrame, *, with_origin: bool = False) -> DataFrame:
    """Parse envelopes, adding ``is_envelope``, ``line`` and optionally the origin columns.

    The origin columns are all null unless the envelope has a topic, a partition and an offset.
    """
    document = F.col("_document")
    parsed = with_parsed_json(messages, "_document", F.col("msg_value")).withColumns(
        {
            "is_envelope": document.isNotNull() & F.col("msg_value").rlike(r"\A\s*\{"),
            "line": get_json_field(document, "value", "string"),
        }
    )
    if with_origin:
        parsed = with_columns_evaluated_once(
            parsed,
            source_topic=get_json_field(document, "topic", "string"),
            source_partition=get_json_field(document, "partition", "bigint").try_cast(
                "int"
            ),
            source_offset=get_json_field(document, "offset", "bigint"),
        )
        topic, partition, offset = map(F.col, ORIGIN_COLUMNS)
        has_origin = topic.isNotNull() & partition.isNotNull() & offset.isNotNull()
        parsed = parsed.withColumns(
            {name: F.when(has_origin, F.col(name)) for name in ORIGIN_COLUMNS}
        )
    return parsed.drop("_document")


def validate_messages(
    messages: DataFrame, required: tuple[str, ...] = QUOTE_FIELDS
) -> DataFrame:
    """Add each message's typed quote fields and a rejection ``reason``, which is null if valid."""
    return parse_lines(unwrap(messages), required)


def valid_quotes(validated: DataFrame) -> DataFrame:
    """Return the valid messages as typed quotes with their partition, offset and broker timestamp.

    A non-numeric amount defaults to 0.
    """
    day = trade_date(F.col("epoch_s")).alias("trade_date")
    quotes = filter_valid(validated).select(
        "partition_id", "msg_offset", "record_ts", day, *QUOTE_FIELDS
    )
    return quotes.withColumn("amount", F.coalesce("amount", F.lit(0.0)))


def decode(messages: DataFrame) -> DataFrame:
    """Decode messages into typed quotes, discarding invalid messages."""
    return valid_quotes(validate_messages(messages))


def require_single_partition(partitions: Collection[int]) -> None:
    """Raise if quotes span multiple partitions, as offsets are unique and ordered only in one."""
    if len(partitions) > 1:
        raise ValueError(
            f"quotes come from the partitions {sorted(partitions)}, but this job follows the "
            "offsets of one; send them under one key, or run a job for each partition"
        )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return exactly the messages that :func:`valid_quotes` filters out, with rejection reasons."""
    reason = F.when(F.col("is_envelope"), F.col("reason")).otherwise("no_envelope")
    return filter_rejected(validated).select(
        "msg_offset", reason.alias("reason"), "msg_value"
    )


def find_invalid_messages(
    messages: DataFrame, required: tuple[str, ...] = QUOTE_FIELDS
) -> DataFrame:
    """Validate raw messages and return the rejects, as in :func:`get_rejected_messages`.

    A regex pre-filter skips parsing for messages that are known to be valid.
    """
    is_known_valid = F.col("msg_value").rlike(_VALID_ENVELOPE_PATTERN).eqNullSafe(True)
    return get_rejected_messages(
        validate_messages(messages.where(~is_known_valid), required)
    )
