"""Tests for invalid message detection. The malformed envelopes are synthetic."""

import json

from quotelytics.operators import envelopes
from tests.builders import make_df, line, quote, record, values


def test_prefiltered_validation_matches_full_validation(spark):
    payload = line(quote(name="示例")) + "\n"
    valid_envelope = json.dumps(
        {"topic": "raw", "partition": 0, "offset": 10, "value": payload}
    )
    insertions = ["", *',"\\0 x\n', "\\u002c", "\\u000a", "\\ud800"]
    variants = [
        valid_envelope[:pos] + insertion + valid_envelope[pos + delete_count :]
        for pos in range(len(valid_envelope) + 1)
        for insertion in insertions
        for delete_count in (0, 1, 3)
    ]
    messages_df = make_df(
        spark, "quote_messages", map(record, range(10**6), [None, *variants])
    )
    expected_df = envelopes.get_rejected_messages(
        envelopes.validate_messages(messages_df)
    )
    actual_df = envelopes.find_invalid_messages(messages_df)
    assert values(actual_df, "msg_offset", "reason") == values(
        expected_df, "msg_offset", "reason"
    )
