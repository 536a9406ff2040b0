"""Tests for the sequence numbers assigned to published messages."""

import json

import pytest

from skyledger.operators import sequences
from skyledger.plans.feeds.producers import send_snapshots
from tests.tables import create_df, values


def polls(spark, *snapshot_ids):
    body = json.dumps({"response": [{}, {}]})
    return create_df(
        spark,
        "api_snapshots",
        [{"snapshot_id": n, "http_status": 200, "body": body} for n in snapshot_ids],
    )


@pytest.mark.parametrize("rows_per_chunk", [2, 1000])
def test_seq_is_ordered_by_batch_source_and_item(
    spark, tmp_path, monkeypatch, rows_per_chunk
):
    monkeypatch.setattr(sequences, "ROWS_PER_SORTED_CHUNK", rows_per_chunk)
    snapshot_ids = [2**63 - 1, 10, -(2**63), 9, 0]
    send_snapshots(polls(spark, *snapshot_ids), str(tmp_path))
    send_snapshots(polls(spark), str(tmp_path))
    messages = values(
        send_snapshots(polls(spark, 0), str(tmp_path)).read(spark),
        "seq",
        "source_id",
        "item_no",
    )
    assert [row[1:] for row in messages] == [
        (str(n), item_no) for n in [*sorted(snapshot_ids), 0] for item_no in (0, 1)
    ]
    assert len({seq for seq, *_ in messages}) == len(messages)


def test_retry_publishes_duplicates_with_original_sequence_numbers(spark, tmp_path):
    for snapshot_id, retry_key in ((1, "job/0"), (2, None), (1, "job/0")):
        topic = send_snapshots(polls(spark, snapshot_id), str(tmp_path), retry_key)
    messages = values(topic.read(spark), "seq", "sent_at", "source_id")
    assert [source_id for *_, source_id in messages] == ["1"] * 4 + ["2"] * 2 and len(
        set(messages)
    ) == 4
