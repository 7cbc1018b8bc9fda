from enum import IntEnum

import numpy as np
import pyarrow as pa
import pytest

from tillhouse.llm.packets import (
    Inbox,
    pack,
    make_packet,
    make_records,
    scatter,
    unpack,
)

Kind = IntEnum("Kind", "WANTED OTHER ABSENT")
RECORD_DTYPE = np.dtype(
    [("hash", "u8"), ("signed", "i4"), ("zero", "i8"), ("flag", "?"), ("real", "f4")]
)


def make_random_records(count):
    rng = np.random.default_rng(count)
    hashes = rng.integers(2**64, size=count, dtype=np.uint64)
    signed_values = np.arange(count) - 3
    return make_records(
        RECORD_DTYPE,
        hashes,
        signed_values,
        0 * signed_values,
        signed_values > 0,
        rng.random(count),
    )


@pytest.mark.parametrize("count", [0, 1, 1000])
def test_pack_unpack_round_trip(count):
    assert np.array_equal(
        unpack(pack(make_random_records(count)), RECORD_DTYPE),
        make_random_records(count),
    )


def test_inbox_reads_packed_and_unpacked_packets_in_sender_order():
    records_by_sender = {
        7: make_random_records(900),
        2: make_random_records(10),
        9: make_random_records(0),
        5: make_random_records(600),
    }
    batches = [
        scatter(Kind.WANTED, sender, rows["signed"] % 3, rows)
        for sender, rows in records_by_sender.items()
    ]
    batches.append(make_packet(Kind.OTHER, 1, 1, make_random_records(0)))
    packets = pa.concat_tables(
        pa.table(batch) for batch in batches if len(batch["kind"]) > 1
    )
    assert set(packets["is_packed"].to_pylist()) == {True, False}

    received = packets.filter(packets["receiver"].to_numpy() == 1)
    inbox = Inbox(pa.concat_tables([received, pa.table(batches[-1], received.schema)]))
    expected = {
        sender: records_by_sender[sender][records_by_sender[sender]["signed"] % 3 == 1]
        for sender in sorted(records_by_sender)
    }
    rows, senders = inbox.read_with_senders(Kind.WANTED, RECORD_DTYPE)
    assert np.array_equal(rows, np.concatenate(list(expected.values())))
    assert senders.tolist() == [
        sender for sender, records in expected.items() for _ in records
    ]
    assert (
        len(inbox.read(Kind.OTHER, RECORD_DTYPE))
        == len(inbox.read(Kind.ABSENT, RECORD_DTYPE))
        == 0
    )
