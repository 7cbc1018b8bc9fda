"""Batch many small records into one Spark row to reduce shuffle overhead.

Each shuffled row costs tens of bytes and at least a microsecond, so operators that shuffle a record
per word send one compressed packet to each receiver instead. Larger corpora have more receivers
and therefore smaller packets. Small packets are left uncompressed and processed in bulk, so a
record never costs more than a plain row.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from enum import IntEnum
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_binary_array, get_bytes_and_offsets, is_run_start
from tillhouse.llm.tasks import Columns, map_groups
from tillhouse.session import get_shuffle_partitions

PACKET_SCHEMA = (
    "kind int, sender long, receiver long, is_packed boolean, content binary"
)
# Approximate maximum and minimum text size per shard, at one record per word. Below the minimum,
# an additional shard is not worth the extra packets.
SHARD_TEXT_BYTES = 8 * 2**20
LEAST_SHARD_TEXT_BYTES = 2**20
# Packets with fewer records than this are not worth compressing.
MIN_RECORDS_TO_PACK = 64
# Prime, so block IDs from many tasks are distributed evenly over any number of receiving tasks.
_BLOCKS_PER_TASK = 1_000_003

_compressor = zstandard.ZstdCompressor(level=1)
_decompressor = zstandard.ZstdDecompressor()


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _iter_field_bytes(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each field's values and a 2D view of them with one column per byte."""
    row_bytes = rows.view(np.uint8).reshape(len(rows), rows.itemsize)
    for name, (field_dtype, offset) in (
        rows.dtype.fields or {...: (rows.dtype, 0)}
    ).items():
        yield rows[name], row_bytes[:, offset : offset + field_dtype.itemsize]


def pack(rows: np.ndarray) -> bytes:
    """Compress a numeric or structured array.

    Each field is byte-shuffled: all first bytes are stored together, then all second bytes, and so
    on. High-order bytes that are zero for every value are omitted.
    """
    parts = []
    for values, field_bytes in _iter_field_bytes(np.ascontiguousarray(rows)):
        width = (
            int(values.view(f"u{values.itemsize}").max(initial=0)).bit_length() + 7
        ) // 8
        parts += [bytes([width]), field_bytes[:, :width].T.tobytes()]
    return len(rows).to_bytes(4, "little") + _compressor.compress(b"".join(parts))


def unpack(content: bytes, dtype: np.dtype | type) -> np.ndarray:
    """Decompress an array serialized by ``pack``."""
    rows = np.zeros(int.from_bytes(content[:4], "little"), dtype)
    data = np.frombuffer(_decompressor.decompress(content[4:]), np.uint8)
    for _, field_bytes in _iter_field_bytes(rows):
        width, data = int(data[0]), data[1:]
        for byte_idx in range(width):
            field_bytes[:, byte_idx], data = data[: len(rows)], data[len(rows) :]
    return rows


def make_packet(kind: IntEnum, sender: int, receiver: int, rows: np.ndarray) -> Columns:
    """Build a single compressed packet containing all the records."""
    header = {"kind": [kind], "sender": [sender], "receiver": [receiver]}
    return {**header, "is_packed": [True], "content": [pack(rows)]}


def scatter(
    kind: IntEnum, sender: int, receivers: np.ndarray, rows: np.ndarray
) -> Columns:
    """Build one packet per receiver, sorted by receiver and preserving record order within each."""
    order = scatter_order(receivers)
    receivers, rows = receivers[order], rows.take(order)
    run_starts = np.flatnonzero(is_run_start(receivers))
    is_packed = len(rows) >= MIN_RECORDS_TO_PACK * len(run_starts)
    if is_packed:
        contents = [pack(part) for part in np.split(rows, run_starts)[1:]]
    else:
        contents = to_binary_array(rows, np.append(run_starts, len(rows)))
    return {
        "kind": np.full(len(run_starts), kind, np.int32),
        "sender": np.full(len(run_starts), sender),
        "receiver": receivers[run_starts].astype(np.int64),
        "is_packed": np.full(len(run_starts), is_packed),
        "content": contents,
    }


def scatter_order(receivers: np.ndarray) -> np.ndarray:
    """Return the order in which ``scatter`` sends records and their responses are returned."""
    downcast = receivers.astype(np.uint16)
    # NumPy uses radix sort for 16-bit integers, which is many times faster.
    return np.argsort(
        downcast if np.array_equal(downcast, receivers) else receivers, kind="stable"
    )


class Inbox:
    """The packets for one receiver, read in sender order regardless of arrival order."""

    def __init__(self, packets: pa.Table):
        self._packets = packets.combine_chunks()
        self.receiver: int = packets["receiver"][0].as_py()

    def read(self, kind: IntEnum, dtype: np.dtype | type) -> np.ndarray:
        """Return all records of the given kind."""
        return self.read_with_senders(kind, dtype)[0]

    def read_with_senders(
        self, kind: IntEnum, dtype: np.dtype | type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all records of the given kind and the sender of each."""
        senders, is_packed = (
            self._packets[name].to_numpy() for name in ("sender", "is_packed")
        )
        indices = np.flatnonzero(self._packets["kind"].to_numpy() == kind)
        indices = indices[np.argsort(senders[indices])]
        contents = self._packets["content"]
        parts, sizes = [np.empty(0, np.uint8)], []
        for run in np.split(indices, np.flatnonzero(is_run_start(is_packed[indices])))[
            1:
        ]:
            if is_packed[run[0]]:
                parts += [
                    unpack(contents[i].as_py(), dtype).view(np.uint8) for i in run
                ]
                sizes += map(len, parts[-len(run) :])
            else:
                data, offsets = get_bytes_and_offsets(
                    contents.take(run).combine_chunks()
                )
                parts.append(data)
                sizes += np.diff(offsets).tolist()
        counts = np.array(sizes, np.int64) // np.dtype(dtype).itemsize
        return np.concatenate(parts).view(dtype), np.repeat(senders[indices], counts)


def generate_block_ids() -> Iterator[int]:
    """Generate block IDs for the current task that are unique across the tasks of its stage."""
    return itertools.count(TaskContext.get().partitionId() * _BLOCKS_PER_TASK)


def compute_shard_count(docs: DataFrame) -> int:
    """Compute the shard count from the total text size, spreading shards evenly across tasks."""
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = num_partitions * math.ceil(
        text_bytes / SHARD_TEXT_BYTES / num_partitions
    )
    return min(num_shards, math.ceil(text_bytes / LEAST_SHARD_TEXT_BYTES))


def filter_by_kind(packets_df: DataFrame, *kinds: IntEnum) -> DataFrame:
    """Return the packets that match any of the given kinds."""
    return packets_df.filter(F.col("kind").isin(*map(int, kinds)))


def deliver(
    packet_dfs: Sequence[DataFrame],
    step: Callable[[Inbox], Iterable[Columns]],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Shuffle packets by receiver and apply ``step`` to each inbox to produce the output rows."""
    packets_df = reduce(DataFrame.unionByName, packet_dfs)
    # Receivers are few and equally loaded, so round-robin assignment balances them where hash
    # partitioning would cause skew. Partitions are not coalesced either, because packet size
    # understates the work involved.
    num_partitions = get_shuffle_partitions(packets_df.sparkSession)
    routed_df = packets_df.withColumn(
        "task", F.pmod("receiver", F.lit(num_partitions)).cast("int")
    )
    routed_df = routed_df.repartitionById(num_partitions, "task")
    return map_groups(
        routed_df, ["task", "receiver"], lambda group: step(Inbox(group)), schema
    )
