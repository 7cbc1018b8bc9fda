"""Approximate duplicate detection over the hashed keys of a large corpus.

Most keys are unique, and this prefilter rules them out at about ten shuffled bytes each. Keys are
deduplicated within each block of documents before the shuffle, so a frequent key costs one record
per block. The high bits of a key select its shard and only the low 32 bits are shuffled. This
allows occasional false positives but no false negatives, so callers must compare the actual values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import factorize, sizes_to_offsets, segment_sums
from tillhouse.llm.documents import DOC_KEY_SCHEMA, doc_key
from tillhouse.llm.packets import (
    PACKET_SCHEMA,
    Inbox,
    generate_block_ids,
    deliver,
    pack,
    make_packet,
    make_records,
    scatter,
    compute_shard_count,
)
from tillhouse.llm.tasks import Columns, map_batches, iter_text_blocks
from tillhouse.sources.scratch import materialize

UNIQUE, SAME_CONTEXT, MIXED_CONTEXTS = 0, 1, 2
# Sentinel that is treated as different from every context, including itself.
NO_CONTEXT = 0

# Maps texts to their concatenated 64-bit keys, a 32-bit context per key and the key count per text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

_PacketKind = IntEnum("_Kind", "KEYS MARKS DOCS ECHOES")
_KEY_DTYPE = np.dtype(
    [("label", "u4"), ("context", "u4"), ("position", "i4"), ("mark", "u1")]
)
_MARK_DTYPE = np.dtype([("position", "i4"), ("mark", "u1")])
_DOC_DTYPE = np.dtype([("id", "i8"), ("text_hash", "i8"), ("keys", "i8")])
_LOCAL_DUPLICATE_DTYPE = np.dtype([("position", "i4"), ("sent_position", "i4")])


def mark_repeated_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return ``doc`` and its packed ``marks`` (one byte per key) for documents with a repeated key.

    All occurrences of a key get the same mark, which indicates whether their contexts all match.
    """
    shards = compute_shard_count(docs)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_id, block_batches in zip(
            generate_block_ids(), iter_text_blocks(batches)
        ):
            yield from _send_keys(block_id, block_batches, extract_keys, shards)

    requests_df = map_batches(
        docs.select(doc_key(), "text"), build_requests, PACKET_SCHEMA
    )
    responses_df = deliver([requests_df], _find_repeated_keys)
    return materialize(
        deliver(
            [responses_df], _mark_documents, f"doc {DOC_KEY_SCHEMA}, marks binary"
        ).distinct()
    )


def _merge_marks(
    keys: np.ndarray, contexts: np.ndarray, marks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one index per distinct key, each input key's code and the merged mark per code."""
    distinct_idx, codes = factorize(keys)
    merged_marks = (np.bincount(codes, minlength=len(distinct_idx)) > 1).view(np.uint8)
    merged_marks[codes[marks != UNIQUE]] = SAME_CONTEXT
    dup_idx = np.flatnonzero(merged_marks[codes])
    dup_ctx = contexts[dup_idx]
    ref_ctx = contexts[distinct_idx[codes[dup_idx]]]
    is_mixed = (
        (dup_ctx != ref_ctx)
        | (dup_ctx == NO_CONTEXT)
        | (marks[dup_idx] == MIXED_CONTEXTS)
    )
    merged_marks[codes[dup_idx[is_mixed]]] = MIXED_CONTEXTS
    return distinct_idx, codes, merged_marks


def _send_keys(
    block_id: int,
    batches: list[pa.RecordBatch],
    extract_keys: KeyExtractor,
    shards: int,
) -> Iterator[Columns]:
    keys, contexts, counts = map(
        np.concatenate, zip(*(extract_keys(batch["text"]) for batch in batches))
    )
    distinct_idx, codes, marks = _merge_marks(
        keys, contexts, np.zeros(len(keys), np.uint8)
    )
    is_sent = np.zeros(len(keys), bool)
    is_sent[distinct_idx] = True
    sent_idx = np.flatnonzero(is_sent)
    dup_idx = np.flatnonzero(~is_sent)
    keys = keys[sent_idx]
    receivers = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    records = make_records(
        _KEY_DTYPE,
        keys.astype(np.uint32),
        contexts[sent_idx],
        sent_idx,
        marks[codes[sent_idx]],
    )
    yield scatter(_PacketKind.KEYS, block_id, receivers, records)

    # Pass the metadata needed to decode the responses through the same shuffles, using a negative
    # receiver ID.
    doc_fields = pa.concat_arrays([batch["doc"] for batch in batches]).flatten()
    yield make_packet(
        _PacketKind.DOCS,
        block_id,
        ~block_id,
        make_records(_DOC_DTYPE, *(f.to_numpy() for f in doc_fields), counts),
    )
    yield make_packet(
        _PacketKind.ECHOES,
        block_id,
        ~block_id,
        make_records(_LOCAL_DUPLICATE_DTYPE, dup_idx, distinct_idx[codes[dup_idx]]),
    )


def _find_repeated_keys(inbox: Inbox) -> Iterator[Columns]:
    if inbox.receiver < 0:
        for kind, dtype in (
            (_PacketKind.DOCS, _DOC_DTYPE),
            (_PacketKind.ECHOES, _LOCAL_DUPLICATE_DTYPE),
        ):
            yield make_packet(
                kind, inbox.receiver, ~inbox.receiver, inbox.read(kind, dtype)
            )
        return
    records, block_ids = inbox.read_with_senders(_PacketKind.KEYS, _KEY_DTYPE)
    _, codes, merged_marks = _merge_marks(
        records["label"].copy(), records["context"], records["mark"]
    )
    dup_idx = np.flatnonzero(merged_marks[codes])
    responses = make_records(
        _MARK_DTYPE, records["position"][dup_idx], merged_marks[codes[dup_idx]]
    )
    yield scatter(_PacketKind.MARKS, inbox.receiver, block_ids[dup_idx], responses)


def _mark_documents(inbox: Inbox) -> Iterator[Columns]:
    docs = inbox.read(_PacketKind.DOCS, _DOC_DTYPE)
    local_dups = inbox.read(_PacketKind.ECHOES, _LOCAL_DUPLICATE_DTYPE)
    responses = inbox.read(_PacketKind.MARKS, _MARK_DTYPE)
    offsets = sizes_to_offsets(docs["keys"])
    marks = np.zeros(offsets[-1], np.uint8)
    marks[responses["position"]] = responses["mark"]
    marks[local_dups["position"]] = marks[local_dups["sent_position"]]
    marked_idx = np.flatnonzero(segment_sums(marks != UNIQUE, offsets))
    yield {
        "doc": docs[["id", "text_hash"]][marked_idx].tolist(),
        "marks": [pack(marks[offsets[i] : offsets[i + 1]]) for i in marked_idx],
    }
