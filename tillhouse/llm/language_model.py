"""Document scoring with a hierarchical Pitman-Yor bigram language model.

See Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes" (2006). In Chinese
restaurant process terms, each context word is a restaurant, the tokens that follow it are its
customers, and each distinct following word is a dish. Every table adds one customer to a shared
parent restaurant, whose base distribution is uniform.

Table counts are inferred by blocked Gibbs sampling. Conditioned on an auxiliary gamma variable per
restaurant and a sample of the parent's word probabilities, all dishes are independent and can be
resampled in parallel. Predictive probabilities are averaged over the sweeps after burn-in.

The model is neither pruned nor broadcast. Words and bigrams are hash-partitioned into shards, so
frequent contexts do not cause skew. Each document block sends its distinct words and bigrams once
and receives only their statistics. Singleton bigrams have one table and are never resampled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    factorize,
    sizes_to_offsets,
    segment_sums,
    mix64,
)
from tillhouse.llm.packets import (
    PACKET_SCHEMA,
    Inbox,
    generate_block_ids,
    deliver,
    scatter_order,
    filter_by_kind,
    make_packet,
    make_records,
    scatter,
    compute_shard_count,
    unpack,
)
from tillhouse.llm.seating import sample_table_counts
from tillhouse.llm.tasks import Columns, in_steps, map_batches, iter_text_blocks
from tillhouse.llm.words import Words
from tillhouse.operators.summaries import union_all
from tillhouse.sources.scratch import materialize

SCORES_SCHEMA = (
    "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, "
    "unigram_score double, score double, perplexity double"
)
# End-of-text token. It is also the first word's context, so context counts equal token counts.
_END_TOKEN_HASH = np.uint64(0)


class _Kind(IntEnum):
    """Packet types, identifying the payload and its route."""

    DOCS = auto()  # block state
    TOKENS = auto()  # block state, encoded as block-local word indices
    WORDS = auto()  # block to word shard
    WORD_IDS = auto()  # word shard to block
    WORD_COUNTS = auto()  # word shard state
    PAIRS = auto()  # block to bigram shard
    DISHES = auto()  # bigram shard state
    PAIR_DISHES = auto()  # bigram shard state, per block
    SHARERS = auto()  # bigram shard to word shard, per sweep
    WEIGHTS = auto()  # word shard to bigram shard, per sweep
    TABLES = auto()  # bigram shard state, per sweep
    WORD_SEATS = auto()  # word shard state, per sweep
    TOTALS = auto()  # word shard state, per sweep
    WORD_ANSWERS = auto()  # word shard to block
    SEAT_ANSWERS = auto()  # word shard to block
    PAIR_ANSWERS = auto()  # bigram shard to block


_DOC_DTYPE = np.dtype(
    [("doc_id", "i8"), ("has_id", "?"), ("trained", "?"), ("tokens", "i8")]
)
_WORD_DTYPE = np.dtype([("hash", "u8"), ("count", "i4")])
_BIGRAM_DTYPE = np.dtype([("context", "i8"), ("word", "i8"), ("count", "i8")])
# Customers who joined an existing table, counted for each word as a context and as a dish.
_SHARED_COUNTS_DTYPE = np.dtype(
    [("word", "i8"), ("as_context", "i8"), ("as_dish", "i8")]
)
_WEIGHTS_DTYPE = np.dtype([("as_context", "f4"), ("as_dish", "f4")])
# A word's table count in its own restaurant, and its customer and table counts in the parent.
_SEATING_DTYPE = np.dtype([("own_tables", "i8"), ("customers", "i8"), ("tables", "i8")])
_BIGRAM_RESPONSE_DTYPE = np.dtype([("count", "i8"), ("further_tables", "i8")])


@dataclass(frozen=True)
class Settings:
    """Hyperparameters of the context and parent restaurants, and Gibbs sampler settings."""

    discount: float = 0.9
    strength: float = 50.0
    parent_discount: float = 0.6
    parent_strength: float = 50.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts lie strictly between 0 and 1")
        if (
            min(self.strength, self.parent_strength) <= 0
            or min(self.burn_in, self.samples) < 1
        ):
            raise ValueError("strengths, burn_in and samples must be positive")

    @property
    def sampled(self) -> range:
        """Indices of the post-burn-in sweeps whose predictions are averaged."""
        return range(self.burn_in, self.burn_in + self.samples)


class _Totals(NamedTuple):
    """Vocabulary-wide totals for the training corpus and the parent restaurant after one sweep."""

    tokens: float = 0
    types: float = 0
    customers: float = 0
    tables: float = 0
    dish_weight: float = 0

    def base_share(self, settings: Settings) -> float:
        """Return the parent's new-table weight per word, counting one out-of-vocabulary word."""
        new_table_weight = (
            settings.parent_strength + settings.parent_discount * self.tables
        )
        return new_table_weight / (self.types + 1)


@in_steps
def score_documents(
    docs: DataFrame, training: Column, settings: Settings = Settings()
) -> DataFrame:
    """Train on the rows where ``training`` is true, and score the full text of every row.

    Each text is tokenized into words plus one end token. Words are lowercased (ASCII only) and
    identified by 64-bit hashes. The result has ``doc_id``, ``trained`` (whether the row was used
    for training), ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens``, the log10
    probability under an add-one smoothed unigram model (``unigram_score``) and under the bigram
    model (``score``), and the bigram model's ``perplexity``. Scores are deterministic for the same
    rows, settings and number of shuffle partitions.

    Null or empty text yields only the end token. All rows are counted and scored, including
    duplicates, and null IDs are preserved. A null ``training`` is treated as false. With no
    training data, every token is out of vocabulary and both scores are 0. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    shards = compute_shard_count(docs)
    is_training = F.coalesce(training, F.lit(False)).alias("trained")
    input_df = docs.select(F.col("doc_id").cast("long"), "text", is_training)
    blocks = materialize(
        map_batches(input_df, partial(_tokenize_blocks, shards=shards), PACKET_SCHEMA)
    )
    words = materialize(deliver([filter_by_kind(blocks, _Kind.WORDS)], _count_words))
    corpus = [
        filter_by_kind(blocks, _Kind.DOCS, _Kind.TOKENS),
        filter_by_kind(words, _Kind.WORD_IDS),
    ]
    bigram_packets = deliver(corpus, partial(_send_bigrams, shards=shards))
    bigrams = materialize(deliver([bigram_packets], _count_bigrams))

    counts = filter_by_kind(words, _Kind.WORD_COUNTS)
    dishes = filter_by_kind(bigrams, _Kind.DISHES)
    samples = _sample_seatings(dishes, counts, _sum_totals(words), settings)
    tables = filter_by_kind(samples, _Kind.TABLES)
    seatings = filter_by_kind(samples, _Kind.WORD_SEATS)
    totals = [
        _sum_totals(samples.filter(F.col("sender") == sweep))
        for sweep in settings.sampled
    ]

    reverse_route = {"sender": F.col("receiver"), "receiver": F.col("sender")}
    word_requests = filter_by_kind(words, _Kind.WORD_IDS).withColumns(reverse_route)
    bigram_requests = filter_by_kind(bigrams, _Kind.PAIR_DISHES)
    responses = deliver(
        [word_requests, counts, seatings, bigram_requests, dishes, tables],
        _serve_lookups,
    )
    score_fn = partial(_score_block, shards=shards, totals=totals, settings=settings)
    return deliver([*corpus, responses], score_fn, SCORES_SCHEMA)


def _tokenize_blocks(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[Columns]:
    """Dictionary-encode each block's word hashes and send their counts to the word shards."""

    def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, fold_case=True)
        return (
            np.insert(words.hashes, words.offsets[1:], _END_TOKEN_HASH),
            words.counts + 1,
        )

    for block_id, slices in zip(generate_block_ids(), iter_text_blocks(batches)):
        hashes, doc_lengths = map(
            np.concatenate, zip(*(tokenize(batch["text"]) for batch in slices))
        )
        rows = pa.Table.from_batches(slices)
        ids = rows["doc_id"]
        is_training = rows["trained"].to_numpy()
        docs = make_records(
            _DOC_DTYPE,
            ids.fill_null(0).to_numpy(),
            ids.is_valid().to_numpy(),
            is_training,
            doc_lengths,
        )
        first_indices, tokens = factorize(hashes)
        counts = np.bincount(
            tokens[np.repeat(is_training, doc_lengths)], minlength=len(first_indices)
        )
        # Shards cover contiguous hash ranges, so responses arrive in block-local index order.
        receivers = (hashes[first_indices] >> np.uint64(32)) * np.uint64(
            shards
        ) >> np.uint64(32)
        yield make_packet(_Kind.DOCS, block_id, block_id, docs)
        yield make_packet(_Kind.TOKENS, block_id, block_id, tokens)
        yield scatter(
            _Kind.WORDS,
            block_id,
            receivers,
            make_records(_WORD_DTYPE, hashes[first_indices], counts),
        )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _get_local_indices(word_ids: np.ndarray) -> np.ndarray:
    """Extract the shard-local index (low 32 bits) of each word ID. The high bits hold the shard."""
    return word_ids & 0xFFFFFFFF


def _count_words(inbox: Inbox) -> Iterator[Columns]:
    shard, (words, block_ids) = inbox.receiver, inbox.read_with_senders(
        _Kind.WORDS, _WORD_DTYPE
    )
    first_indices, codes = factorize(words["hash"].copy())
    counts = _sum_by_index(codes, words["count"], len(first_indices))
    vocab_size = np.count_nonzero(counts)
    yield scatter(
        _Kind.WORD_IDS, shard, block_ids, codes.astype(np.int64) | shard << 32
    )
    yield make_packet(_Kind.WORD_COUNTS, shard, shard, counts)
    yield _make_totals_packet(
        0, shard, _Totals(tokens=counts.sum(), types=vocab_size, tables=vocab_size)
    )


def _make_totals_packet(sweep: int, shard: int, totals: _Totals) -> Columns:
    return make_packet(_Kind.TOTALS, sweep, shard, np.array(totals, np.float64))


def _sum_totals(packets: DataFrame) -> _Totals:
    """Sum the shard totals on the driver, collecting only five values per shard."""
    rows = filter_by_kind(packets, _Kind.TOTALS).collect()
    return _Totals(
        *map(math.fsum, zip(*(unpack(row.content, np.float64) for row in rows)))
    )


class _Block:
    """A block's tokens and their contexts, plus its distinct bigrams and their shard IDs."""

    def __init__(self, inbox: Inbox, shards: int):
        self.docs = inbox.read(_Kind.DOCS, _DOC_DTYPE)
        self.tokens = inbox.read(_Kind.TOKENS, np.int32)
        self.contexts = np.roll(self.tokens, 1)
        first_indices, self.pairs = factorize(
            self.contexts.astype(np.int64) << 32 | self.tokens
        )
        ids = inbox.read(_Kind.WORD_IDS, np.int64)
        self.context_ids, self.word_ids = (
            ids[self.contexts[first_indices]],
            ids[self.tokens[first_indices]],
        )
        hashes = mix64(
            self.context_ids.view(np.uint64) * GOLDEN_GAMMA
            + self.word_ids.view(np.uint64)
        )
        self.shards = (hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)


def _send_bigrams(inbox: Inbox, shards: int) -> Iterator[Columns]:
    block = _Block(inbox, shards)
    training_mask = np.repeat(block.docs["trained"], block.docs["tokens"])
    counts = np.bincount(block.pairs[training_mask], minlength=len(block.shards))
    bigrams = make_records(_BIGRAM_DTYPE, block.context_ids, block.word_ids, counts)
    yield scatter(_Kind.PAIRS, inbox.receiver, block.shards, bigrams)


def _count_bigrams(inbox: Inbox) -> Iterator[Columns]:
    """Store bigrams seen at least twice as dishes, and record lookup indices for each block.

    Indices 0 and 1 represent bigrams with that count, and ``2 + i`` refers to dish ``i``.
    """
    shard, (bigrams, block_ids) = inbox.receiver, inbox.read_with_senders(
        _Kind.PAIRS, _BIGRAM_DTYPE
    )
    context_codes, word_codes = (
        factorize(bigrams[name].copy())[1] for name in ("context", "word")
    )
    first_indices, bigram_codes = factorize(
        context_codes.astype(np.int64) << 32 | word_codes
    )
    lookup_indices = _sum_by_index(bigram_codes, bigrams["count"], len(first_indices))
    repeated = np.flatnonzero(lookup_indices > 1)
    dishes = bigrams.take(first_indices[repeated])
    dishes["count"], lookup_indices[repeated] = lookup_indices[repeated], 2 + np.arange(
        len(repeated)
    )
    yield make_packet(_Kind.DISHES, shard, shard, dishes)
    requests = scatter(
        _Kind.PAIR_DISHES,
        shard,
        block_ids,
        lookup_indices[bigram_codes].astype(np.int32),
    )
    yield {**requests, "sender": requests["receiver"], "receiver": requests["sender"]}


@in_steps
def _sample_seatings(
    dishes: DataFrame, counts: DataFrame, totals: _Totals, settings: Settings
) -> DataFrame:
    """Sample table counts, word seatings and totals, with the sweep index stored in ``sender``."""
    weights, samples = [], []
    for sweep in range(settings.sampled.stop):
        sweep_kwargs = {"sweep": sweep, "totals": totals, "settings": settings}
        contexts = materialize(
            deliver([dishes, *weights], partial(_resample_contexts, **sweep_kwargs))
        )
        shared_counts = filter_by_kind(contexts, _Kind.SHARERS)
        parent = materialize(
            deliver([counts, shared_counts], partial(_resample_parent, **sweep_kwargs))
        )
        weights = [filter_by_kind(parent, _Kind.WEIGHTS)]
        totals = _sum_totals(parent)
        if sweep in settings.sampled:
            samples.append(filter_by_kind(contexts, _Kind.TABLES))
            samples.append(filter_by_kind(parent, _Kind.WORD_SEATS, _Kind.TOTALS))
    return union_all(samples)


def _resample_contexts(
    inbox: Inbox, sweep: int, totals: _Totals, settings: Settings
) -> Iterator[Columns]:
    shard = inbox.receiver
    dishes = inbox.read(_Kind.DISHES, _BIGRAM_DTYPE)
    word_ids, inverse = np.unique(
        [dishes["context"], dishes["word"]], return_inverse=True
    )
    (context_codes, word_codes), customers = inverse.reshape(2, -1), dishes["count"]
    if sweep == 0:
        tables = np.ceil(customers**settings.discount).astype(np.int64)
    else:
        weights = inbox.read(_Kind.WEIGHTS, _WEIGHTS_DTYPE)
        base_weight = totals.base_share(settings)
        total_weight = totals.dish_weight + base_weight * (totals.types + 1)
        parent_probs = (
            weights["as_dish"].astype(np.float64) + base_weight
        ) / total_weight
        new_table_weights = (
            weights["as_context"][context_codes] * parent_probs[word_codes]
        )
        rng = np.random.default_rng([settings.seed, sweep, _Kind.TABLES, shard])
        tables = sample_table_counts(
            customers, new_table_weights, settings.discount, rng
        )
    shared_counts = (
        _sum_by_index(codes, customers - tables, len(word_ids))
        for codes in (context_codes, word_codes)
    )
    yield make_packet(_Kind.TABLES, sweep, shard, tables)
    yield scatter(
        _Kind.SHARERS,
        shard,
        word_ids >> 32,
        make_records(_SHARED_COUNTS_DTYPE, word_ids, *shared_counts),
    )


def _resample_parent(
    inbox: Inbox, sweep: int, totals: _Totals, settings: Settings
) -> Iterator[Columns]:
    """Resample parent table counts given the context tables, then draw the next sweep's weights."""
    shard = inbox.receiver
    counts = inbox.read(_Kind.WORD_COUNTS, np.int64)
    shared_counts, senders = inbox.read_with_senders(
        _Kind.SHARERS, _SHARED_COUNTS_DTYPE
    )
    local_indices = _get_local_indices(shared_counts["word"])
    context_tables = counts - _sum_by_index(
        local_indices, shared_counts["as_context"], len(counts)
    )
    customers = counts - _sum_by_index(
        local_indices, shared_counts["as_dish"], len(counts)
    )

    discount = settings.parent_discount
    shared_rng = np.random.default_rng([settings.seed, sweep, _Kind.TOTALS])
    new_table_weight = discount * shared_rng.gamma(
        settings.parent_strength / discount + totals.tables
    )
    shard_rng = np.random.default_rng([settings.seed, sweep, _Kind.WORD_SEATS, shard])
    uniform_weights = np.full(len(counts), new_table_weight / (totals.types + 1))
    tables = sample_table_counts(customers, uniform_weights, discount, shard_rng)

    context_weights = shard_rng.gamma(
        settings.strength / settings.discount + context_tables, settings.discount
    )
    dish_weights = shard_rng.gamma(customers - discount * tables)
    sums = (
        values.sum() for values in (counts, counts > 0, customers, tables, dish_weights)
    )
    yield _make_totals_packet(sweep, shard, _Totals(*sums))
    yield make_packet(
        _Kind.WORD_SEATS,
        sweep,
        shard,
        make_records(_SEATING_DTYPE, context_tables, customers, tables),
    )
    weights = make_records(
        _WEIGHTS_DTYPE, context_weights[local_indices], dish_weights[local_indices]
    )
    yield scatter(_Kind.WEIGHTS, shard, senders, weights)


def _serve_lookups(inbox: Inbox) -> Iterator[Columns]:
    """Serve word and bigram lookups for the same shard ID from a single Python worker."""
    yield from _serve_word_lookups(inbox)
    yield from _serve_bigram_lookups(inbox)


def _serve_word_lookups(inbox: Inbox) -> Iterator[Columns]:
    """Send each block the counts of its words and their seatings in every sample."""
    word_ids, block_ids = inbox.read_with_senders(_Kind.WORD_IDS, np.int64)
    counts = inbox.read(_Kind.WORD_COUNTS, np.int64)
    local_indices = _get_local_indices(word_ids)
    if not len(local_indices):
        return
    seatings = inbox.read(_Kind.WORD_SEATS, _SEATING_DTYPE).reshape(-1, len(counts))
    yield scatter(_Kind.WORD_ANSWERS, inbox.receiver, block_ids, counts[local_indices])
    sample_receivers = np.repeat(block_ids, len(seatings))
    yield scatter(
        _Kind.SEAT_ANSWERS,
        inbox.receiver,
        sample_receivers,
        seatings.T.take(local_indices, 0).ravel(),
    )


def _serve_bigram_lookups(inbox: Inbox) -> Iterator[Columns]:
    """Send each block its bigrams' counts and their tables beyond the first, summed over samples."""
    lookup_indices, block_ids = inbox.read_with_senders(_Kind.PAIR_DISHES, np.int32)
    counts = inbox.read(_Kind.DISHES, _BIGRAM_DTYPE)["count"]
    bigram_stats = np.zeros(2 + len(counts), _BIGRAM_RESPONSE_DTYPE)
    bigram_stats["count"] = np.append([0, 1], counts)
    if len(counts):
        tables = inbox.read(_Kind.TABLES, np.int64).reshape(-1, len(counts))
        bigram_stats["further_tables"][2:] = (tables - 1).sum(axis=0)
    yield scatter(
        _Kind.PAIR_ANSWERS, inbox.receiver, block_ids, bigram_stats.take(lookup_indices)
    )


def _score_block(
    inbox: Inbox, shards: int, totals: Sequence[_Totals], settings: Settings
) -> Iterator[Columns]:
    block = _Block(inbox, shards)
    counts = inbox.read(_Kind.WORD_ANSWERS, np.int64)
    bigram_stats = inbox.read(_Kind.PAIR_ANSWERS, _BIGRAM_RESPONSE_DTYPE)
    mean_tables = np.minimum(bigram_stats["count"], 1) + bigram_stats[
        "further_tables"
    ] / len(totals)
    discounted_counts = np.empty(len(bigram_stats))
    discounted_counts[scatter_order(block.shards)] = (
        bigram_stats["count"] - settings.discount * mean_tables
    )

    weights = discounted_counts[block.pairs]
    samples = inbox.read(_Kind.SEAT_ANSWERS, _SEATING_DTYPE).reshape(-1, len(totals)).T
    for seating, sweep_totals in zip(samples, totals):
        parent_probs = (
            seating["customers"] - settings.parent_discount * seating["tables"]
        )
        parent_probs += sweep_totals.base_share(settings)
        parent_probs /= (settings.parent_strength + sweep_totals.customers) * len(
            totals
        )
        new_table_weights = (
            settings.strength + settings.discount * seating["own_tables"]
        )
        weights += new_table_weights[block.contexts] * parent_probs[block.tokens]
    token_probs = weights / (settings.strength + counts)[block.contexts]

    docs, corpus_totals = block.docs, totals[0]
    doc_lengths = docs["tokens"].copy()
    offsets = sizes_to_offsets(docs["tokens"])
    unigram_log_probs = np.log10(
        (counts + 1) / (corpus_totals.tokens + corpus_totals.types + 1)
    )
    scores = segment_sums(np.log10(token_probs), offsets)
    yield {
        "doc_id": pa.array(docs["doc_id"].copy(), mask=~docs["has_id"]),
        "trained": docs["trained"].copy(),
        "n_tokens": doc_lengths,
        "n_known": segment_sums((counts > 0)[block.tokens], offsets),
        "train_tokens": np.full(len(docs), int(corpus_totals.tokens)),
        "unigram_score": segment_sums(unigram_log_probs[block.tokens], offsets),
        "score": scores,
        "perplexity": 10 ** (-scores / doc_lengths),
    }
