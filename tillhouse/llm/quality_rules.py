"""Quality rules, applied as a short-circuit cascade.

A document is kept if no rule rejects it, so a rule need only see what the rules before it have let
through. The expected work is least when rules are ordered by rejections per unit of cost. Both are
estimated on a sample. The order decides how much work is done, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    span_coverage_mask,
    factorize,
    segment_ids,
    segment_sums,
)
from tillhouse.llm.tasks import Columns, with_computed_columns
from tillhouse.llm.words import Words, is_space

SYMBOLS = b"#*$%&|<>"


class Texts:
    """A slice of documents. ``texts[measure]`` gives a number for each, computed at most once."""

    def __init__(
        self, values: pa.Array, known: dict[Measure, np.ndarray] | None = None
    ):
        self.values = values
        self._known = known or {}

    def __getitem__(self, measure: Measure) -> np.ndarray:
        if measure not in self._known:
            self._known[measure] = measure(self)
        return self._known[measure]

    def only(self, chosen: np.ndarray) -> Texts:
        """The chosen documents, with what is already known about them."""
        known = {measure: numbers[chosen] for measure, numbers in self._known.items()}
        return Texts(self.values.filter(chosen), known)

    @cached_property
    def words(self) -> Words:
        return Words(self.values)

    def each(self, count: Callable[[bytes], int]) -> np.ndarray:
        """Apply a function to the UTF-8 bytes of every text."""
        texts = self.values.cast(pa.binary()).fill_null(b"").to_pylist()
        return np.fromiter(map(count, texts), np.int64, len(texts))

    def count_bytes(self, wanted: bytes) -> np.ndarray:
        """How many bytes of every text are among the wanted ones."""
        return self.each(lambda text: len(text) - len(text.translate(None, wanted)))


Measure = Callable[[Texts], np.ndarray]


def n_words(texts: Texts) -> np.ndarray:
    """Runs of anything but ASCII white space."""
    return texts.words.counts


def word_chars(texts: Texts) -> np.ndarray:
    """Code points inside words."""
    data = texts.words.data
    return segment_sums(
        ~is_space(data) & (data & 0xC0 != 0x80), texts.words.byte_offsets
    )


def n_symbols(texts: Texts) -> np.ndarray:
    """Characters that are typical of markup and menus."""
    return texts.count_bytes(SYMBOLS)


def n_capitals(texts: Texts) -> np.ndarray:
    """Letters from A to Z."""
    return texts.count_bytes(bytes(range(ord("A"), ord("Z") + 1)))


def n_letters(texts: Texts) -> np.ndarray:
    """ASCII letters, and characters beyond ASCII, nearly all of which are letters too."""
    return texts[n_capitals] + texts.count_bytes(
        bytes([*range(0x61, 0x7B), *range(0xC0, 0x100)])
    )


def _lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line and not line.isspace()]


def n_lines(texts: Texts) -> np.ndarray:
    """Lines that hold a word."""
    return texts.each(lambda text: len(_lines(text)))


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Lines that hold a word and equal an earlier line."""
    return texts[n_lines] - texts.each(lambda text: len(set(_lines(text))))


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Words inside a window of three words that the text holds more than once."""
    words = texts.words
    hashes, firsts, offsets = words.windows(3)
    _, numbers = factorize(hashes + segment_ids(offsets).view(np.uint64) * GOLDEN_GAMMA)
    repeated = firsts[np.bincount(numbers)[numbers] > 1]
    return segment_sums(
        span_coverage_mask(len(words.starts), repeated, repeated + 3), words.offsets
    )


@dataclass(frozen=True)
class Rule:
    """A named test that tells for each document of a slice whether it is rejected."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


TOO_SHORT = Rule("too_short", lambda t: t[n_words] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda t: 100 * t[n_repeat_words] > 50 * t[n_words]
)

# The kinds of rule are those of Rae et al., "Scaling Language Models" (2021), appendix A, less the
# ones that need a word list, and so a language.
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda t: 100 * t[n_dup_lines] > 50 * t[n_lines]),
    Rule("many_symbols", lambda t: 100 * t[n_symbols] > 25 * t[n_words]),
    Rule("short_words", lambda t: t[word_chars] < 2 * t[n_words]),
    Rule("long_words", lambda t: t[word_chars] > 15 * t[n_words]),
    Rule("few_letters", lambda t: 100 * t[n_letters] < 50 * t[word_chars]),
    Rule("mostly_capitals", lambda t: 100 * t[n_capitals] > 50 * t[n_letters]),
)


@dataclass(frozen=True)
class Step:
    """A rule in a cascade: its seconds per document, and the share that it rejects of its input."""

    rule: Rule
    cost: float
    rejection: float


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_size: int = 2000
) -> list[Step]:
    """Order the rules by trying all of them on about ``sample_size`` documents.

    Executors time the rules. What comes back is one row for each combination of verdicts.
    """

    def try_rules(values: pa.Array) -> Columns:
        columns = {}
        for number, rule in enumerate(rules):
            began = time.thread_time()
            columns[f"rejects_{number}"] = rule.rejects(Texts(values))
            columns[f"cost_{number}"] = [
                (time.thread_time() - began) / len(values)
            ] * len(values)
        return columns

    if not rules:
        return []
    numbers = range(len(rules))
    schema = ", ".join(
        f"rejects_{number} boolean, cost_{number} double" for number in numbers
    )
    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    outcomes = (
        with_computed_columns(sample, F.col("text"), try_rules, schema)
        .groupBy(
            F.array(*(f"rejects_{number}" for number in numbers)).alias("verdicts")
        )
        .agg(
            F.count("*").alias("docs"), F.array(*(F.sum(f"cost_{n}") for n in numbers))
        )
        .collect()
    )
    if not outcomes:
        return [Step(rule, 0.0, 0.0) for rule in rules]
    verdicts, counts, seconds = map(np.array, zip(*outcomes))
    return list(
        order_rules(rules, verdicts, counts, seconds.sum(axis=0) / counts.sum())
    )


def order_rules(
    rules: Sequence[Rule], verdicts: np.ndarray, counts: np.ndarray, costs: np.ndarray
) -> Iterator[Step]:
    """Take next the rule that rejects most per cost among the documents that are still left.

    ``counts[i]`` documents got the verdicts ``verdicts[i]``. Of rules that tie, the cheapest goes
    first. Counting on what is left keeps a rule back if an earlier one rejects the same documents.
    """
    waiting = sorted(range(len(rules)), key=lambda number: costs[number])
    while waiting:
        rejection = counts @ verdicts / max(counts.sum(), 1)
        best = max(
            waiting, key=lambda number: rejection[number] / max(costs[number], 1e-12)
        )
        yield Step(rules[best], float(costs[best]), float(rejection[best]))
        waiting.remove(best)
        counts = counts * ~verdicts[:, best]


def run_cascade(texts: Texts, rules: Sequence[Rule]) -> np.ndarray:
    """The name of the first rule that rejects each text, or None. No rule sees a rejected text."""
    rejected_by = np.full(len(texts.values), None, object)
    left = np.arange(len(rejected_by))
    for rule in rules:
        if not len(left):
            break
        rejected = rule.rejects(texts)
        if rejected.any():
            rejected_by[left[rejected]] = rule.name
            texts = texts.only(~rejected)
            left = left[~rejected]
    return rejected_by


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[Measure] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and a column for each measure in ``report``. No shuffle.

    Reported measures are taken of every document, and the others only as far as the cascade gets.
    If several rules would reject a document, which of them is named can differ between runs.

    Every row is judged on its own, by its whole ``text``, so repeated rows agree and nulls
    elsewhere do not matter. A null text counts as empty: all its measures are 0. Columns that have
    the name of a new one are replaced. No rows give no rows.
    """
    ordered = [step.rule for step in plan_cascade(docs, rules, sample_size)]

    def judge(values: pa.Array) -> Columns:
        texts = Texts(values)
        measured = {measure.__name__: texts[measure] for measure in report}
        rejected_by = pa.array(run_cascade(texts, ordered), pa.string())
        return measured | {"rejected_by": rejected_by, "kept": rejected_by.is_null()}

    measures = "".join(f"{measure.__name__} long, " for measure in report)
    return with_computed_columns(
        docs, F.col("text"), judge, f"{measures}rejected_by string, kept boolean"
    )
