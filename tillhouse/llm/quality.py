"""Document quality filtering with a short-circuiting cascade of rules.

Evaluation stops at the first rule that rejects a document, so rule order affects the cost but not
which documents pass. Each rule's cost and rejection count are profiled on a sample, and the rule
with the most rejections per unit of cost runs first.
"""

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tillhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    text_or_empty,
    with_columns,
)
from tillhouse.sources.storage import unique_name

# Characters that indicate markup, tables and spam rather than prose.
SYMBOLS = b"#*$%&|<>"

_LOWER_CASE = bytes(range(ord("a"), ord("z") + 1))
_NOT_LETTERS = bytes(byte for byte in range(0x80) if not chr(byte).isalpha())
_LIST_ITEM = re.compile(r"\s*[-*•‣◦]\s")
_SAMPLE_TASKS = 4


class Document:
    """Lazily computed quality metrics for one text.

    Words are split on ASCII whitespace, and lines on line feeds.
    """

    def __init__(self, text: str):
        self.text = text
        self.data = text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> list[str]:
        """The non-blank lines."""
        return [line for line in self.text.split("\n") if line.strip(" \t\v\f\r")]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points in words."""
        return len(self.text) - self.count(b" \t\n\v\f\r")

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a word trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        return len({start + offset for start in starts for offset in range(3)})

    def count(self, characters: bytes) -> int:
        """Count the occurrences of any of the given ASCII characters."""
        return len(self.data) - len(self.data.translate(None, characters))


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects documents. It must not rely on other rules having passed."""

    name: str
    rejects: Callable[[Document], bool]


def _share_of_lines(doc: Document, predicate: Callable[[str], object]) -> float:
    return sum(1 for line in doc.lines if predicate(line)) / max(len(doc.lines), 1)


# Mostly based on Rae et al., "Scaling Language Models" (2021), without its English-only rules.
RULES = (
    Rule("too_short", lambda doc: doc.n_words < 50),
    Rule("repeated_words", lambda doc: 2 * doc.n_repeat_words > doc.n_words),
    Rule("repeated_lines", lambda doc: 2 * doc.n_dup_lines > len(doc.lines)),
    Rule("symbols", lambda doc: 10 * doc.n_symbols > doc.n_words),
    Rule(
        "word_length",
        lambda doc: not 3 * doc.n_words <= doc.word_chars <= 10 * doc.n_words,
    ),
    Rule("few_letters", lambda doc: 2 * doc.count(_NOT_LETTERS) > len(doc.text)),
    Rule(
        "shouting",
        lambda doc: doc.count(_LOWER_CASE.upper()) > max(50, doc.count(_LOWER_CASE)),
    ),
    Rule("lists", lambda doc: _share_of_lines(doc, _LIST_ITEM.match) > 0.9),
    Rule(
        "ellipses",
        lambda doc: _share_of_lines(
            doc, lambda line: line.rstrip().endswith(("...", "…"))
        )
        > 0.3,
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: CPU seconds per rule, and document counts per set of rejecting rules."""

    seconds: dict[str, float]
    rejections: dict[frozenset[str], int]

    def order(self, rules: Sequence[Rule]) -> list[Rule]:
        """Order rules greedily by rejections per second, ignoring documents already rejected."""
        remaining, ordered, passing = list(rules), [], dict(self.rejections)

        def priority(rule: Rule) -> tuple[float, float]:
            cost = self.seconds.get(rule.name, 0) + 1e-9
            return (
                sum(n for names, n in passing.items() if rule.name in names) / cost,
                -cost,
            )

        while remaining:
            ordered.append(best := max(remaining, key=priority))
            remaining.remove(best)
            passing = {
                names: n for names, n in passing.items() if best.name not in names
            }
        return ordered


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2_000
) -> RuleProfile:
    """Profile every rule on about ``sample_size`` documents, without sharing cached metrics."""

    def profile_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            texts = batch[0].to_pylist()
            seconds = np.zeros(len(rules))
            rejected_by = [[] for _ in texts]
            for i, rule in enumerate(rules):
                start_time = time.thread_time()
                for text, names in zip(texts, rejected_by):
                    if rule.rejects(Document(text)):
                        names.append(rule.name)
                seconds[i] = (time.thread_time() - start_time) / len(texts)
            yield rejected_by, [seconds] * len(texts)

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = (
        docs.select(text_or_empty("text"))
        .sample(fraction, seed=0)
        .repartition(_SAMPLE_TASKS)
    )
    profiled = map_batches(
        sample, profile_batches, "names array<string>, seconds array<double>"
    )
    total_seconds = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    outcomes = profiled.groupBy("names").agg(F.count("*"), total_seconds).collect()
    return RuleProfile(
        {rule.name: sum(row[2][i] for row in outcomes) for i, rule in enumerate(rules)},
        {frozenset(names): count for names, count, _ in outcomes},
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    verdict: str = "rejected_by",
) -> DataFrame:
    """Add the ``verdict`` column: the name of the first rule that rejects ``text``, or null.

    The profiling sample never affects whether a row is rejected, but may affect which rule is
    reported when several apply. ``measures`` lists integer attributes of ``Document`` to add as
    columns for every row. Null or empty text has no words and is rejected as too short. Rows are
    evaluated independently, so duplicates get the same verdict.
    """
    ordered_rules = profile_rules(docs, rules).order(rules)

    def evaluate_text(text: str) -> tuple:
        doc = Document(text)
        rejected_by = next(
            (rule.name for rule in ordered_rules if rule.rejects(doc)), None
        )
        return *(getattr(doc, name) for name in measures), rejected_by

    def evaluate_batch(texts: pa.Array) -> Columns:
        return [*zip(*map(evaluate_text, texts.to_pylist()))]

    added_schema = ", ".join(
        [*(f"{name} long" for name in measures), f"{verdict} string"]
    )
    return with_columns(docs, text_or_empty("text"), evaluate_batch, added_schema)


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged."""
    verdict = unique_name()
    return (
        apply_quality_rules(docs, rules, verdict=verdict)
        .filter(col(verdict).isNull())
        .drop(verdict)
    )
