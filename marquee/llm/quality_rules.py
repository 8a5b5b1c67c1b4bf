"""Rejecting junk documents by a short-circuit cascade of rules, in native expressions only.

A document leaves the cascade at the first rule that rejects it. Each rule's cost and selectivity are measured on a
sample, and the rule that rejects most of the remaining documents per unit of cost goes next (Babu, Motwani, Munagala,
Nishizawa and Widom, SIGMOD 2004). The order changes the time taken and which rule is named, never the verdict.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    isnull,
    length,
    lit,
    octet_length,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from marquee.llm import text_measures as measure
from marquee.llm.frames import bind, sample_by_hash, sanitise_text
from marquee.workspace import cached

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 500

# Below this, the difference between two timings is noise.
_MIN_COST_SECONDS = 0.005

_log = logging.getLogger(__name__)


class QualityRule(NamedTuple):
    """``rejects`` maps a text, which is never null, to whether the document must go."""

    name: str
    rejects: Callable[[Column], Column]


def is_too_short(n_words: Column) -> Column:
    """Whether there are too few words to learn from."""
    return n_words < MIN_WORDS


def is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    """Whether too much of a text is passages that it holds more than once."""
    return 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words.cast("bigint")


def _make_word_predicate(
    test: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    return lambda text: bind(measure.extract_words(text), test)


def _has_odd_word_length(words: Column) -> Column:
    return ~try_divide(measure.count_word_chars(words), size(words)).between(2, 20)


def _has_repeated_lines(text: Column) -> Column:
    return bind(
        measure.non_blank_lines(text),
        lambda lines: 2 * measure.count_duplicates(lines) > size(lines),
    )


def _char_ratio_above(char_class: str, share: float) -> Callable[[Column], Column]:
    return lambda text: measure.count_chars(text, char_class) > share * length(text)


BASE_RULES = (
    QualityRule(
        "too_short", _make_word_predicate(lambda words: is_too_short(size(words)))
    ),
    QualityRule(
        "repeated_passages",
        _make_word_predicate(
            lambda words: is_repetitive(
                measure.count_repeated_ngram_words(words), size(words)
            )
        ),
    ),
)
STYLE_RULES = (
    QualityRule("symbols", _char_ratio_above(measure.SYMBOLS, 0.04)),
    QualityRule("capitals", _char_ratio_above(r"\p{Lu}", 0.3)),
    QualityRule("digits", _char_ratio_above("0-9", 0.4)),
    QualityRule("repeated_lines", _has_repeated_lines),
    QualityRule(
        "stutter",
        _make_word_predicate(
            lambda words: measure.count_consecutive_duplicates(words)
            > 0.3 * size(words)
        ),
    ),
    QualityRule("word_length", _make_word_predicate(_has_odd_word_length)),
)
RULES = BASE_RULES + STYLE_RULES


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The rows, with all their columns, whose ``text`` no rule rejects.

    A null text counts as empty, and so as too short. Texts of any length are judged whole. Each row is judged on
    its own, so repeated rows share a verdict and no other column matters. A rule that gives null does not reject.
    """
    return docs.filter(
        isnull(
            first_failed_rule(
                plan_rule_order(docs, rules, sample_rows), sanitise_text()
            )
        )
    )


def build_quality_report(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STYLE_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Every row's ``doc_id`` with its measures, ``base_failed`` and the verdict ``kept``.

    The measures settle the ``BASE_RULES``, and the documents that pass those go through the cascade of ``rules``.
    The defaults give the verdicts of :func:`drop_low_quality`, for odd rows too.
    """
    text = col("text")

    def measures(words: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            measure.count_word_chars(words).alias("word_chars"),
            measure.count_chars(text, measure.SYMBOLS).alias("n_symbols"),
            measure.count_duplicates(measure.non_blank_lines(text)).alias(
                "n_dup_lines"
            ),
            measure.count_repeated_ngram_words(words).alias("n_repeat_words"),
        )

    texts = docs.select("doc_id", sanitise_text().alias("text"))
    # Coming out of a generator, the measures are computed once however often the caller's plan refers to them.
    measured = texts.select(
        "*", inline_outer(transform(array(measure.extract_words(text)), measures))
    )
    base_failed = is_too_short(col("n_words")) | is_repetitive(
        col("n_repeat_words"), col("n_words")
    )
    kept = ~base_failed & isnull(
        first_failed_rule(plan_rule_order(docs, rules, sample_rows), text)
    )
    return measured.withColumns({"base_failed": base_failed, "kept": kept}).drop("text")


def first_failed_rule(rules: Sequence[QualityRule], text: Column) -> Column:
    """The name of the first rule that rejects ``text``, or null. Later rules are not evaluated."""
    return coalesce(
        *(when(rule.rejects(text), rule.name) for rule in rules),
        lit(None).cast("string"),
    )


def plan_rule_order(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[QualityRule]:
    """The rules in the order that is cheapest for a sample of at most ``sample_rows`` documents."""
    verdicts = [coalesce(rule.rejects(col("text")), lit(False)) for rule in rules]
    with cached(
        sample_by_hash(
            docs.select("doc_id", sanitise_text().alias("text")), sample_rows
        )
    ) as sample:
        outcomes = {
            tuple(outcome): count
            for outcome, count in sample.groupBy(array(*verdicts)).count().collect()
        }
        overhead = _time_expression(sample, octet_length("text"))
        costs = [
            max(_time_expression(sample, verdict) - overhead, _MIN_COST_SECONDS)
            for verdict in verdicts
        ]
    cascade = [rules[number] for number in order_by_rejection_per_cost(outcomes, costs)]
    _log.info("quality cascade: %s", ", ".join(rule.name for rule in cascade))
    return cascade


def order_by_rejection_per_cost(
    outcomes: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Rule numbers in cascade order, given how many documents got each combination of verdicts.

    A rule earns nothing for documents that an earlier rule rejects. Ties go to the cheaper rule, then the first.
    """
    order: list[int] = []
    waiting = sorted(range(len(costs)), key=costs.__getitem__)
    while waiting:
        rejected = {
            rule: sum(count for outcome, count in outcomes.items() if outcome[rule])
            for rule in waiting
        }
        best = max(waiting, key=lambda rule: rejected[rule] / costs[rule])
        outcomes = {
            outcome: count for outcome, count in outcomes.items() if not outcome[best]
        }
        waiting.remove(best)
        order.append(best)
    return order


def _time_expression(sample: DataFrame, value: Column) -> float:
    writer = sample.select(value.alias("value")).write.format("noop").mode("append")
    started = time.perf_counter()
    writer.save()
    return time.perf_counter() - started
