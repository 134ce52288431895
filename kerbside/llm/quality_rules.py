"""Heuristic quality rules, evaluated into per-document metrics and a failure bitmask.

Metrics are computed once, with built-in functions and no shuffle. Each failed rule sets one bit. A
policy is a mask over those bits, so applying another policy or ablating a single rule needs only
the stored results and never rereads the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    length,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from kerbside.llm.corpus import WHITESPACE, document_id, row_struct, text_or_empty

PHRASE_WORDS = 3

# Failure condition per rule. Append only: a rule's position determines its bit in stored results.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "few_letters": "100 * n_non_letters > 50 * word_chars",
    "shouting": "100 * n_capitals > 60 * (word_chars - n_non_letters)",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_many_words": "n_words > 100000",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        return col("failure_bits").bitwiseAND(self.mask)

    def accepts(self) -> Column:
        return self.violations() == 0


MINIMAL_POLICY = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *MINIMAL_POLICY.rules,
        "many_symbols",
        "few_letters",
        "shouting",
        "odd_word_length",
    ),
)
STRICT_POLICY = QualityPolicy(
    3,
    (
        *STANDARD_POLICY.rules,
        "repeated_lines",
        "mostly_bullets",
        "cut_off_lines",
        "too_many_words",
    ),
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func`` as a bound variable, so lambdas do not recompute it per element."""
    return transform(array(value), func)[0]


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        parts = (words[start + offset] for offset in range(PHRASE_WORDS))
        return struct(concat_ws(" ", *parts).alias("words"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                get(ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        starts = F.filter(ngrams, is_duplicate)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + PHRASE_WORDS - 1)
        )
        return size(array_distinct(flatten(positions)))

    last_start = size(words) - PHRASE_WORDS
    ngrams = sort_array(transform(sequence(lit(0), last_start), build_ngram))
    return when(last_start > 0, _evaluate_once(ngrams, count_covered_words)).otherwise(
        0
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        def count_chars(pattern: str) -> Column:
            return regexp_count(text, lit(pattern))

        def count_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_lines": size(lines),
            "n_non_letters": count_chars(rf"[^\p{{L}}\p{{M}}{WHITESPACE}]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_bullet_lines": count_lines(f"^[{WHITESPACE}]*[-*•][{WHITESPACE}]"),
            "n_ellipsis_lines": count_lines(rf"(\.\.\.|…)[{WHITESPACE}]*\z"),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    words = array_remove(split(text, f"[{WHITESPACE}]+"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    return _evaluate_once(
        array(words, lines), lambda parts: build_metrics(parts[0], parts[1])
    )


def _evaluate_rules(docs: DataFrame, key: Column) -> DataFrame:
    # The generator blocks predicate pushdown, so downstream filters do not recompute the metrics.
    metrics = docs.select(
        key, inline_outer(array(_compute_text_metrics(text_or_empty())))
    )
    failures = (
        expr(condition).cast("bigint") * RULE_BITS[name]
        for name, condition in RULES.items()
    )
    return metrics.withColumn(
        "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), failures)
    )


def evaluate_quality_rules(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, text metrics and ``failure_bits``.

    ``word_chars`` counts code points in words, and blank lines are not counted. ``n_dup_lines``
    counts lines that duplicate an earlier one. ``n_repeat_words`` counts the words covered by
    trigrams that occur at least twice.

    A null text is treated as empty: all its metrics are zero and it fails ``too_few_words``. Long
    texts are not truncated. Rows with null or duplicate ids are each evaluated, other columns are
    ignored, and empty input returns no rows.
    """
    return _evaluate_rules(docs, document_id())


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and, if exactly one rule rejects a row, ``decisive_rule``."""
    bits = lit(list(RULE_BITS.values())).cast("array<bigint>")
    rule_by_bit = map_from_arrays(bits, lit(list(RULE_BITS)))
    return rule_results.withColumns(
        {
            "kept": policy.accepts(),
            "policy_version": lit(policy.version),
            "decisive_rule": try_element_at(rule_by_bit, policy.violations()),
        }
    )


def ablate_rules(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return one row per ``rule`` with ``enforced``, ``n_failed`` and the effect of toggling it.

    ``documents_gained`` and ``words_gained`` give the additional documents and words retained if an
    enforced rule were disabled. They are negative or zero for a rule that would be enabled.
    """

    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0))

    def compute_effect(name: str, bit: int) -> Column:
        failures = col("failure_bits")
        accepted_if_toggled = failures.bitwiseAND(policy.mask ^ bit) == 0
        gain = accepted_if_toggled.cast("int") - policy.accepts().cast("int")
        return struct(
            lit(name).alias("rule"),
            lit(name in policy.rules).alias("enforced"),
            sum_or_zero(when(failures.bitwiseAND(bit) != 0, col("documents"))).alias(
                "n_failed"
            ),
            sum_or_zero(gain * col("documents")).alias("documents_gained"),
            sum_or_zero(gain * col("words")).alias("words_gained"),
        )

    totals_by_bitmask = rule_results.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    effects = array(*(compute_effect(name, bit) for name, bit in RULE_BITS.items()))
    return totals_by_bitmask.agg(effects.alias("effects")).select(inline("effects"))


def drop_rejected(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass ``policy``, with columns unchanged. See ``evaluate_quality_rules``."""
    return _evaluate_rules(docs, row_struct()).filter(policy.accepts()).select("row.*")
