"""Quality rules evaluated into a failure bitmask using only built-in Spark SQL functions.

The texts are scanned once: :func:`materialize_rule_results` stores each document's metrics and one
bit per failed rule. A policy is a mask over those bits, so applying another policy or measuring a
rule's impact reads only the small results table, never the corpus.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from dimweave.llm.corpus import WORD_PATTERN, doc_id, let, store, text_or_empty

REPEAT_WINDOW = 8

# Failure condition for each rule. Order determines bit position, so append new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "stutter": "100 * n_echo_words > 30 * n_words",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return reduce(operator.or_, (RULE_BITS[name] for name in self.rules), 0)

    def keeps(self) -> Column:
        """Return whether a row of rule results passes this policy."""
        return col("failed").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, ("too_short", "repeated_windows"))
STANDARD_POLICY = Policy(
    2,
    (*BASE_POLICY.rules, "symbols", "long_words", "few_letters", "shouting", "stutter"),
)
STRICT_POLICY = Policy(3, (*STANDARD_POLICY.rules, "duplicate_lines", "short_words"))
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, metrics over the full text, and the ``failed`` bitmask for each row.

    Words are split on ASCII whitespace. Null or empty text has all-zero metrics and fails only
    ``too_short``. A value exactly at a threshold passes. Duplicate rows get identical results,
    empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    text = col("text")
    tokenized = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    metrics = let(
        tokenized, lambda parts: _compute_text_metrics(text, parts.words, parts.lines)
    )
    # Use a generator so the metrics are computed only once, however they are used downstream.
    metrics = texts.select("doc_id", inline(array(metrics)))
    bits = (
        when(expr(condition), RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    )
    return metrics.withColumn("failed", reduce(operator.add, bits).cast("long"))


def materialize_rule_results(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write :func:`evaluate_rules` output to a new Parquet table at ``path``, or scratch space."""
    rule_results = evaluate_rules(docs)
    if path is None:
        return store(rule_results, "ledger")
    rule_results.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, ``policy_version`` and rejection ``reasons`` to the rule results."""
    failed_rules = (
        when(col("failed").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    )
    return rule_results.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": lit(policy.version),
            "reasons": concat_ws(",", *failed_rules),
        }
    )


def compute_rule_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Measure the impact of each rule in each policy. Empty input returns no rows.

    Returns ``policy_version``, ``rule``, ``n_kept`` (documents passing the policy), ``n_failed``
    (documents failing the rule), ``n_regained`` and ``words_regained`` (recovered by removing the
    rule), and ``implied`` (a mask of other rules that fail whenever it does, null if it never fails).
    """
    counts_by_mask = rule_results.groupBy("failed").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        struct(*map(lit, (policy.version, name, policy.mask, RULE_BITS[name])))
        for policy in policies
        for name in policy.rules
    ]
    exploded = counts_by_mask.select(
        "*", inline(array(*policy_rules)).alias("policy_version", "rule", "mask", "bit")
    )
    return exploded.groupBy("policy_version", "rule").agg(
        expr("sum(if(failed & mask = 0, docs, 0)) AS n_kept"),
        expr("sum(if(failed & bit != 0, docs, 0)) AS n_failed"),
        expr("sum(if(failed & mask = bit, docs, 0)) AS n_regained"),
        expr("sum(if(failed & mask = bit, words, 0)) AS words_regained"),
        expr("bit_and(failed & ~bit) FILTER (WHERE failed & bit != 0) AS implied"),
    )


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    consecutive_repeats = F.filter(words, lambda word, i: word == get(words, i - 1))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_letters": length(text) - regexp_count(text, lit(r"[^\p{L}\p{M}]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_echo_words": size(consecutive_repeats),
    }
    return struct(*(value.cast("long").alias(name) for name, value in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, skipping the sort if there are none."""

    def count_covered(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda text, i: struct(text.alias("text"), i.alias("at"))
        )
        n_covered = let(
            let(sort_array(indexed), _find_repeat_starts), _count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_covered).otherwise(0)

    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return when(size(words) > REPEAT_WINDOW, let(ngrams, count_covered)).otherwise(0)


def _find_repeat_starts(ordered: Column) -> Column:
    """Return the ascending start positions of duplicate n-grams. Input must be sorted by text."""

    def is_repeated(ngram: Column, i: Column) -> Column:
        prev_ngram = get(ordered, i - 1)
        next_ngram = get(ordered, i + 1)
        return (ngram.text == prev_ngram.text) | (ngram.text == next_ngram.text)

    return sort_array(F.filter(ordered, is_repeated).at)


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
