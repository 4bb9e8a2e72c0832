"""Test quality rule metrics, policies and ablations against a pure Python reference."""

import random
from collections import Counter

import pytest

from dimweave.llm import quality_rules as rules
from tests.llm.made_up import (
    documents,
    generate_edge_case_rows,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan

_RNG = random.Random(1)
_DISTINCT_WORDS = [f"word{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(60)]
EXPECTED_REASONS = {
    " ".join(_DISTINCT_WORDS[:20]): "",
    " ".join(_DISTINCT_WORDS[:19]): "too_short",
    " ".join(_DISTINCT_WORDS[:51] + _DISTINCT_WORDS[:9]): "",
    " ".join(_DISTINCT_WORDS[:50] + _DISTINCT_WORDS[:9]): "repeated_windows",
    " | ".join(_DISTINCT_WORDS): "symbols",
    " ".join(word * 3 for word in _DISTINCT_WORDS): "long_words",
    " ".join(f"{n}a" for n in range(1000, 1040)): "few_letters",
    " ".join(_DISTINCT_WORDS).upper(): "shouting",
    " ".join(f"{word} {word}" for word in _DISTINCT_WORDS): "stutter",
}
ROWS = [
    *enumerate(EXPECTED_REASONS),
    *generate_edge_case_rows(),
    (100, "a\n\n \na\na \na\r\n \na\r\n🚜 é\x0b<b>"),
    *((101 + n, " ".join(_RNG.choices("aaab", k=n * 2))) for n in range(30)),
]


def compute_text_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    return rules.materialize_rule_results(
        docs_df, str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def test_metrics_match_reference(ledger):
    metrics_df = ledger.select(ledger.columns[:6])
    assert_same_rows(
        metrics_df, [(row[0], *compute_text_metrics(row[1])) for row in ROWS]
    )


def test_rules_reject_violations_and_accept_boundary_values(ledger):
    verdicts = {row.doc_id: row for row in rules.apply_policy(ledger).collect()}
    for doc_id, reason in enumerate(EXPECTED_REASONS.values()):
        assert (verdicts[doc_id].reasons, verdicts[doc_id].kept) == (reason, not reason)
    assert (
        verdicts[9001].failed == verdicts[9002].failed == rules.RULE_BITS["too_short"]
    )


def test_ablations_match_policy_with_rule_removed(ledger):
    rows, expected = ledger.collect(), []
    for policy in rules.POLICIES:
        for name in policy.rules:
            ablated_mask = rules.Policy(0, tuple(set(policy.rules) - {name})).mask
            num_passed = sum(not row.failed & policy.mask for row in rows)
            failure_masks = [
                row.failed for row in rows if row.failed & rules.RULE_BITS[name]
            ]
            recovered_word_counts = [
                r.n_words
                for r in rows
                if r.failed & policy.mask and not r.failed & ablated_mask
            ]
            other_bits = (
                bit for other_name, bit in rules.RULE_BITS.items() if other_name != name
            )
            implied_mask = sum(
                bit for bit in other_bits if all(mask & bit for mask in failure_masks)
            )
            stats = (
                num_passed,
                len(failure_masks),
                len(recovered_word_counts),
                sum(recovered_word_counts),
                implied_mask if failure_masks else None,
            )
            expected.append((policy.version, name, *stats))
    assert_same_rows(rules.compute_rule_ablations(ledger), expected)


def test_rules_avoid_python_udfs_and_shuffles_and_handle_empty_input(spark):
    verdicts_df = rules.apply_policy(rules.evaluate_rules(documents(spark, ROWS[:2])))
    plan = get_executed_plan(verdicts_df.filter("kept"))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert (
        rules.compute_rule_ablations(
            rules.materialize_rule_results(documents(spark, []))
        ).collect()
        == []
    )
