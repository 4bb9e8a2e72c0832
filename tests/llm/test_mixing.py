"""Test that data mixing meets per-source targets, follows the schedule and is deterministic."""

import random
from collections import Counter

import pytest

from dimweave.llm.mixing import MixBudget, mix_documents, place_documents
from dimweave.llm.queries import round_robin_schedule
from dimweave.plans.constants import create_literal_df
from tests.llm.made_up import (
    documents,
    generate_edge_case_rows,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def create_schedule_df(spark, rows):
    return create_literal_df(spark, rows, "source string, weights array<double>")


def compute_expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_respects_targets_and_caps_with_edge_case_rows(spark):
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["b", "c", "c", "d", None]
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 60)), "ka", rng.choice(sources))
        for doc_id in range(900)
    ]
    rows += [*generate_edge_case_rows(long_words=3000), (901, "", "ka", "wordless")]
    sizes, max_doc_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_on_whitespace(text))
        max_doc_sizes[source] = max(
            max_doc_sizes[source], len(split_on_whitespace(text))
        )
    targets = compute_expected_targets(sizes)

    docs = with_conflicting_columns(documents(spark, rows))
    placements = place_documents(docs, round_robin_schedule(docs)).collect()
    sampled_sizes = Counter()
    assert_same_rows(
        [r[:3] for r in placements],
        [(r[0], r[3], len(split_on_whitespace(r[1]))) for r in rows],
    )
    for row in placements:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )

    reordered_docs = documents(spark, rows[::-1], partitions=1)
    assert_same_rows(
        place_documents(reordered_docs, round_robin_schedule(reordered_docs)),
        placements,
    )


def test_mix_is_sorted_and_source_proportions_follow_schedule(spark):
    rows = [
        (n, "w " * 10, None, ["early", "late", "unlisted"][n % 3]) for n in range(1200)
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'x' AS position"
    )
    schedule_df = create_schedule_df(
        spark, [("early", [4.0, 2.0, 0.0]), ("late", [0.0, 2.0, 4.0])]
    )
    mixed_df = mix_documents(docs, schedule_df, MixBudget(share=4 / 3))
    assert mixed_df.columns == [*docs.columns[:-1], "epoch", "position"]

    mixed_rows = mixed_df.collect()
    assert Counter(row.epoch for row in mixed_rows) == {0: 800, 1: 800}
    assert all(abs(row.position - 10 * i) <= 15 for i, row in enumerate(mixed_rows))
    for decile in range(10):
        n_late = sum(
            row.source == "late"
            for row in mixed_rows[160 * decile : 160 * (decile + 1)]
        )
        assert n_late / 160 == pytest.approx((decile + 0.5) / 10, abs=0.02)


@pytest.mark.parametrize(
    "rows", [[("a", [1.0])], [("a", [1.0, -1.0])], [("a", [1.0, 1.0])] * 2]
)
def test_rejects_invalid_schedule(spark, rows):
    with pytest.raises(ValueError, match="schedule"):
        place_documents(documents(spark, []), create_schedule_df(spark, rows))


def test_handles_empty_corpus(spark):
    docs = documents(spark, [])
    assert mix_documents(docs, round_robin_schedule(docs)).collect() == []
