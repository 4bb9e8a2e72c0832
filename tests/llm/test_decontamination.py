"""Test benchmark contamination matches against a brute-force comparison of all word positions."""

import random

import pytest

from dimweave.llm.decontamination import drop_contaminated, find_contamination
from dimweave.plans.constants import create_literal_df
from tests.llm.made_up import (
    documents,
    generate_edge_case_rows,
    split_normalized_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def find_matches_brute_force(rows, items, window):
    for doc_id, text, *_ in rows:
        words, matches = split_normalized_words(text), []
        for item_id, item_text in set(items):
            item_words, id_str = split_normalized_words(item_text), (
                None if item_id is None else str(item_id)
            )
            for doc_pos, item_pos in (
                (i, j) for i in range(len(words)) for j in range(len(item_words))
            ):
                if words[doc_pos] != item_words[item_pos] or (
                    doc_pos
                    and item_pos
                    and words[doc_pos - 1] == item_words[item_pos - 1]
                ):
                    continue
                pairs = list(
                    zip(
                        words[doc_pos : doc_pos + len(item_words)],
                        item_words[item_pos:],
                    )
                )
                length = next(
                    (n for n, (a, b) in enumerate(pairs) if a != b), len(pairs)
                )
                if length >= min(window, len(item_words)):
                    matches.append((doc_pos, length, id_str, item_pos))
        matched_positions = {
            i
            for doc_pos, length, *_ in matches
            for i in range(doc_pos, doc_pos + length)
        }
        longest_match = max((match[1] for match in matches), default=0)
        item_ids = sorted({match[2] for match in matches} - {None})
        matches.sort(key=lambda match: (*match[:2], match[2] or "", match[3]))
        yield doc_id, len(words), len(
            matched_positions
        ), longest_match, item_ids, matches


def test_detects_excerpts_and_short_items_among_edge_case_rows(spark):
    rng = random.Random(1)
    item_words = generate_text(rng, 30, "öl").split()
    items = [
        (10, " ".join(item_words)),
        (9, "Just, three WORDS"),
        (9, "x1"),
        (3, None),
        (4, "?"),
    ]
    items += [(None, "no id"), items[0]]
    rows = [
        *generate_edge_case_rows(),
        (1, f"before {'; '.join(item_words[5:15])} after"),
        (2, f"before {' '.join(item_words[5:14])}"),
        (3, " ".join(item_words[14:20])),
        (4, f"JUST-three_words {' '.join(item_words)} x1 no id"),
        (5, "just three wordsé"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual_df = find_contamination(docs, benchmark(spark, items))
    assert_same_rows(actual_df, find_matches_brute_force(rows, items, 10))
    assert "Exchange" not in get_executed_plan(actual_df)

    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert_same_rows(clean_df, docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 4)"))


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_repetitive_text_matches_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(2)

    def generate_repetitive_text(max_words: int) -> str:
        return " ".join(rng.choices("aab", k=rng.randint(0, max_words)))

    rows = [(i // 2, generate_repetitive_text(40)) for i in range(30)] + [
        (77, "a a a a a a")
    ] * 2
    items = [(i, generate_repetitive_text(9)) for i in range(12)]
    actual_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), 4, block_bytes
    )
    assert_same_rows(actual_df, find_matches_brute_force(rows, items, 4))


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    actual_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert_same_rows(actual_df, [(1, 2, 0, 0, [], [])])
