"""Test the built-in queries on sample data: exact results where possible, accuracy otherwise."""

import hashlib
import math
import random
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from dimweave.llm import queries, sql
from dimweave.llm.licenses import BASE_NOTICES
from tests.llm.made_up import documents, split_normalized_words, generate_text
from tests.llm.test_language_model import tokenize_text
from tests.llm.test_repeated_substrings import (
    find_passages_brute_force,
    find_repeats_brute_force,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.01")


def read_column_by_doc_id(folder: str, table: str, column: str) -> dict:
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("name", ["rule_verdicts", "benchmark_overlap"])
def test_queries_match_reference_sql(spark, folder, name):
    result_df = getattr(queries, name)(spark, folder)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = conn.sql(sql.build_statement(name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels(spark, folder, query, label):
    labels = read_column_by_doc_id(folder, "labels", label)
    rows = query(spark, folder).collect()
    assert all(
        row.held_out == (fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in rows
    )
    eval_rows = [
        row for row in rows if row.held_out and labels.get(row.doc_id) is not None
    ]
    assert sum(row.predicted == labels[row.doc_id] for row in eval_rows) >= 0.94 * len(
        eval_rows
    )


def test_predicts_held_out_languages(spark, folder):
    langs, texts = (
        read_column_by_doc_id(folder, "documents", column)
        for column in ("lang", "text")
    )
    rows = queries.document_languages(spark, folder).collect()
    assert all(row.held_out == (fold(row.doc_id, 4) == 2) for row in rows)
    eval_rows = [
        row for row in rows if row.held_out and langs[row.doc_id] and texts[row.doc_id]
    ]
    assert sum(row.lang_pred == langs[row.doc_id] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_repeated_bytes_matches_brute_force(spark, samples):
    sample_dir = str(samples / "sf0.001")
    rows = list(read_column_by_doc_id(sample_dir, "documents", "text").items())
    repeats = find_repeats_brute_force(rows, 400)
    passages = dict(find_passages_brute_force(rows, 50))
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        + (sum(end - start for start, end in passages[doc_id]), len(passages[doc_id]))
        for doc_id, size, spans, remaining_bytes in repeats
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_dir), expected)


def test_reports_duplicate_passage_below_removal_threshold(spark, tmp_path):
    rng = random.Random(1)
    passage = generate_text(rng, 51)
    assert len(passage) < 400
    texts = [
        f"{generate_text(rng, 90)} {passage}",
        f"{passage} {generate_text(rng, 9)}",
        generate_text(rng, 200),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.repeated_bytes(spark, str(tmp_path))
    assert_same_rows(
        result_df.select("doc_id", "n_removed", "n_passage_bytes", "n_passages"),
        [(0, 0, len(passage), 1), (1, 0, len(passage), 1), (2, 0, 0, 0)],
    )


def test_license_notices(spark, folder):
    expected = []
    for doc_id, text in read_column_by_doc_id(folder, "documents", "text").items():
        words = split_normalized_words(text)
        phrases = (
            (i, " ".join(words[i : i + n])) for i in range(len(words)) for n in (2, 4)
        )
        matches = {
            i: BASE_NOTICES[phrase] for i, phrase in phrases if phrase in BASE_NOTICES
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        expected.append(
            (doc_id, len(words), *match_stats, ",".join(sorted(set(matches.values()))))
        )
    assert_same_rows(
        queries.license_notices(spark, folder).drop("labels", "score"), expected
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, folder
):
    tokens = {
        doc_id: tokenize_text(text)
        for doc_id, text in read_column_by_doc_id(folder, "documents", "text").items()
    }
    counts = Counter(
        token for doc_id in tokens if fold(doc_id, 5) != 1 for token in tokens[doc_id]
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    rows = queries.language_model_scores(spark, folder).collect()
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        baseline_score = pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
            rel=1e-10,
        )
        assert row[1:6] == (
            fold(row.doc_id, 5) == 1,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            baseline_score,
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_source_mix_approximates_total_word_count_with_ordered_positions(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.02
    )
    positions = [row.first_position for row in rows if row.taken]
    assert positions == sorted(positions)
