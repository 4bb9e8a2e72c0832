"""Test that each pipeline stage removes only the bad data injected for it."""

import random

import corpus_pipeline
from dimweave.plans.constants import create_literal_df
from dimweave.session import settings
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, measure_peak_bytes


def write_corpus_folder(spark, folder, docs_df, labels=(), benchmark_items=()) -> str:
    tables = {
        "documents": docs_df,
        "labels": create_literal_df(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_literal_df(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_removes_injected_data_and_keeps_clean_and_edge_case_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: generate_text(rng, 150) for doc_id in range(80)}
    # Nonsense words stand in for toxic terms.
    toxic = {
        n: f"{generate_text(rng, 40)} grolb fnurz kaki grolb" for n in range(100, 130)
    }
    passage = generate_text(rng, 51)
    benchmark_text = generate_text(rng, 15)
    short_passage = generate_text(rng, 48)
    clean |= {doc_id: f"{clean[doc_id]} {short_passage}" for doc_id in (2, 3)}
    injected = {
        200: clean[0],
        201: f"{clean[1]} kaki",
        202: f"{generate_text(rng, 100)} 1{passage}",
        203: f"{passage}2 {generate_text(rng, 100)}",
        204: f"{generate_text(rng, 50)} {benchmark_text}",
    }
    rows = [
        *(clean | toxic | injected).items(),
        *(row[:2] for row in generate_edge_case_rows()),
    ]
    labels = [(doc_id, 1, int(doc_id in toxic)) for doc_id in clean | toxic]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = corpus_pipeline.run(
        spark,
        write_corpus_folder(spark, tmp_path, docs_df, labels, [(1, benchmark_text)]),
    )

    trimmed = [(doc_id, injected[doc_id].replace(passage, "")) for doc_id in (202, 203)]
    edge_cases = {
        row[:2]
        for row in generate_edge_case_rows()
        if (row[1] or "").strip() and row[0] != 9009
    }
    result_rows = result_df.collect()
    assert result_df.columns == [*docs_df.columns, "epoch", "position"]
    assert_same_rows(
        [row[:2] for row in result_rows], [*clean.items(), *trimmed, *edge_cases]
    )
    assert all(
        row.n_chars == len(row.text) and row[5:-2] == CONFLICTING_COLUMNS
        for row in result_rows
    )


def test_training_on_remote_folder_uses_bounded_driver_memory(spark, tmp_path):
    rng = random.Random(2)
    # Nonsense words stand in for toxic terms; all other words are random hex strings.
    rows = [
        (n, rng.randbytes(600).hex(" ", 6) + " grolb fnurz" * (n % 2))
        for n in range(2000)
    ]
    write_corpus_folder(
        spark, tmp_path, documents(spark, rows), [(n, 1, n % 2) for n, _ in rows]
    )

    def run_toxicity_filter() -> None:
        docs_df = spark.read.parquet("viewfs://store/corpus/documents.parquet")
        filtered_df = corpus_pipeline.filter_toxicity(
            spark, docs_df, "viewfs://store/corpus"
        )
        assert sorted(row.doc_id for row in filtered_df.collect()) == list(
            range(0, 2000, 2)
        )

    with settings(
        spark, {"fs.viewfs.mounttable.store.link./corpus": tmp_path.as_uri()}
    ):
        assert measure_peak_bytes(run_toxicity_filter) < 64 << 20


def test_empty_input(spark, tmp_path):
    folder = write_corpus_folder(spark, tmp_path, documents(spark, []))
    assert corpus_pipeline.run(spark, folder).collect() == []
