"""Test suffix arrays and substring deduplication against brute-force Python references."""

import os
import random
import re
from collections import Counter

import hypothesis
import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from dimweave.llm.repeated_substrings import find_repeats, remove_repeats
from dimweave.llm.suffix_array import permuted_lcp_array, suffix_array
from dimweave.session import settings
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

_BYTE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"abaab" * 3]), max_size=40
)
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def find_repeats_brute_force(rows, window):
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for row, text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"x" * window
        remaining_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield row[0], len(text), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], remaining_bytes


def find_passages_brute_force(rows, words):
    texts = [(row[1] or "").encode() for row in rows]

    def iter_ngrams(text):
        tokens = text.split()
        matches = list(re.finditer(rb"\S+", text))
        for i in range(len(matches) - words + 1):
            yield b" ".join(tokens[i : i + words]), matches[i].start(), matches[
                i + words - 1
            ].end()

    counts = Counter(ngram for text in texts for ngram, _, _ in iter_ngrams(text))
    for row, text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for ngram, start, end in iter_ngrams(text):
            if counts[ngram] > 1:
                repeat_mask[start:end] = b"x" * (end - start)
        yield row[0], [match.span() for match in re.finditer(b"x+", repeat_mask)]


@hypothesis.settings(max_examples=300, deadline=None, derandomize=True)
@given(_BYTE_CHUNKS.map(b"".join) | st.binary(max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(data)
    sorted_suffixes = [text[start:] for start in suffixes]
    assert sorted_suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected_lcp


def test_suffix_array_handles_deep_recursion_and_large_alphabets():
    previous, fibonacci = [70_000], [70_000, 3]
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    expected = sorted(range(len(fibonacci)), key=lambda start: fibonacci[start:])
    assert suffix_array(np.array(fibonacci)).tolist() == expected


def test_lcp_array_handles_multibyte_symbols():
    text = random.Random(4).choices([0, 1, 256, 257, 65_536, 65_537], k=3000) + [0] * 5
    data = np.array(text, np.int32)
    suffixes = suffix_array(data)
    sorted_suffixes = [text[start:] for start in suffixes]
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([[], *sorted_suffixes], sorted_suffixes)
    ]
    assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected_lcp


def test_find_repeats_handles_boundary_lengths_overlaps_and_edge_cases(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text = (
        generate_text(rng, 200) for _ in range(3)
    )
    rows = [
        *generate_edge_case_rows(),
        (1, f"1{at_threshold[:400]}2{below_threshold[:399]}3"),
        (2, f"{below_threshold[:399]}4{at_threshold[:400]}"),
        (3, "z" * 401),
        (4, "y" * 400),
        (5, generate_text(rng, 50) + " tick tock" * 2000),
        (6, split_text[:300]),
        (7, split_text[300:600]),
        (8, split_text),
        (9, generate_edge_case_rows()[-1][1][(1 << 17) - 150 :][:450]),
    ]
    result_df = find_repeats(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(result_df, find_repeats_brute_force(rows, 400))


def test_finds_all_repeats_when_skewed_anchors_need_extra_passes(spark):
    rng = random.Random(2)
    boilerplate = generate_text(rng, 9)[:28]
    original = generate_text(rng, 20)
    rows = [(0, original)] * 40
    for doc_id in range(1, 120):
        prefix, suffix = ("".join(rng.choices("ab", k=14)) for _ in range(2))
        cutoff = rng.randrange(len(original))
        rows += [
            (doc_id, prefix + boilerplate + suffix),
            (-doc_id, f"{original[:cutoff]}{doc_id}"),
        ]
    with settings(spark, _NO_COALESCE_CONF):
        actual = find_repeats(
            documents(spark, rows), window=40, pieces_per_anchor=6
        ).collect()
    assert_same_rows(actual, find_repeats_brute_force(rows, 40))


def test_remove_repeats_preserves_valid_utf8_and_all_columns(spark):
    rows = [(1, "aä0123456789öb"), (2, "cĤ0123456789üd"), (3, None), (4, "short")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = remove_repeats(docs_df, window=10)
    assert deduplicated_df.columns == docs_df.columns
    actual = [(*row[:2], row[5:]) for row in deduplicated_df.collect()]
    expected_texts = ["ab", "cd", None, "short"]
    assert_same_rows(
        actual,
        [(n, text, CONFLICTING_COLUMNS) for n, text in enumerate(expected_texts, 1)],
    )


def test_removes_duplicate_passages_shorter_than_byte_window(spark):
    rng = random.Random(3)

    def generate_letters(num_words: int) -> str:
        return " ".join(rng.choices("abcdefgh", k=num_words))

    at_threshold = generate_letters(50)
    mixed = f"{generate_letters(40)} {generate_text(rng, 11)}"
    below_threshold = generate_letters(49)
    regular = generate_text(rng, 60)
    long_text = generate_letters(70_000)
    cross_chunk = long_text[(1 << 17) - 60 :][:121]
    long_text = long_text.replace(cross_chunk, f"<{cross_chunk}>")
    texts = [
        at_threshold,
        f"{generate_text(rng, 80)}1{at_threshold}2{generate_text(rng, 80)}",
        f"3{mixed}4{generate_letters(300)}5{below_threshold}6",
        f"{below_threshold}7{generate_text(rng, 70)}8{regular}9{mixed}",
        f"{regular}({cross_chunk})",
        long_text,
        at_threshold[:49],
        at_threshold[49:],
        "",
    ]
    deduplicated_df = remove_repeats(
        documents(spark, enumerate(texts), 1), window=240, least_words=50
    )
    repeat_pattern = "|".join((at_threshold, mixed, regular, cross_chunk))
    expected = [
        (doc_id, re.sub(repeat_pattern, "", text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_passage_detection_handles_threshold_whitespace_chunking_and_edge_cases(spark):
    rng = random.Random(5)
    at_threshold = generate_text(rng, 50, "öl")
    below_threshold = generate_text(rng, 49)
    split_words = generate_text(rng, 80).split()
    long_text_words = generate_edge_case_rows()[-1][1].split()
    rows = [
        *generate_edge_case_rows(),
        (1, f"1 {at_threshold} 2 {below_threshold} 3"),
        (2, f"{below_threshold} 4 " + at_threshold.replace(" ", "\r\n\t") + "\n"),
        (3, f"{at_threshold}s {at_threshold.upper()}"),
        (4, "z " * 51),
        (5, "y " * 50),
        (6, generate_text(rng, 50) + " tick tock" * 2000),
        (7, " ".join(split_words[:40])),
        (8, " ".join(split_words[40:])),
        (9, " ".join(split_words)),
        (10, " ".join(long_text_words[(1 << 17) // 6 - 1 :][:51])),
        (11, "x" * 140_000),
        (12, " " * 140_000),
    ]
    actual = find_repeats(
        with_conflicting_columns(documents(spark, rows)), passage_words=50
    ).collect()
    assert_same_rows([row[:4] for row in actual], find_repeats_brute_force(rows, 400))
    assert_same_rows(
        [(row.doc_id, row.passages) for row in actual],
        find_passages_brute_force(rows, 50),
    )


def test_finds_all_passages_when_skewed_anchors_need_extra_passes(spark):
    rng = random.Random(6)
    boilerplate = generate_text(rng, 9)
    original = generate_text(rng, 30, "жа")
    rows = [(0, original)] * 40
    for doc_id in range(1, 120):
        prefix, suffix = (
            " ".join(rng.choices(["a", "bb", "ö"], k=7)) for _ in range(2)
        )
        edited = f"{original[: rng.randrange(len(original))]}{doc_id}"
        rows += [(doc_id, f"{prefix} {boilerplate}\n {suffix}"), (-doc_id, edited)]
    with settings(spark, _NO_COALESCE_CONF):
        result_df = find_repeats(
            documents(spark, rows), pieces_per_anchor=6, passage_words=14
        )
    assert_same_rows(
        result_df.select("doc_id", "passages"), find_passages_brute_force(rows, 14)
    )


def test_passage_is_not_truncated_when_followed_only_by_short_document(spark):
    passage = generate_text(random.Random(7), 50)
    rows = [(1, passage), (2, passage), (3, "x" * 60)]
    result_df = find_repeats(documents(spark, rows, 1), passage_words=50)
    assert_same_rows(
        result_df.select("doc_id", "passages"), find_passages_brute_force(rows, 50)
    )


def test_finds_no_passages_below_min_word_count(spark):
    result_df = find_repeats(
        documents(spark, [(1, " " * 60), (2, "long " * 49)]), passage_words=50
    )
    assert_same_rows(result_df.select("doc_id", "passages"), [(1, []), (2, [])])


def test_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []
