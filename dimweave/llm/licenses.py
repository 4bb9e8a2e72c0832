"""Scan texts for license notice phrases, SPDX identifier tags and their license expressions.

One Aho-Corasick automaton matches all phrases and tags in a single pass over a text's words. Words
are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import re
from collections.abc import Iterator, Mapping
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    count,
    explode_outer,
    flatten,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type

from dimweave.llm.arrays import get_binary_buffers
from dimweave.llm.corpus import doc_id
from dimweave.llm.license_expressions import (
    RESTRICTION_SCORES,
    UNKNOWN,
    evaluate_expression,
)
from dimweave.llm.tasks import map_texts
from dimweave.llm.words import NOT_ALPHANUMERIC, split_words

# Maps each license notice phrase to its license label.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = BASE_NOTICES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "released into the public domain": "unlicense",
    "all rights reserved": "proprietary",
}
SPDX_TAG = "spdx license identifier"

_REST_OF_LINE = re.compile(rb"[ \t:]*([^\r\n]*)")
_NOTICE_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
        "expression": pa.string(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "notices": pa.list_(_NOTICE_TYPE)}
)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Find the license notices in each full text. ``notices`` maps lowercase phrases to labels.

    Phrases that overlap or start at the same word are all reported. Null or empty texts have no
    notices, duplicate rows are preserved, empty input gives empty output, and other columns are
    ignored.

    Returns one row per input row with ``doc_id``, ``n_words``, sorted ``labels``, ``restriction``
    (the highest notice score from 0 to 1, or 0 if there are no notices) and ``notices``. Each notice
    has ``word`` (the index of its first word), ``phrase``, ``labels``, ``restriction`` and
    ``expression`` (set only for SPDX tags with a valid expression).
    """
    return _scan_documents(docs, doc_id(), notices)


def license_inventory(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Aggregate ``n_docs`` and ``n_words`` by ``source`` and ``label`` (null if no notice)."""
    scanned_df = _scan_documents(docs, col("source"), notices)
    labelled_df = scanned_df.withColumn("label", explode_outer("labels"))
    return labelled_df.groupBy("source", "label").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def distinct_labels(notices: Column) -> Column:
    """Return the sorted, distinct labels of an array of notices."""
    return sort_array(array_distinct(flatten(notices.labels)))


def _scan_documents(
    docs: DataFrame, passthrough_col: Column, notices: Mapping[str, str]
) -> DataFrame:
    result_type = from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
    scan = map_texts(partial(_scan, notices=dict(notices)), col("text"), result_type)
    scanned_df = (
        docs.select(passthrough_col, scan.alias("scan"))
        .select("*", "scan.*")
        .drop("scan")
    )
    restriction = coalesce(array_max("notices.restriction"), lit(0.0))
    return scanned_df.withColumns(
        {"labels": distinct_labels(col("notices")), "restriction": restriction}
    )


def _scan(texts: pa.Array, notices: dict[str, str]) -> pa.Array:
    automaton = ahocorasick.Automaton()
    for phrase in (*notices, SPDX_TAG):
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()

    words = split_words(texts, NOT_ALPHANUMERIC)
    data, text_offsets = get_binary_buffers(texts)
    words_by_text = pa.ListArray.from_arrays(
        words.offsets.astype(np.int32), words.spellings
    )
    batch_notices = []
    for row, joined_words in enumerate(pc.binary_join(words_by_text, b" ").to_pylist()):
        word_starts = words.starts[words.offsets[row] :]
        row_notices = []
        search_end = text_offsets[row + 1]
        # Iterate in reverse so that each expression ends where the next tag begins.
        for word_index, phrase in sorted(
            _find_phrases(joined_words, automaton), reverse=True
        ):
            if phrase == SPDX_TAG:
                tag_end = word_starts[word_index + 2] + len("identifier")
                line = bytes(_REST_OF_LINE.match(data.data, tag_end, search_end)[1])
                row_notices.append(
                    (word_index, phrase, *evaluate_expression(line.decode("latin-1")))
                )
                search_end = word_starts[word_index]
            else:
                restriction = RESTRICTION_SCORES.get(
                    notices[phrase], RESTRICTION_SCORES[UNKNOWN]
                )
                row_notices.append(
                    (word_index, phrase, [notices[phrase]], restriction, None)
                )
        batch_notices.append(row_notices[::-1])
    columns = [pa.array(words.counts), pa.array(batch_notices, pa.list_(_NOTICE_TYPE))]
    return pa.StructArray.from_arrays(columns, fields=list(_SCAN_RESULT_TYPE))


def _find_phrases(
    joined_words: bytes, automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, str]]:
    """Yield the starting word index and phrase of each match in the space-separated words."""
    text = f" {joined_words.decode('latin-1')} "
    word_count = prev_end = 0
    for end, phrase in automaton.iter(text):
        word_count += text.count(" ", prev_end, end)
        prev_end = end
        yield word_count - phrase.count(" ") - 1, phrase
