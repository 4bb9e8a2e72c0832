"""Small corpora that are made up for the tests: invented languages, junk and mock insults."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dimweave.plans.constants import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "to", "na", "ni", "mo", "ra", "shi"],
    "öl": ["öl", "üb", "sch", "ung", "ber", "eit", "äch", "pf", "en", "ta"],
    "жа": ["жа", "бо", "ви", "ду", "ле", "мя", "ны", "ро", "сю", "ще"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "id",
        "checksum",
        "bytes",
        "removed",
        "digest",
        "size",
        "slice",
        "draw",
    ),
    *(
        "label",
        "score",
        "matches",
        "n_words",
        "kept",
        "target",
        "signature",
        "found",
        "a.b",
    ),
)


def generate_text(rng: random.Random, words: int, lang: str = "ka") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def generate_edge_case_rows(long_words: int = 30_000) -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, and duplicate ids, texts and rows."""
    rng = random.Random(99)
    duplicate_row_text = generate_text(rng, 90)
    shared_text = generate_text(rng, 90, "öl")
    return [
        (9001, None, None, None),
        (9002, "", "ka", "web"),
        (9003, " \n\t ", "ka", None),
        (9004, "?! 12", None, "web"),
        (9005, "Ka", "ka", "Web"),
        (None, generate_text(rng, 40, "жа"), "жа", "books"),
        (None, None, None, None),
        (9006, duplicate_row_text, "ka", "books"),
        (9006, duplicate_row_text, "ka", "books"),
        (9007, generate_text(rng, 30), "ka", "é"),
        (9007, generate_text(rng, 35), "ka", "é"),
        (-9008, shared_text, "öl", "web"),
        (9009, shared_text, "öl", None),
        (9010, generate_text(rng, long_words), "ka", "web"),
    ]


def documents(spark, rows, partitions: int = 2) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return create_literal_df(spark, padded_rows, DOCUMENTS_SCHEMA).coalesce(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
