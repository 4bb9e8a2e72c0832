"""Full snapshots of the source tables, represented as parsed changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimweave.functions import json_text
from dimweave.plans.sizing import broadcast_if_small, spread

# Among snapshot rows with the same table and seq, the last in this sort order wins.
DUMP_TIEBREAKERS = ("source_db", "payload")


def parse_dump(dump: DataFrame) -> DataFrame:
    """Parse each row as a put with an ``image``, or as 'bad_json' if it is not a JSON object."""
    records = spread(dump, "row_json").withColumnRenamed("row_json", "payload")
    image = json_text.document_to_text_map("doc")
    return json_text.with_json_map(
        records,
        "payload",
        {"kind": "IF(doc IS NULL, 'bad_json', 'put')", "image": image},
    )


def first_reads(dump: DataFrame) -> DataFrame:
    """Return the ``seq`` of the earliest snapshot of each ``source_table``."""
    return dump.groupBy("source_table").agg(expr("min(seq) AS seq"))


def filter_by_snapshots(dump: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the rows of the given snapshots, each identified by ``source_table`` and ``seq``."""
    return dump.join(
        broadcast_if_small(snapshots), ["source_table", "seq"], "left_semi"
    )
