"""Parse raw CDC payloads into row changes, classifying each and selecting its row image."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dimweave.functions import json_text
from dimweave.plans.sizing import spread

# The start and complete markers delimit a full load of a source table and carry no row data.
BOOTSTRAP_START = "bootstrap-start"
BOOTSTRAP_COMPLETE = "bootstrap-complete"
BOOTSTRAP_INSERT = "bootstrap-insert"

_HEADER_FIELDS = ("database", "table", "type", "ts")
_IMAGE_FIELDS = ("data", "old")

_KIND_EXPR = f"""CASE
    WHEN coalesce(payload, '') = '' THEN 'empty'
    WHEN _header IS NULL THEN 'bad_json'
    WHEN _header[2] IN ('{BOOTSTRAP_START}', '{BOOTSTRAP_COMPLETE}') THEN 'marker'
    WHEN _header[2] = 'delete' THEN 'delete'
    ELSE 'put' END"""
_SOURCE_TIME_EXPR = r"""timestamp_seconds(bigint(
    IF(_header[3] RLIKE r'\A[0-9]{10}\z', _header[3], NULL)))"""


def parse_headers(records: DataFrame) -> DataFrame:
    """Parse the header fields of each ``payload``, at half the cost of parsing its row images.

    ``kind`` is 'empty', 'bad_json', 'marker', 'delete' if the type is exactly 'delete', or else
    'put'. ``source_db``, ``source_table`` and ``change_type`` are nullable strings.
    ``source_time`` is null unless ``ts`` is ten digits.
    """
    return _parse(records, {}, object_type=json_text.SKIPPED_OBJECT_SCHEMA)


def parse_changes(records: DataFrame) -> DataFrame:
    """Like :func:`parse_headers`, but also add ``image``, the row as a map of verbatim strings.

    The image is ``old`` for a delete that has it, otherwise ``data``. It is null if neither exists.
    """
    is_delete = f"{json_text.field_as_text('doc.type')} = 'delete'"
    image = json_text.object_to_text_map(
        f"coalesce(IF({is_delete}, doc.old, NULL), doc.data)"
    )
    return _parse(records, {"image": image})


def parse_both_images(records: DataFrame) -> DataFrame:
    """Like :func:`parse_changes`, but also add the ``data`` and ``old`` maps."""
    parsed = _parse(
        records,
        {name: json_text.object_to_text_map(f"doc.{name}") for name in _IMAGE_FIELDS},
    )
    return parsed.selectExpr(
        "*", "coalesce(IF(change_type = 'delete', old, NULL), data) AS image"
    )


def parse_field_types(records: DataFrame) -> DataFrame:
    """Like :func:`parse_headers`, but add ``field_types``, the JSON type of each ``data`` field."""
    return _parse(
        records,
        {"field_types": json_text.object_to_type_map("doc.data")},
        keep_types=True,
    )


def row_changes(changes: DataFrame) -> DataFrame:
    """Filter out bootstrap markers, empty records and bad JSON. Unknown and null types are kept."""
    return changes.filter("kind IN ('put', 'delete')")


def with_named_table(records: DataFrame) -> DataFrame:
    """Add ``named_table``, the payload's only possible source table, without parsing the JSON.

    It is null unless the payload has no escapes and contains the ``table`` key exactly once.
    """
    suffix_expr = """substr(payload, nullif(instr(payload, '"table"'), 0) + 7)"""
    table_expr = r"""IF(
        startswith(_rest, ':"') AND NOT contains(_rest, 'table"') AND NOT contains(payload, r'\'),
        substring_index(substr(_rest, 3), '"', 1), NULL)"""
    return records.selectExpr("*", f"{suffix_expr} AS _rest").selectExpr(
        *records.columns, f"{table_expr} AS named_table"
    )


def parse_table_changes(records: DataFrame, table: str) -> DataFrame:
    """Parse one table's changes, first filtering out records known to belong to other tables."""
    named_table = col("named_table")
    candidates = with_named_table(records).filter(
        named_table.isNull() | (named_table == table)
    )
    return parse_changes(candidates.drop("named_table")).filter(
        col("source_table") == table
    )


def _parse(records: DataFrame, image_exprs: Mapping[str, str], **options) -> DataFrame:
    if "seq" in records.columns and not records.isStreaming:
        records = spread(records, "seq")
    header = f"IF(doc IS NULL, NULL, array({', '.join(f'doc.{name}' for name in _HEADER_FIELDS)}))"
    outputs = {
        "_header": f"transform({header}, field -> {json_text.field_as_text('field')})",
        **image_exprs,
    }
    parsed = json_text.with_json_struct(
        records, "payload", _HEADER_FIELDS, _IMAGE_FIELDS, outputs, **options
    )
    return parsed.selectExpr(
        *records.columns,
        f"{_KIND_EXPR} AS kind",
        "_header[0] AS source_db",
        "_header[1] AS source_table",
        "_header[2] AS change_type",
        f"{_SOURCE_TIME_EXPR} AS source_time",
        *image_exprs,
    )
