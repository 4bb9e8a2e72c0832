"""Parse rules and rule events, and resolve the rule in effect at each log position.

A rule marks a source table as a dimension and defines its target table, column family, selected
columns and row key. Startup rules and rule feed records share one schema, the *rule record*, so
the same logic processes both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from dimweave.functions import json_text
from dimweave.functions.text import split_comma_list, is_identifier_column
from dimweave.plans.sizing import single_partition_if_small, inline_or_materialize
from dimweave.schemas import RULE_DATABASE, RULE_FIELDS, RULE_TABLE

_RULE_STRUCT = f"struct<{','.join(f'{name}:string' for name in RULE_FIELDS)}>"
RULE_RECORD_SCHEMA = f"seq bigint, status string, op string, before {_RULE_STRUCT}, after {_RULE_STRUCT}, payload string"

# Snapshots (r) and creates (c) set a rule, deletes (d) end one, and any other op does both.
SETS_RULE = "NOT op <=> 'd'"
ENDS_RULE = "(op IS NULL OR op NOT IN ('r', 'c'))"


def is_usable(struct_column: str = "") -> Column:
    """Check whether the rule in ``struct_column`` (by default, the top-level columns) is valid."""
    source, sink, family, columns, key = (
        f"{struct_column}.{name}".lstrip(".") for name in RULE_FIELDS
    )
    has_required_fields = expr(
        f"""coalesce({source} != '' AND {key} != '' AND left({family}, 1) NOT IN ('', ',')
                     AND replace({columns}, ',') != '', false)"""
    )
    return has_required_fields & is_identifier_column(sink)


def with_parsed_lists(rules: DataFrame) -> DataFrame:
    """Add ``families``, the ``family`` to write to, and the selected columns as ``qualifiers``."""
    return rules.withColumns(
        {
            "families": split_comma_list("sink_family"),
            "family": expr("substring_index(sink_family, ',', 1)"),
            "qualifiers": split_comma_list("sink_columns"),
        }
    )


def get_usable_rules(rule_table: DataFrame) -> DataFrame:
    """Return the valid rules in a rule table, parsed for routing."""
    return with_parsed_lists(rule_table.filter(is_usable()))


def to_snapshot_records(rule_table: DataFrame) -> DataFrame:
    """Convert a rule table to rule records with op 'r' and a null ``seq``, which sorts first."""
    return rule_table.withColumn("usable", is_usable()).selectExpr(
        "bigint(NULL) AS seq",
        "IF(usable, 'usable', 'unusable') AS status",
        "'r' AS op",
        f"CAST(NULL AS {_RULE_STRUCT}) AS before",
        f"struct({', '.join(RULE_FIELDS)}) AS after",
        f"to_json(struct({', '.join(RULE_FIELDS)})) AS payload",
    )


def parse_rule_records(
    rule_log: DataFrame, database: str = RULE_DATABASE, table: str = RULE_TABLE
) -> DataFrame:
    """Parse non-empty rule feed payloads into rule records. Duplicates are preserved.

    ``status`` is 'bad_json', 'foreign' for an event from another table, 'unusable' if an image
    required by the op is missing or invalid, or 'usable'.
    """
    fields_expr = json_text.object_to_text_map(json_text.field_as_object("doc[part]"))
    parsed = json_text.with_json_map(
        rule_log.filter("payload != ''"),
        "payload",
        {
            "malformed": "doc IS NULL",
            "op": json_text.field_as_text("doc['op']"),
            "objects": f"transform(array('source', 'before', 'after'), part -> {fields_expr})",
        },
    )
    source = col("objects")[0]
    records = parsed.withColumns(
        {
            "ours": source["db"].eqNullSafe(database)
            & source["table"].eqNullSafe(table),
            "before": expr(_rule_struct_expr("objects[1]")),
            "after": expr(_rule_struct_expr("objects[2]")),
        }
    )
    checks = {
        "after_fits": is_usable("after"),
        "names_target": is_identifier_column("before.sink_table"),
    }
    status_expr = f"""CASE
        WHEN malformed THEN 'bad_json'
        WHEN NOT ours THEN 'foreign'
        WHEN {SETS_RULE} AND NOT after_fits THEN 'unusable'
        WHEN {ENDS_RULE} AND NOT (names_target AND coalesce(before.source_table, '') != '')
            THEN 'unusable'
        ELSE 'usable' END"""
    return records.withColumns(checks).selectExpr(
        "seq", f"{status_expr} AS status", "op", "before", "after", "payload"
    )


def filter_usable_events(records: DataFrame) -> DataFrame:
    """Return the usable rule records as a rule *history*. Duplicates do not affect routing."""
    return single_partition_if_small(
        records.filter("status = 'usable'").selectExpr("seq", "op", "before", "after")
    )


def build_rule_history(startup_rules: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Return the deduplicated union of usable startup rules and usable rule feed events."""
    records = to_snapshot_records(startup_rules).union(parse_rule_records(rule_log))
    return single_partition_if_small(
        inline_or_materialize(filter_usable_events(records).distinct())
    )


def build_rule_versions(history: DataFrame) -> DataFrame:
    """Return every rule version with its validity interval, ``from_seq <= seq < to_seq``.

    A null bound is unbounded. An update that renames the source table also ends the rule for the
    old name, and an ended rule never falls back to the startup rule.
    """
    transitions = history.selectExpr(
        "seq",
        "op",
        "after",
        f"""inline(array(
            struct(IF({ENDS_RULE}, before.source_table, NULL) AS source_table, false AS sets),
            struct(IF({SETS_RULE}, after.source_table, NULL) AS source_table, true AS sets)))""",
    ).filter("source_table IS NOT NULL")
    intervals = transitions.withColumn(
        "to_seq", expr("lead(seq) OVER (PARTITION BY source_table ORDER BY seq, sets)")
    )
    return with_parsed_lists(
        intervals.filter("sets").selectExpr(
            "after.*", "op", "seq AS from_seq", "to_seq"
        )
    )


def get_current_rules(history: DataFrame) -> DataFrame:
    """Return the rules in effect at the end of the history."""
    return build_rule_versions(history).filter("to_seq IS NULL")


def _rule_struct_expr(image: str) -> str:
    """Build SQL that converts a string map to a rule struct, falling back to camelCase keys."""
    fields = []
    for name in RULE_FIELDS:
        first, *rest = name.split("_")
        camel_name = first + "".join(word.title() for word in rest)
        fields.append(f"coalesce({image}['{name}'], {image}['{camel_name}']) AS {name}")
    return f"IF({image} IS NULL, NULL, struct({', '.join(fields)}))"
