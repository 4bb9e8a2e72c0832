"""Join row changes to their rules and convert them to keyed puts and deletes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from dimweave.functions.json_text import sorted_pairs
from dimweave.operators.changes import parse_changes, row_changes, with_named_table
from dimweave.plans.sizing import broadcast_if_small, single_partition_if_small

IS_REJECTED = "outcome IN ('bad_json', 'missing_row', 'missing_key', 'sink_missing')"
IS_APPLIED = "outcome IN ('put', 'delete')"

_RULE_COLUMNS = ("sink_table", "sink_row_key", "family", "qualifiers")


def route(changes: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Join each change to its rule by exact source table name, regardless of database.

    ``rules`` holds either one rule per table or versions with ``from_seq`` and ``to_seq``. With
    versions, each change joins the one in effect at its ``seq`` and gains ``from_seq``. ``how`` is
    the join type: 'left' keeps unmatched changes, and 'left_anti' keeps only those.
    """
    join_condition = expr("source_table = ruled_table")
    range_columns = ("from_seq", "to_seq") if "to_seq" in rules.columns else ()
    if range_columns:
        join_condition &= in_range(*range_columns)
    lookup = rules.selectExpr(
        "source_table AS ruled_table", *_RULE_COLUMNS, *range_columns
    )
    return changes.join(broadcast_if_small(lookup), join_condition, how).drop(
        "ruled_table", "to_seq"
    )


def in_range(start: str, end: str, position: str = "seq") -> Column:
    """Return the predicate ``start <= position < end``, treating a null bound as unbounded."""
    return expr(
        f"coalesce({position} >= {start}, true) AND coalesce({position} < {end}, true)"
    )


def project_columns(routed: DataFrame) -> DataFrame:
    """Add ``fields``: the rule's columns of the row image for puts, the full image for deletes."""
    projected_image = (
        "map_filter(image, (name, value) -> array_contains(qualifiers, name))"
    )
    return routed.withColumn(
        "fields", expr(f"IF(kind = 'delete', image, {projected_image})")
    )


def format_routed_changes(
    records: DataFrame, rules: DataFrame, label: str
) -> DataFrame:
    """Return routed changes for display, with ``label``, ``rule_seq`` and sorted ``fields``."""
    changes = row_changes(parse_changes(prefilter_by_rules(records, rules))).filter(
        "image IS NOT NULL"
    )
    display_columns = {
        "label": lit(label),
        "rule_seq": col("from_seq"),
        "fields": expr(sorted_pairs("fields")),
    }
    return project_columns(route(with_seq(changes), rules)).withColumns(display_columns)


def with_seq(changes: DataFrame) -> DataFrame:
    """Add a null ``seq`` if the column is missing. A null ``seq`` matches every interval."""
    return (
        changes
        if "seq" in changes.columns
        else changes.selectExpr("*", "bigint(NULL) AS seq")
    )


def extract_row_key(routed: DataFrame) -> DataFrame:
    """Add ``row_key``, the string value of the rule's key column.

    It is null if that value is null or empty, or if a put's rule does not list the column.
    """
    is_key_available = "kind = 'delete' OR array_contains(qualifiers, sink_row_key)"
    return routed.withColumn(
        "row_key",
        expr(f"IF({is_key_available}, nullif(image[sink_row_key], ''), NULL)"),
    )


def align_values(routed: DataFrame) -> DataFrame:
    """Add ``cell_values`` for puts, one string per qualifier; null or missing values become ''."""
    values_expr = "transform(qualifiers, name -> coalesce(image[name], ''))"
    return routed.withColumn(
        "cell_values", expr(f"IF(kind = 'put', {values_expr}, NULL)")
    )


def to_mutations(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return parsed changes that have a rule, an image and a key, with row key and cell values."""
    keyed = extract_row_key(route(row_changes(changes), rules))
    return align_values(keyed.filter("row_key IS NOT NULL"))


def mutations(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Parse raw records and apply :func:`to_mutations`. Duplicates are preserved."""
    return to_mutations(parse_changes(prefilter_by_rules(records, rules)), rules)


def prefilter_by_rules(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Filter out raw records that unambiguously reference a table with no rules.

    This avoids parsing fact records, which usually make up most of the log.
    """
    rule_tables = single_partition_if_small(rules).selectExpr(
        "source_table AS named_table", "true AS ruled"
    )
    return (
        with_named_table(records)
        .join(broadcast_if_small(rule_tables.distinct()), "named_table", "left")
        .filter("named_table IS NULL OR ruled")
        .selectExpr(*records.columns)
    )


def with_lifetime(
    routed: DataFrame, lifetimes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Keep changes whose target exists at their ``seq``, and add the target's ``dropped_seq``."""
    lookup = lifetimes.selectExpr(
        "sink_table AS living_table", "created_seq", "dropped_seq"
    )
    target_exists = expr("sink_table = living_table") & in_range(
        "created_seq", "dropped_seq"
    )
    return routed.join(broadcast_if_small(lookup), target_exists, how)


def classify(
    changes: DataFrame, rules: DataFrame, lifetimes: DataFrame | None = None
) -> DataFrame:
    """Add the rule, row key, cell values and ``outcome`` to every parsed record.

    The outcome is the first match among 'empty', 'bad_json', 'marker', 'no_rule', 'missing_row',
    'missing_key', 'sink_missing', 'delete' and 'put'. Without ``lifetimes``, all targets are
    assumed to exist.
    """
    routed = route(changes, rules, "left")
    target_missing = "false"
    if lifetimes is not None:
        routed = with_lifetime(routed, lifetimes, "left")
        target_missing = "living_table IS NULL"
    outcome_expr = f"""CASE
        WHEN kind NOT IN ('put', 'delete') THEN kind
        WHEN sink_table IS NULL THEN 'no_rule'
        WHEN image IS NULL THEN 'missing_row'
        WHEN row_key IS NULL THEN 'missing_key'
        WHEN {target_missing} THEN 'sink_missing'
        ELSE kind END"""
    return align_values(
        extract_row_key(routed).withColumn("outcome", expr(outcome_expr))
    )
