"""Enrich a stream of facts with the stored dimensions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dimweave.operators.changes import parse_table_changes
from dimweave.operators.enrichment import Lookup, apply_lookups, with_fields
from dimweave.plans.latest import deduplicate
from dimweave.sinks.tables import Table, TableSet, Version
from dimweave.streaming.runner import Runner


@dataclass(frozen=True)
class FactEnrichmentSpec:
    """The ``fields`` to extract from ``source_table`` puts and the dimension ``lookups`` to apply."""

    source_table: str
    fields: Mapping[str, str]
    lookups: Sequence[Lookup]

    @property
    def table(self) -> Table:
        string_cols = [*self.fields, *(lookup.name for lookup in self.lookups)]
        return Table(
            "wide_facts",
            ", ".join(["seq bigint", *(f"{name} string" for name in string_cols)]),
        )


def start_fact_enrichment(
    change_log: DataFrame,
    spec: FactEnrichmentSpec,
    read_cells: Callable[[], DataFrame],
    out: TableSet,
    runner: Runner,
) -> StreamingQuery:
    """Append each enriched fact to ``spec.table`` exactly once.

    ``read_cells`` is called for every batch, so a store's ``cells`` method keeps lookups fresh.
    """

    def write_batch(version: Version, batch_df: DataFrame) -> None:
        changes_df = parse_table_changes(batch_df, spec.source_table)
        puts_df = changes_df.filter("kind = 'put' AND image IS NOT NULL")
        facts_df = deduplicate(
            with_fields(puts_df, spec.fields).select("seq", *spec.fields)
        )
        version.append(spec.table, apply_lookups(facts_df, read_cells(), spec.lookups))

    return runner.follow_log("fact_enrichment", change_log, out, write_batch)
