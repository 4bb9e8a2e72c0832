"""Expected rows for the rule and target queries. Each public function is named after its query."""

from collections import Counter, defaultdict

from tests.brute_force.world import group_by


def rule_snapshot(dataset):
    existing_tables = {row.sink_table for row in dataset.table("dim_catalog")}
    for rule in dataset.rule_table:
        shares_target = any(
            r.target == rule.target and r is not rule for r in dataset.rules.values()
        )
        flags = (
            rule.usable,
            rule.key_column in (rule.columns or []),
            rule.target in existing_tables,
            shares_target,
        )
        yield rule.source, rule.target, rule.families, rule.columns, rule.key_column, *flags


def parse_rule_changes(dataset):
    for record in dataset.rule_records:
        rule = record.before if record.op == "d" else record.after
        yield record.seq, record.status, record.op, *(rule or [None] * 5)


def rule_feed(dataset):
    for rule in dataset.rule_table:
        yield "rules>>>", None, "r", None, rule
    for record in dataset.rule_records:
        if record.status in ("usable", "unusable"):
            yield "rules>>>", record.seq, record.op, record.before, record.after


def current_rules(dataset):
    store = dataset.store().run(dataset.events)
    for source, rule in store.rules.items():
        event = store.set_by[source]
        yield *rule, event and event.seq, event and event.op


def rule_versions(dataset):
    change_counts = Counter(
        (c.table, rule_seq, c.kind) for c, _, rule, rule_seq in dataset.judged if rule
    )
    versions = [(None, rule) for rule in dataset.rules.values()]
    versions += [(event.seq, event.after) for event in dataset.events if event.sets]
    for source, source_versions in group_by(
        versions, lambda version: version[1].source
    ).items():
        event_seqs = [
            e.seq
            for e in dataset.events
            if (e.ends and e.before.source == source)
            or (e.sets and e.after.source == source)
        ]
        for version_number, (seq, rule) in enumerate(source_versions, 1):
            end_seq = min(
                (s for s in event_seqs if seq is None or s > seq), default=None
            )
            counts = (change_counts[source, seq, kind] for kind in ("put", "delete"))
            yield source, version_number, seq, end_seq, rule.target, rule.column_list, *counts


def rule_coverage(dataset):
    outcome_counts = defaultdict(Counter)
    for change, _, rule, _ in dataset.judged:
        if change.kind == "put" and change.image is not None and rule:
            for name in change.image.keys() - rule.columns:
                outcome_counts[change.table, name]["discarded"] += 1
            for name in rule.columns:
                outcome = "nulls" if change.image.get(name) is None else "kept"
                outcome_counts[change.table, name][
                    outcome if name in change.image else "missing"
                ] += 1
    outcomes = ("kept", "nulls", "missing", "discarded")
    return [
        (*field, *(counts[outcome] for outcome in outcomes))
        for field, counts in outcome_counts.items()
    ]


def row_key_candidates(dataset):
    initial_snapshot = (
        row for row in dataset.dump if row.seq == dataset.first_reads[row.table]
    )
    for table, rows in group_by(initial_snapshot, lambda row: row.table).items():
        columns = {name for row in rows for name in row.image}
        values_by_column = {
            name: [row.image[name] for row in rows if row.image.get(name)]
            for name in columns
        }
        cardinality = {
            name: len(set(values)) for name, values in values_by_column.items()
        }
        for name, values in values_by_column.items():
            rank = 1 + sum(other > cardinality[name] for other in cardinality.values())
            counts = (
                len(rows),
                len(rows) - len(values),
                cardinality[name],
                len(values) - cardinality[name],
            )
            yield table, name, *counts, rank


def table_actions(dataset):
    for event in dataset.events:
        if event.ends:
            yield event.seq, 1, "drop", event.before.target, None
        if event.sets:
            yield event.seq, 1 + event.ends, "create", event.after.target, event.after.families


def _catalog_after_actions(dataset, should_apply):
    op_by_seq = {event.seq: event.op for event in dataset.events}
    actions = [
        ("r", "create", rule.target, rule.families) for rule in dataset.rules.values()
    ]
    actions += [(op_by_seq[seq], *action) for seq, _, *action in table_actions(dataset)]
    catalog = {row.sink_table: row.families for row in dataset.table("dim_catalog")}
    retained_tables = set(catalog)
    action_counts = Counter()
    for op, action, target, families in actions:
        if should_apply(op, action) and (catalog.get(target) is None) == (
            action == "create"
        ):
            catalog[target] = families
            retained_tables.discard(target)
            action_counts[target, action] += 1
    cells_by_table = group_by(
        (key for key in dataset.stored if key[0] in retained_tables), lambda key: key[0]
    )
    for target, families in catalog.items():
        cell_keys = cells_by_table.get(target, [])
        counts = (
            action_counts[target, "create"],
            action_counts[target, "drop"],
            len({key[1] for key in cell_keys}),
            len(cell_keys),
        )
        yield target, families is not None, families, *counts


def apply_table_actions(dataset):
    return _catalog_after_actions(dataset, lambda op, action: True)


def create_tables(dataset):
    return _catalog_after_actions(dataset, lambda op, action: action == "create")


def drop_tables(dataset):
    return _catalog_after_actions(dataset, lambda op, action: op == "d")


def rebuild_on_rule_update(dataset):
    return _catalog_after_actions(dataset, lambda op, action: op not in ("r", "c", "d"))
