"""Reference results for the routing and store maintenance queries, one function per query name."""

from collections import Counter
from datetime import UTC, datetime, time, timedelta
from hashlib import sha224

from tests.brute_force.world import (
    BEFORE_ALL,
    RuleRecord,
    Store,
    group_by,
    is_plain_identifier,
    march_datetime,
)

_REJECT_REASONS = ("bad_json", "missing_row", "missing_key", "sink_missing")


def dimension_sync(world):
    cells = world.store().run(world.both_logs).cells()
    return [(*cell_key, cell.value, cell.seq) for cell_key, cell in cells.items()]


def dimension_as_of(world):
    cells = (
        world.store()
        .run(world.both_logs, through=world.position(march_datetime(23)))
        .cells()
    )
    return [(*cell_key, cell.value, cell.seq) for cell_key, cell in cells.items()]


def strict_sync(world):
    store, first_error = world.store(), (None, None, None)
    for record in world.both_logs:
        outcome = store.outcome(record).replace("unusable", "unusable_rule")
        if outcome in (*_REJECT_REASONS, "unusable_rule"):
            feed = "rule_log" if isinstance(record, RuleRecord) else "change_log"
            first_error = (feed, record.seq, outcome)
            break
        store.apply(record)
    return [
        (*cell_key, cell.value, *first_error)
        for cell_key, cell in store.cells().items()
    ]


def dimension_replay(world):
    store = world.store(from_catalog=False).run(world.both_logs)
    for target, rows in store.rows.items():
        for key, row in rows.items():
            cells = sorted((*column, cell.value) for column, cell in row.items())
            yield target, key, cells, store.born[target, key], max(
                c.seq for c in row.values()
            )


def _cells_with_offsets(world, store):
    for change in world.topic_changes:
        store.apply(change)
    return [
        (*cell_key, c.value, *(c.seq or (None, None)))
        for cell_key, c in store.cells().items()
    ]


def broker_sync(world):
    return _cells_with_offsets(world, world.store(from_catalog=False))


def sync_unordered_feeds(world):
    """Apply all rule events before any change, since both feeds are available at startup."""
    return _cells_with_offsets(world, world.store().run(world.events))


def broker_route_only(world):
    store = world.store().run(world.events)
    for change in world.topic_changes:
        rule = store.rules.get(change.table)
        if change.kind in ("put", "delete") and rule and change.image is not None:
            event = store.set_by[rule.source]
            routed = rule.source, rule.target, event and event.seq, rule.fields(change)
            yield *change.seq, "dim>>>>", change.type, *routed


def publish_dimensions(world):
    for target, rows in world.store().run(world.both_logs).rows.items():
        table = (
            target
            if is_plain_identifier(target)
            else f"x-{sha224(target.encode()).hexdigest()}"
        )
        columns = sorted(
            {column for row in rows.values() for column in row}, key=":".join
        )
        for key, row in rows.items() or [("", {})]:
            values = [
                row[column].value if column in row else None for column in columns
            ]
            yield table, key, list(map(":".join, columns)), values


def route_only(world):
    for change, _, rule, rule_seq in world.judged:
        if change.kind in ("put", "delete") and rule and change.image is not None:
            fields = rule.fields(change)
            yield change.seq, "dim>>>>", change.type, rule.source, rule.target, rule_seq, fields


def route_as_of(world):
    for change, _, rule, rule_seq in world.judged:
        if change.kind in ("put", "delete"):
            yield change.seq, change.table, rule and rule.target, rule_seq


def route_with_fallback(world):
    return [row[:3] for row in route_as_of(world) if row[2] and row[3] is None]


def _routed_changes(world):
    for change in world.row_changes:
        if change.image is not None and change.table in world.rules:
            yield change, world.rules[change.table]


def route_changes(world):
    for c, rule in _routed_changes(world):
        yield c.seq, c.db, c.type, rule.source, rule.target, rule.key_column, rule.fields(
            c
        )


def project_columns(world):
    for change, rule in _routed_changes(world):
        projected = [name for name, _ in rule.fields(change)]
        yield change.seq, change.table, projected, sorted(
            set(change.image) - set(projected)
        )


def extract_row_key(world):
    return [
        (c.seq, c.table, rule.key_column, rule.key(c))
        for c, rule in _routed_changes(world)
    ]


def align_values(world):
    puts = (
        (change, rule)
        for change, rule in _routed_changes(world)
        if change.kind == "put"
    )
    return [
        (change.seq, change.table, rule.columns, rule.values(change))
        for change, rule in puts
    ]


def classify_mutations(world):
    for change, outcome, rule, _ in world.judged:
        if outcome in ("put", "delete", "sink_missing"):
            put_details = (rule.families[0], rule.columns, rule.values(change))
            details = put_details if change.kind == "put" else (None, None, None)
            yield change.seq, rule.target, rule.key(change), change.kind, *details


def rejected_changes(world):
    for change, outcome, rule, _ in world.judged:
        if outcome in _REJECT_REASONS:
            yield change.seq, outcome, rule and rule.source, rule and rule.target, change.payload


def split_unrouted_changes(world):
    for c, outcome, _, _ in world.judged:
        if outcome == "no_rule":
            yield c.seq, c.table, c.db, c.type, c.arrived_at.date(), c.payload


def record_accounting(world):
    seq_counts = Counter(row.seq for row in world.table("change_log"))
    row_counts, byte_counts = Counter(), Counter()
    for change, outcome, _, _ in world.judged:
        day = change.arrived_at.date()
        duplicates = [(day, None, "repeat")] * (seq_counts[change.seq] - 1)
        for group in [(day, change.table, outcome), *duplicates]:
            row_counts[group] += 1
            byte_counts[group] += len((change.payload or "").encode())
    return [(*group, row_counts[group], byte_counts[group]) for group in row_counts]


def dimension_cells(world):
    cells = world.store(from_catalog=False).run(world.records).cells()
    return [
        (*cell_key, cell.value, cell.seq, cell.writer.table)
        for cell_key, cell in cells.items()
    ]


def upsert_rows(world):
    puts = (change for change in world.row_changes if change.kind == "put")
    upserted = world.store(from_catalog=False).run(puts).cells()
    for cell_key in world.stored.keys() - upserted.keys():
        yield *cell_key, world.stored[cell_key], None, "untouched"
    for cell_key, cell in upserted.items():
        existing = world.stored.get(cell_key)
        outcome = (
            "inserted"
            if existing is None
            else "unchanged" if existing == cell.value else "updated"
        )
        yield *cell_key, cell.value, cell.seq, outcome


def delete_rows(world):
    latest_changes = {(m.rule.target, m.key): m.change for m in world.mutations}
    deletes = {
        row: change.seq
        for row, change in latest_changes.items()
        if change.kind == "delete"
    }
    cell_counts = Counter(cell_key[:2] for cell_key in world.stored)
    for row in cell_counts.keys() - deletes.keys():
        yield *row, "kept", None, 0, cell_counts[row]
    for row, seq in deletes.items():
        yield *row, "deleted" if cell_counts[row] else "unknown", seq, cell_counts[
            row
        ], 0


def initial_load(world):
    cells = world.store(from_catalog=False).run(world.dump).cells()
    return [
        (*cell_key, cell.value, cell.writer.table, cell.seq)
        for cell_key, cell in cells.items()
    ]


def backfill_from_dump(world):
    store = world.store().run(
        sorted([*world.both_logs, *world.dump], key=lambda r: r.seq)
    )
    for cell_key, cell in store.cells().items():
        yield *cell_key, cell.value, (
            cell.writer.origin if cell.writer else "stored"
        ), cell.seq


def backfill_from_log(world):
    synced_store = world.store().run(world.both_logs)
    replay_store = Store()
    for rule in synced_store.rules.values():
        replay_store.set_rule(rule)
    existing_cells = synced_store.cells()
    for cell_key, cell in replay_store.run(world.records).cells().items():
        if cell_key not in existing_cells:
            yield *cell_key, cell.value, cell.seq, cell.writer.table


def rebuild_losses(world):
    store = world.store().run(world.both_logs)
    for event, dropped in store.dropped:
        new_target = event.after.target if event.sets else None
        restored = (
            dropped.keys()
            & store.rows.get(new_target or event.before.target, {}).keys()
        )
        cause = "rule_update" if event.sets else "rule_delete"
        n_cells = sum(map(len, dropped.values()))
        yield event.seq, event.before.target, cause, new_target, len(
            dropped
        ), n_cells, len(restored)


def net_change_feed(world):
    old, new = (
        {
            cell_key: cell.value
            for cell_key, cell in world.store()
            .run(world.both_logs, through=seq)
            .cells()
            .items()
        }
        for seq in (
            world.position(march_datetime(17)),
            world.position(march_datetime(24)),
        )
    )
    for cell_key in old.keys() | new.keys():
        if old.get(cell_key) != new.get(cell_key):
            op = (
                "insert"
                if cell_key not in old
                else "delete" if cell_key not in new else "update"
            )
            yield *cell_key, op, old.get(cell_key), new.get(cell_key)


def daily_incremental_merge(world):
    def take_snapshot(store):
        return {
            target: {
                key: {c: cell.value for c, cell in row.items()}
                for key, row in rows.items()
            }
            for target, rows in store.rows.items()
        }

    store, last_seq = world.store(), BEFORE_ALL
    after = {
        target: rows
        for target, rows in take_snapshot(store).items()
        if target not in store.created
    }
    for day in sorted({record.arrived_at.date() for record in world.records}):
        end_seq = world.position(datetime.combine(day + timedelta(days=1), time(), UTC))
        before = after
        after = take_snapshot(store.run(world.both_logs, last_seq, end_seq))
        last_seq = end_seq
        for target in before.keys() | after.keys():
            old, new = before.get(target, {}), after.get(target, {})
            n_updated = sum(old[key] != new[key] for key in old.keys() & new.keys())
            yield day, target, len(new.keys() - old), len(
                old.keys() - new
            ), n_updated, len(new)


def reconcile_with_source(world):
    store, last_seq = world.store(), BEFORE_ALL
    for table, seq in sorted(world.first_reads.items(), key=lambda item: item[1]):
        rule = store.run(world.both_logs, last_seq, seq).rules.get(table)
        last_seq = seq
        if not rule:
            continue
        dump_rows = [
            row
            for row in world.dump
            if (row.table, row.seq) == (table, seq) and rule.key(row)
        ]
        expected = {rule.key(row): rule.values(row) for row in dump_rows}
        sink_columns = [(rule.families[0], column) for column in rule.columns]
        actual = {
            key: [row[column].value for column in sink_columns]
            for key, row in store.rows.get(rule.target, {}).items()
            if all(column in row for column in sink_columns)
        }
        for key in expected.keys() ^ actual.keys():
            yield table, key, rule.target, "missing" if key in expected else "extra", []
        for key in expected.keys() & actual.keys():
            comparisons = zip(rule.columns, expected[key], actual[key])
            if mismatched_columns := sorted(
                column for column, a, b in comparisons if a != b
            ):
                yield table, key, rule.target, "different", mismatched_columns


def purge_orphan_cells(world):
    rules_by_target = group_by(world.rules.values(), lambda rule: rule.target)
    for c in world.table("dim_cells"):
        target_rules = rules_by_target.get(c.sink_table, [])
        family_rules = [rule for rule in target_rules if rule.families[0] == c.family]
        if not any(c.qualifier in rule.columns for rule in family_rules):
            reason = (
                "unlisted"
                if family_rules
                else "no_family" if target_rules else "no_rule"
            )
            yield c.sink_table, c.row_key, c.family, c.qualifier, c.cell_value, c.written_at, reason


def enrich_facts_as_of(world):
    store = world.store(from_catalog=False)
    partners = store.rows.setdefault("dim_partner", {})
    world.fill(store)
    for change in world.row_changes:
        store.apply(change)
        if (change.table, change.type) == (
            "payment",
            "insert",
        ) and change.image is not None:
            fact_values = [
                change.image.get(name) for name in ("id", "partner_id", "amount")
            ]
            row = partners.get(fact_values[1], {})
            cells = [
                row.get(c)
                for c in (("info", "name"), ("info", "segment"), ("risk", "grade"))
            ]
            yield change.seq, *fact_values, bool(row), *(
                cell and cell.value for cell in cells
            )
