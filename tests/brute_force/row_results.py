"""Expected rows for the row mutation queries. Each public function is named after its query."""

from itertools import pairwise

from tests.brute_force.world import group_by


def dimension_state(dataset):
    for row_id, mutations in dataset.source_rows.items():
        change, rule, _, values = mutations[-1]
        if change.kind == "put":
            yield *row_id, rule.target, rule.columns, values, change.seq, len(mutations)


def _effective_mutations(mutations):
    old_values = None
    for mutation in mutations:
        if mutation.values != old_values:
            yield mutation, old_values
        old_values = mutation.values


def dimension_history(dataset):
    for row_id, mutations in dataset.source_rows.items():
        effective = [mutation for mutation, _ in _effective_mutations(mutations)]
        intervals = [
            (a, b and b.change)
            for a, b in pairwise([*effective, None])
            if a.values is not None
        ]
        for version_number, (put, end) in enumerate(intervals, 1):
            seqs = (put.change.seq, end and end.seq)
            times = (put.change.arrived_at, end and end.arrived_at)
            yield *row_id, version_number, put.values, *seqs, *times, end and end.kind


def stream_effective_changes(dataset):
    for row_id, mutations in dataset.source_rows.items():
        for (change, rule, _, values), old_values in _effective_mutations(mutations):
            effect, changed_columns = (
                "insert" if old_values is None else "delete"
            ), rule.columns
            if old_values and values:
                effect, changed_columns = "update", [
                    c for c, a, b in zip(changed_columns, old_values, values) if a != b
                ]
            yield change.seq, *row_id, effect, changed_columns, values


def stream_late_safe_merge(dataset):
    for row_id, mutations in dataset.source_rows.items():
        event_time, seq, values = max(
            (c.time or c.arrived_at, c.seq, values) for c, _, _, values in mutations
        )
        if values is not None:
            yield *row_id, values, event_time, seq


def stale_overwrites(dataset):
    for row_id, mutations in dataset.source_rows.items():
        max_event_time = None
        for change in (
            mutation.change for mutation in mutations if mutation.change.time
        ):
            max_event_time = max(max_event_time or change.time, change.time)
            if lag_seconds := int((max_event_time - change.time).total_seconds()):
                yield change.seq, *row_id, change.kind, lag_seconds, change is mutations[
                    -1
                ].change


def _changed_columns(a, b):
    return sorted(name for name in (a or {}).keys() & b.keys() if a[name] != b[name])


def lost_change_audit(dataset):
    mutations_by_row = group_by(
        dataset.mutations, lambda m: (m.change.db, m.change.table, m.key)
    )
    for row_id, mutations in mutations_by_row.items():
        for previous, change in pairwise(mutation.change for mutation in mutations):
            audit_fields = (change.seq, *row_id, previous.seq)
            if previous.kind == "delete":
                if change.type in ("update", "delete"):
                    yield *audit_fields, "change_of_deleted_row", []
            elif change.type == "insert":
                yield *audit_fields, "insert_of_live_row", []
            elif change.type == "update" and (
                mismatched_columns := _changed_columns(change.old, previous.data)
            ):
                yield *audit_fields, "old_mismatch", mismatched_columns


def column_change_log(dataset):
    for c, rule, key, _ in dataset.mutations:
        if c.type == "update":
            for name in _changed_columns(c.old, c.data):
                values = (c.old[name], c.data[name])
                yield c.seq, name, c.table, key, *values, name in rule.columns, c.time


def database_collisions(dataset):
    for row_id, mutations in dataset.source_rows.items():
        changes = [
            mutation.change for mutation in mutations if mutation.change.db is not None
        ]
        if len(databases := sorted({change.db for change in changes})) > 1:
            switch_count = sum(a.db != b.db for a, b in pairwise(changes))
            yield *row_id, databases, len(changes), switch_count, changes[
                -1
            ].db, changes[-1].seq


def shared_target_conflicts(dataset):
    for row_id, mutations in group_by(
        dataset.mutations, lambda m: (m.rule.target, m.key)
    ).items():
        cells, overwrite_seqs, delete_seqs = {}, [], []
        for change, rule, _, values in mutations:
            if values is None:
                delete_seqs += [
                    change.seq
                    for last_writer, _ in cells.values()
                    if last_writer != change.table
                ]
                cells = {}
            for column, value in zip(rule.columns, values or []):
                last_writer, old_value = cells.get(
                    (rule.families[0], column), (change.table, None)
                )
                if last_writer != change.table and old_value != value:
                    overwrite_seqs.append(change.seq)
                cells[rule.families[0], column] = (change.table, value)
        if overwrite_seqs or delete_seqs:
            yield *row_id, len(overwrite_seqs), len(delete_seqs), max(
                overwrite_seqs + delete_seqs
            )


def rekeyed_rows(dataset):
    for table, mutations in group_by(
        dataset.mutations, lambda mutation: mutation.change.table
    ).items():
        last_seq_by_key = {mutation.key: mutation.change.seq for mutation in mutations}
        key_changes = [
            (change.seq, old_key, key)
            for change, rule, key, _ in mutations
            if change.type == "update"
            and (old_key := (change.old or {}).get(rule.key_column))
            not in (None, "", key)
        ]
        for index, (seq, old_key, new_key) in enumerate(key_changes):
            final_key, hops = new_key, 1
            for _, from_key, to_key in key_changes[index + 1 :]:
                if from_key == final_key:
                    final_key, hops = to_key, hops + 1
            is_orphaned = last_seq_by_key.get(old_key, seq) <= seq
            yield seq, table, old_key, new_key, final_key, hops, is_orphaned
