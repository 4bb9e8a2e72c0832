"""Expected rows for the feed queries. Each public function is named after its query."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, dropwhile, pairwise, takewhile

from tests.brute_force.world import decode, group_by, march_datetime


def _sorted_items(fields):
    return None if fields is None else sorted(fields.items())


def _has_invalid_utf8(payload):
    return decode(payload).encode() != payload


def decode_payloads(dataset):
    for r in dataset.broker:
        if r.payload:
            decoded = (decode(r.msg_key), decode(r.payload))
            yield r.topic, r.partition_id, r.msg_offset, r.sent_at, *decoded, _has_invalid_utf8(
                r.payload
            )


def stream_tap(dataset):
    for partition, records in dataset.partitions.items():
        for r in records:
            if r.payload:
                yield partition, r.msg_offset, "changes>>>", decode(
                    r.payload
                ), _has_invalid_utf8(r.payload)


def changelog_source(dataset):
    for partition, records in dataset.partitions.items():
        for r in dropwhile(lambda record: record.sent_at < march_datetime(5), records):
            if r.payload:
                decoded = (decode(r.msg_key), decode(r.payload))
                yield partition, r.msg_offset, r.sent_at.date(), *decoded


def offset_gaps(dataset):
    for topic_partition, records in group_by(
        dataset.broker, lambda r: (r.topic, r.partition_id)
    ).items():
        for a, b in pairwise(records):
            if gap_size := b.msg_offset - a.msg_offset - 1:
                yield *topic_partition, a.msg_offset + 1, b.msg_offset - 1, gap_size, a.sent_at, b.sent_at


def keys_across_partitions(dataset):
    keyed_records = (record for record in dataset.broker if record.msg_key is not None)
    for key, records in group_by(
        keyed_records, lambda r: (r.topic, decode(r.msg_key))
    ).items():
        partitions = group_by(records, lambda record: record.partition_id)
        times = [
            sorted(record.sent_at for record in group) for group in partitions.values()
        ]
        if len(partitions) > 1:
            has_overlap = any(
                a[0] <= b[-1] and b[0] <= a[-1] for a, b in combinations(times, 2)
            )
            yield *key, sorted(partitions), len(records), has_overlap


def parse_changes(dataset):
    for c in dataset.records:
        if c.kind != "empty":
            header = (c.db, c.table, c.type, c.time)
            yield c.seq, c.kind == "bad_json", *header, _sorted_items(
                c.data
            ), _sorted_items(c.old)


def drop_markers(dataset):
    return [(c.seq, c.db, c.table, c.type, c.kind) for c in dataset.row_changes]


def select_row_image(dataset):
    return [
        (c.seq, c.table, c.kind, _sorted_items(c.image)) for c in dataset.row_changes
    ]


def compact_change_log(dataset):
    by_key = group_by(
        dataset.records, lambda r: r.seq if r.msg_key is None else r.msg_key
    )
    for records in by_key.values():
        latest = records[-1]
        if latest.payload is not None:
            yield latest.seq, latest.arrived_at, latest.msg_key, latest.payload, len(
                records
            ) - 1


def stream_drop_retries(dataset):
    for first, *_ in group_by(
        dataset.records, lambda r: (r.msg_key, r.payload)
    ).values():
        if first.payload:
            yield first.seq, first.arrived_at, first.msg_key, first.payload


def hot_keys(dataset):
    counts = Counter(
        record.msg_key for record in dataset.records if record.msg_key is not None
    )
    total = counts.total()
    return [
        (key, count, total) for key, count in counts.items() if count * 500 >= total
    ]


def schema_drift(dataset):
    puts = (
        c for c in dataset.records if c.kind == "put" and None not in (c.table, c.image)
    )
    for table, changes in group_by(puts, lambda change: change.table).items():
        observed_fields = (
            (name, value.type, c)
            for c in changes
            for name, value in c.typed_data.items()
        )
        for field, occurrences in group_by(observed_fields, lambda o: o[:2]).items():
            seqs = [o[2].seq for o in occurrences]
            times = [o[2].arrived_at for o in occurrences]
            yield table, *field, len(occurrences), len(changes), min(seqs), max(
                seqs
            ), min(times), max(times)


def bootstrap_audit(dataset):
    changes = (
        record for record in dataset.records if record.kind not in ("empty", "bad_json")
    )
    statuses = {
        None: "open",
        "bootstrap-start": "restarted",
        "bootstrap-complete": "complete",
    }
    for source, source_changes in group_by(
        changes, lambda change: (change.db, change.table)
    ).items():
        for index, start in enumerate(source_changes):
            if start.type == "bootstrap-start":
                remaining = source_changes[index + 1 :]
                span = list(
                    takewhile(lambda change: change.kind != "marker", remaining)
                )
                end = remaining[len(span)] if len(span) < len(remaining) else None
                insert_count = sum(change.type == "bootstrap-insert" for change in span)
                status = statuses[end and end.type]
                yield start.seq, *source, end and end.seq, status, insert_count, len(
                    span
                ) - insert_count


def stream_change_rates(dataset):
    timestamped = (
        change
        for change in dataset.row_changes
        if change.table is not None and change.time
    )
    hourly_windows = group_by(
        timestamped, lambda c: (c.table, c.time.replace(minute=0, second=0))
    )
    for window_key, changes in hourly_windows.items():
        kind_counts = Counter(change.kind for change in changes)
        late_count = sum(
            change.arrived_at - change.time > timedelta(seconds=600)
            for change in changes
        )
        yield *window_key, kind_counts["put"], kind_counts["delete"], late_count, max(
            change.arrived_at for change in changes
        )


def stream_silent_sources(dataset):
    arrivals = sorted(record.arrived_at for record in dataset.records)
    for table in dataset.rules:
        table_arrivals = {
            change.arrived_at for change in dataset.row_changes if change.table == table
        }
        for a, b in pairwise(sorted({*table_arrivals, *arrivals[:1], *arrivals[-1:]})):
            if b - a > timedelta(hours=3):
                yield table, a, b, (b - a) // timedelta(
                    seconds=1
                ), b not in table_arrivals
