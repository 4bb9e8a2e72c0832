"""Python models of the input tables, and an in-memory store that applies records sequentially."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property
from types import SimpleNamespace
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.brute_force.json_values import (
    NULL,
    parse_nested_object,
    parse_object,
    to_text_map,
)

BEFORE_ALL = float("-inf")
AFTER_ALL = float("inf")


def march_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, tzinfo=UTC)


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def split_list(text: str | None) -> list[str] | None:
    if text is None:
        return None
    items = text.split(",")
    while items and not items[-1]:
        items.pop()
    return list(dict.fromkeys(items))


def is_plain_identifier(name: str | None) -> bool:
    return bool(re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", name or ""))


def decode(raw: bytes | None) -> str | None:
    return None if raw is None else raw.decode(errors="replace")


class Rule(NamedTuple):
    source: str
    target: str
    family_list: str
    column_list: str
    key_column: str

    @classmethod
    def in_image(cls, image: dict | None):
        if image is None:
            return None
        aliases = [
            ("source_table", "sourceTable"),
            ("sink_table", "sinkTable"),
            ("sink_family", "sinkFamily"),
            ("sink_columns", "sinkColumns"),
            ("sink_row_key", "sinkRowKey"),
        ]
        return cls(
            *(image.get(b) if image.get(a) is None else image[a] for a, b in aliases)
        )

    @property
    def families(self):
        return split_list(self.family_list)

    @property
    def columns(self):
        return split_list(self.column_list)

    @property
    def usable(self) -> bool:
        has_required_fields = (
            all(self) and self.columns and self.families and self.families[0]
        )
        return bool(has_required_fields) and is_plain_identifier(self.target)

    def key(self, change):
        if change.image is None or (
            change.kind == "put" and self.key_column not in self.columns
        ):
            return None
        return change.image.get(self.key_column) or None

    def values(self, change):
        if change.kind == "put":
            return [change.image.get(column) or "" for column in self.columns]
        return None

    def fields(self, change):
        keep_all = change.kind == "delete"
        return sorted(
            item for item in change.image.items() if keep_all or item[0] in self.columns
        )


class Change:
    """A change log record, whose payload may be empty or malformed."""

    def __init__(self, payload, seq=None, arrived_at=None, msg_key=None):
        self.payload = payload
        self.seq = seq
        self.arrived_at = arrived_at
        self.msg_key = msg_key
        self.db = self.table = self.type = self.time = None
        self.data = self.old = self.image = self.typed_data = None
        self.origin = "log"
        fields = parse_object(payload)
        if not payload:
            self.kind = "empty"
        elif fields is None or any(
            fields.get(name, NULL).type not in ("object", "null")
            for name in ("data", "old")
        ):
            self.kind = "bad_json"
        else:
            self._read(fields)

    def _read(self, fields):
        self.db, self.table, self.type, ts = (
            fields.get(name, NULL).text for name in ("database", "table", "type", "ts")
        )
        if re.fullmatch("[0-9]{10}", ts or ""):
            self.time = datetime.fromtimestamp(int(ts), UTC)
        kinds = {
            "delete": "delete",
            "bootstrap-start": "marker",
            "bootstrap-complete": "marker",
        }
        self.kind = kinds.get(self.type, "put")
        self.typed_data = parse_nested_object(fields, "data")
        self.data, self.old = to_text_map(self.typed_data), to_text_map(
            parse_nested_object(fields, "old")
        )
        self.image = (
            self.old if self.kind == "delete" and self.old is not None else self.data
        )


class RuleRecord:
    def __init__(self, seq, payload):
        self.seq, self.payload = seq, payload
        self.op = self.before = self.after = None
        fields = parse_object(payload)
        source = to_text_map(parse_nested_object(fields or {}, "source")) or {}
        if fields is None:
            self.status = "bad_json"
        elif (source.get("db"), source.get("table")) != ("sync_config", "sync_rules"):
            self.status = "foreign"
        else:
            self.op = fields.get("op", NULL).text
            self.before = Rule.in_image(
                to_text_map(parse_nested_object(fields, "before"))
            )
            self.after = Rule.in_image(
                to_text_map(parse_nested_object(fields, "after"))
            )
            self.ends, self.sets = self.op not in ("r", "c"), self.op != "d"
            before_valid = (
                self.before
                and self.before.source
                and is_plain_identifier(self.before.target)
            )
            after_valid = self.after and self.after.usable
            is_valid = (before_valid or not self.ends) and (
                after_valid or not self.sets
            )
            self.status = "usable" if is_valid else "unusable"


class Mutation(NamedTuple):
    change: Change
    rule: Rule
    key: str
    values: list[str] | None


class Cell(NamedTuple):
    value: str
    writer: Change | None = None

    @property
    def seq(self):
        return self.writer and self.writer.seq


@dataclass
class Store:
    """In-memory dimension store, with cells indexed as ``rows[target][key][family, qualifier]``."""

    rules: dict = field(default_factory=dict)
    set_by: dict = field(default_factory=dict)
    families: dict = field(default_factory=dict)
    rows: dict = field(default_factory=dict)
    born: dict = field(default_factory=dict)
    created: list = field(default_factory=list)
    dropped: list = field(default_factory=list)

    def set_rule(self, rule, event=None):
        self.rules[rule.source], self.set_by[rule.source] = rule, event
        if rule.target not in self.rows:
            self.families[rule.target], self.rows[rule.target] = rule.families, {}
            self.created.append(rule.target)

    def outcome(self, record) -> str:
        if isinstance(record, RuleRecord):
            return record.status
        if record.kind not in ("put", "delete"):
            return record.kind
        rule = self.rules.get(record.table)
        if not rule:
            return "no_rule"
        if record.image is None:
            return "missing_row"
        if not rule.key(record):
            return "missing_key"
        return record.kind if rule.target in self.rows else "sink_missing"

    def apply(self, record):
        outcome = self.outcome(record)
        if outcome == "usable":
            if record.ends:
                self.rules.pop(record.before.source, None)
                if self.families.pop(record.before.target, None) is not None:
                    self.dropped.append((record, self.rows.pop(record.before.target)))
            if record.sets:
                self.set_rule(record.after, record)
        elif outcome == "delete":
            rule = self.rules[record.table]
            self.rows[rule.target].pop(rule.key(record), None)
        elif outcome == "put":
            rule = self.rules[record.table]
            key = rule.key(record)
            if key not in self.rows[rule.target]:
                self.rows[rule.target][key], self.born[rule.target, key] = (
                    {},
                    record.seq,
                )
            for column, value in zip(rule.columns, rule.values(record)):
                self.rows[rule.target][key][rule.families[0], column] = Cell(
                    value, record
                )

    def run(self, records, after=BEFORE_ALL, through=AFTER_ALL):
        for record in records:
            if after < record.seq <= through:
                self.apply(record)
        return self

    def cells(self) -> dict:
        return {
            (target, key, *column): cell
            for target, rows in self.rows.items()
            for key, row in rows.items()
            for column, cell in row.items()
        }


class World:
    """The input tables of one data directory, loaded lazily."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)

    def table(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    @cached_property
    def records(self):
        rows = {row.seq: row for row in self.table("change_log")}
        return [Change(**vars(rows[seq])) for seq in sorted(rows)]

    @cached_property
    def row_changes(self):
        return [change for change in self.records if change.kind in ("put", "delete")]

    @cached_property
    def rule_records(self):
        payloads = {
            row.seq: row.payload for row in self.table("rule_log") if row.payload
        }
        return [RuleRecord(seq, payloads[seq]) for seq in sorted(payloads)]

    @cached_property
    def events(self):
        return [record for record in self.rule_records if record.status == "usable"]

    @cached_property
    def both_logs(self):
        return sorted(
            [*self.rule_records, *self.records], key=lambda record: record.seq
        )

    @cached_property
    def rule_table(self):
        return [
            Rule(*list(vars(row).values())[:5]) for row in self.table("startup_rules")
        ]

    @cached_property
    def rules(self):
        return {
            rule.source: rule for rule in sorted(r for r in self.rule_table if r.usable)
        }

    @cached_property
    def mutations(self):
        """The mutations produced by routing row changes with the startup rules."""
        return [
            Mutation(change, rule, rule.key(change), rule.values(change))
            for change in self.row_changes
            if (rule := self.rules.get(change.table)) and rule.key(change)
        ]

    @cached_property
    def source_rows(self):
        return group_by(
            self.mutations, lambda mutation: (mutation.change.table, mutation.key)
        )

    @cached_property
    def judged(self):
        """Each change with its outcome, active rule and the ``seq`` of the event that set the rule."""
        store, classified = self.store(), []
        for record in self.both_logs:
            if isinstance(record, RuleRecord):
                store.apply(record)
            else:
                rule = store.rules.get(record.table)
                event = rule and store.set_by[record.table]
                classified.append(
                    (record, store.outcome(record), rule, event and event.seq)
                )
        return classified

    @cached_property
    def stored(self):
        rows = self.table("dim_cells")
        return {
            (r.sink_table, r.row_key, r.family, r.qualifier): r.cell_value for r in rows
        }

    @cached_property
    def dump(self):
        """The parseable source dump rows as puts, deduplicated and ordered by ``seq``."""
        rows = {
            (r.seq, r.source_table, r.source_db, r.row_json)
            for r in self.table("source_dump")
        }
        puts = []
        for seq, table, _, text in sorted(
            row for row in rows if parse_object(row[3]) is not None
        ):
            put = Change("{}", seq)
            put.table, put.image, put.origin = (
                table,
                to_text_map(parse_object(text)),
                "dump",
            )
            puts.append(put)
        return puts

    @cached_property
    def first_reads(self):
        rows_by_table = group_by(
            self.table("source_dump"), lambda row: row.source_table
        )
        return {
            table: min(row.seq for row in rows) for table, rows in rows_by_table.items()
        }

    @cached_property
    def broker(self):
        rows = {
            (r.topic, r.partition_id, r.msg_offset): r
            for r in self.table("broker_records")
        }
        return [rows[position] for position in sorted(rows)]

    @cached_property
    def partitions(self):
        topic_records = (
            record for record in self.broker if record.topic == "erp_changes"
        )
        return group_by(topic_records, lambda record: record.partition_id)

    @cached_property
    def topic_changes(self):
        """Changes ordered by per-partition running max ``sent_at``, then ``seq`` (partition, offset)."""
        entries = []
        for partition, records in self.partitions.items():
            max_sent_at = records[0].sent_at
            for record in records:
                max_sent_at = max(max_sent_at, record.sent_at)
                entries.append(
                    (max_sent_at, (partition, record.msg_offset), record.payload)
                )
        return [
            Change(decode(payload), position)
            for _, position, payload in sorted(entries)
        ]

    def position(self, cutoff):
        return max(
            (r.seq for r in self.records if r.arrived_at < cutoff), default=BEFORE_ALL
        )

    def store(self, *, from_catalog=True) -> Store:
        """Return a new store with the startup rules loaded."""
        store = Store()
        if from_catalog:
            for row in self.table("dim_catalog"):
                store.families[row.sink_table], store.rows[row.sink_table] = (
                    row.families,
                    {},
                )
            self.fill(store)
        for rule in self.rules.values():
            store.set_rule(rule)
        return store

    def fill(self, store: Store) -> Store:
        for (target, key, family, qualifier), value in self.stored.items():
            if target in store.rows:
                store.rows[target].setdefault(key, {})[family, qualifier] = Cell(value)
        return store
