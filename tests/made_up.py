"""Small feeds that are made up for the tests, with text that is corrupted on purpose."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
RULE_FIELDS = (
    "source_table",
    "sink_table",
    "sink_family",
    "sink_columns",
    "sink_row_key",
)
CAMEL_CASE_RULE_FIELDS = (
    "sourceTable",
    "sinkTable",
    "sinkFamily",
    "sinkColumns",
    "sinkRowKey",
)

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us", "UTC")
TABLE_SCHEMAS = {
    "change_log": {
        "seq": _NUMBER,
        "arrived_at": _TIME,
        "msg_key": _TEXT,
        "payload": _TEXT,
    },
    "rule_log": {"seq": _NUMBER, "arrived_at": _TIME, "payload": _TEXT},
    "startup_rules": dict.fromkeys(RULE_FIELDS, _TEXT),
    "dim_catalog": {
        "sink_table": _TEXT,
        "families": pa.list_(_TEXT),
        "created_at": _TIME,
    },
    "dim_cells": {
        **dict.fromkeys(
            ("sink_table", "row_key", "family", "qualifier", "cell_value"), _TEXT
        ),
        "written_at": _TIME,
    },
    "source_dump": {
        "seq": _NUMBER,
        "source_db": _TEXT,
        "source_table": _TEXT,
        "row_json": _TEXT,
    },
    "broker_records": {
        "topic": _TEXT,
        "partition_id": _NUMBER,
        "msg_offset": _NUMBER,
        "sent_at": _TIME,
        "msg_key": pa.binary(),
        "payload": pa.binary(),
    },
}

_RULES = [
    ("partner", "dim_partner", "info,risk", "id,name,segment,sector_id", "id"),
    ("rating", "dim_partner", "risk,info", "id,grade,name", "id"),
    ("profile", "dim_partner", "info", "id,name,note,name,,", "id"),
    ("asset", "dim_asset", "info", "id,model, note,partner_id", "id"),
    ("meter", "dim_asset", "info,,", "id,model,,hours", "id"),
    ("Site", "Dim_Site", "a b", "name,note", "id"),
    ("sector", "dim_sector", "info", "id,name", "id"),
    ("idle", "dim_idle", "info", "id", "id"),
    ("payment", "../dim_stray", "info", "id,amount", "id"),
    ("agreement", "dim_asset", ",info", "id", "id"),
    ("voucher", "dim_voucher", "info", ",,", "id"),
    ("parcel", None, None, None, ""),
    ("", "dim_blank\n", "info", "id", "id"),
]
_TABLES = (
    ["partner"] * 4 + ["payment", "agreement"] * 2 + [rule[0] for rule in _RULES[:7]]
)
_EDGE_CASE_TABLES = [
    "Partner",
    "partner ",
    "",
    "a/b=c%",
    "__HIVE_DEFAULT_PARTITION__",
    "é",
    None,
    1.5,
]
_CHANGE_TYPES = ["insert", "update", "update", "update", "delete", "bootstrap-insert"]
_EDGE_CASE_CHANGE_TYPES = [
    "bootstrap-start",
    "bootstrap-start",
    "bootstrap-complete",
    "DELETE",
    "replace",
    None,
]
_FIELDS = [
    "name",
    "segment",
    "grade",
    "note",
    " note",
    "Name",
    "model",
    "hours",
    "amount",
    "",
]
_KEYS = ["1"] * 6 + [
    "2",
    "3",
    "4",
    "5",
    '"2"',
    '"02"',
    "2.0",
    "123456789012345678901234",
]
_VALUES = [
    *(
        '"a"',
        '"a"',
        '"b"',
        '""',
        "null",
        "true",
        '"true"',
        "7",
        '"7"',
        "-0",
        "1.5",
        "1.50",
        "1e3",
    ),
    *(
        "10000000.00",
        "12345678901234567.89",
        '"é"',
        r'"\u00e9"',
        r'"say \"1.0\"\\"',
        '"{}"',
    ),
    *(r'[1.10, "\u00e9\/", {"k": "🚜", "k": []}]', '{ "id" : 9 }'),
]
_BAD_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[1]",
    "{oops",
    "{}",
    '{"data":3}',
    '{"table":"partner"} x',
]
_CELL_VALUES = {
    "name": ["a", "b", "", "é", "e\u0301", "🚜", "\uffff"],
    "segment": ["a", ""],
    "model": ["a", "1.50"],
    "sector_id": ["1", "2", " 2", "007", "-1", "9" * 19, "٣", "5\n", ""],
    "partner_id": ["1", "3", "99", ""],
    "manager_id": ["1", "8"],
    "credit_limit": ["1.5", "-0.10", "1.234", "1.", "9" * 18 + ".99", "1e3", ""],
    "active": ["true", "false", "True", "1"],
    "updated_at": [
        *("2024-02-29 23:59:59", "2025-02-29 00:00:00", "1900-01-01 00:00:00"),
        *(
            "1899-12-31 23:59:59",
            "2025-03-09 02:30:00",
            "2025-01-01 24:00:00",
            "2025-1-1 0:0:0",
        ),
    ],
}


def write_table(path: Path, name: str, rows) -> None:
    schema = pa.schema(TABLE_SCHEMAS[name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_data_folder(folder: Path, **tables) -> str:
    """Write all tables to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def change(seq: int, table: str, change_type: str | None, data=None, old=None) -> tuple:
    """Build a change log row that arrives ``seq`` minutes after ``START_TIME``."""
    fields = {
        "database": "east",
        "table": table,
        "type": change_type,
        "data": data,
        "old": old,
    }
    return make_log_record(seq, json.dumps(fields))


def make_log_record(seq: int, payload: str | None) -> tuple:
    return seq, START_TIME + timedelta(minutes=seq), None, payload


def make_rule_event(
    seq: int, op: str | None, before=None, after=None, field_names=RULE_FIELDS
) -> tuple:
    """Build a rule log row."""
    event = {
        "op": op,
        "before": before and dict(zip(field_names, before)),
        "after": after and dict(zip(field_names, after)),
        "source": {"db": "sync_config", "table": "sync_rules"},
    }
    return seq, START_TIME + timedelta(minutes=seq), json.dumps(event)


def generate_edge_case_tables(
    seed: int, num_records: int = 900
) -> dict[str, list[tuple]]:
    """Generate all seven tables with one hot key and low key cardinality to force collisions."""
    rng = random.Random(seed)
    seqs = sorted(rng.sample(range(-50, 3 * num_records), num_records))
    interval = timedelta(days=28) / num_records
    arrival_times = [
        START_TIME + interval * (i + rng.uniform(0, 3)) for i in range(num_records)
    ]
    change_log = []
    for i, (seq, arrived_at) in enumerate(zip(seqs, arrival_times)):
        # Start with valid records so that a strict sync makes progress before it halts.
        message = (
            rng.choice([None, "", *"kkkkabcdef"]),
            _generate_payload(rng, arrived_at, i > 60),
        )
        is_retry = i > 60 and rng.random() < 0.05
        change_log.append(
            (seq, arrived_at, *(rng.choice(change_log)[2:] if is_retry else message))
        )

    tables = {
        "change_log": change_log,
        "rule_log": _generate_rule_log(
            rng, sorted(rng.sample(range(100, 3 * num_records), 40))
        ),
        "source_dump": _generate_dump(rng, seqs),
        "broker_records": _generate_broker_records(rng, change_log),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    sink_tables = [
        "dim_partner",
        "dim_asset",
        "dim_department",
        "dim_old",
        "odd name/",
        "dim_unused",
    ]
    return tables | {
        "startup_rules": _RULES,
        "dim_catalog": [(name, ["old", "info"], START_TIME) for name in sink_tables],
        "dim_cells": _generate_cells(rng),
    }


def _generate_row_json(rng: random.Random, include_edge_cases: bool = True) -> str:
    keys = [*_KEYS, "null", '""'] if include_edge_cases else _KEYS
    fields = (
        [("id", rng.choice(keys))]
        if not include_edge_cases or rng.random() < 0.9
        else []
    )
    fields += [
        (name, rng.choice(_VALUES))
        for name in rng.choices(_FIELDS, k=rng.randint(0, 4))
    ]
    for name in rng.sample(["partner_id", "partner_id", "asset_id", "employee_id"], 2):
        fields.append((name, rng.choice(keys)))
    return "{" + ",".join(f'"{name}":{value}' for name, value in fields) + "}"


def _generate_payload(
    rng: random.Random, arrived_at: datetime, include_edge_cases: bool
) -> str | None:
    def choose_value(normal_values: list, edge_cases: list):
        return rng.choice(
            edge_cases if include_edge_cases and rng.random() < 0.1 else normal_values
        )

    ts = int(arrived_at.timestamp())
    header = {
        "database": choose_value(["east", "east", "west"], [None, "East"]),
        "table": choose_value(
            _TABLES if include_edge_cases else _TABLES[:-2], _EDGE_CASE_TABLES
        ),
        "type": choose_value(_CHANGE_TYPES, _EDGE_CASE_CHANGE_TYPES),
        "ts": choose_value([ts, ts - 600, ts - 90_000, ts + 5], [None, str(ts), 12]),
    }
    row_images = [
        f'"data":{choose_value([_generate_row_json(rng, include_edge_cases)], ["null", "{}"])}'
    ]
    if rng.random() < 0.5:
        row_images.append(
            f'"old":{choose_value([_generate_row_json(rng, include_edge_cases)], ["null", "{}"])}'
        )
    payload = f"{json.dumps(header)[:-1]},{','.join(row_images)}}}"
    escaped_payload = payload.replace("partner", r"p\u0061rtner").replace(
        "agreement", r"\u0061greement"
    )
    return choose_value(
        [payload],
        [
            *_BAD_PAYLOADS,
            payload[:-9],
            f" {payload}\n",
            escaped_payload,
            escaped_payload,
        ],
    )


def _generate_rule_log(rng: random.Random, seqs: list[int]) -> list[tuple]:
    def generate_rule() -> tuple:
        source_table, sink_table, *rest = rng.choice(
            _RULES[:7] + _RULES[3:7] * 4 + _RULES
        )
        if rng.random() < 0.3:
            source_table, sink_table = rng.choice(
                [(source_table, "dim_new"), ("payment", sink_table)]
            )
        return source_table, sink_table, *rest

    rows = []
    for seq in seqs:
        op = rng.choice(["r", "r", "c", "c", "u", "u", "d", "x", None])
        before, after = (
            generate_rule() if rng.random() < 0.95 else None for _ in range(2)
        )
        _, arrived_at, payload = make_rule_event(
            seq, op, before, after, rng.choice([RULE_FIELDS, CAMEL_CASE_RULE_FIELDS])
        )
        bad_payloads = [
            None,
            "",
            payload[:-1],
            "[]",
            payload.replace("sync_rules", "other"),
        ]
        bad_payloads += [
            payload[:-1] + ',"before":"{}"}',
            payload[:-1] + ',"after":[1],"op":1.50}',
        ]
        rows.append(
            (
                seq,
                arrived_at,
                rng.choice(bad_payloads) if rng.random() < 0.2 else payload,
            )
        )
    return rows


def _generate_dump(rng: random.Random, seqs: list[int]) -> list[tuple]:
    rows = []
    for table in dict.fromkeys(_TABLES):
        for seq in rng.sample([*rng.sample(seqs, 2), seqs[-40], seqs[-40]], 2):
            for _ in range(10):
                row_json = rng.choice(
                    [_generate_row_json(rng)] * 12
                    + [None, "{", "{}", "[]", '{"id":1}}']
                )
                rows.append((seq, rng.choice(["east", "west"]), table, row_json))
    return rows


def _generate_broker_records(
    rng: random.Random, change_log: list[tuple]
) -> list[tuple]:
    rows, offsets = [], {}
    for _, arrived_at, key, payload in change_log:
        topic_partition = (
            rng.choice(["erp_changes"] * 9 + ["Erp_changes"]),
            rng.choice([0, 0, 1, 7]),
        )
        offsets[topic_partition] = offsets.get(topic_partition, 2**33) + rng.choice(
            [1] * 20 + [2, 50]
        )
        raw_payload = payload and payload.encode().replace(
            b'"b"', rng.choice([b'"\xff"', b'"\xed\xa0\x80"'])
        )
        raw_key = key and rng.choice(
            [key.encode(), b"\xfe", b"\xff", b"%d" % (arrived_at.day // 2)]
        )
        delay = timedelta(hours=rng.choice([0, 0, 9]))
        sent_at = arrived_at.replace(minute=0, second=0, microsecond=0) - delay
        rows.append(
            (*topic_partition, offsets[topic_partition], sent_at, raw_key, raw_payload)
        )
    return rows


def _generate_cells(rng: random.Random) -> list[tuple]:
    cells = {}
    for sink_table in (
        "dim_partner",
        "dim_asset",
        "dim_sector",
        "dim_contact",
        "dim_old",
        "odd name/",
    ):
        for row_key in [*map(str, range(1, 40)), "02", " 1", ""]:
            for qualifier, values in _CELL_VALUES.items():
                if rng.random() < 0.6:
                    cells[sink_table, row_key, "info", qualifier] = rng.choice(values)
            family = rng.choice(["risk", "info", "old"])
            cells[sink_table, row_key, family, "grade"] = rng.choice("AB")
            cells[sink_table, row_key, "info", "id"] = row_key
    parents = {str(node): str(node - 1) for node in range(1, 38)}
    parents |= {
        f"leaf{node}": rng.choice(["3", "3", "20", "x", "lost"]) for node in range(20)
    }
    parents |= {
        "0": "",
        "lost": "nobody",
        "x": "y",
        "y": "z",
        "z": "x",
        "self": "self",
        "": "0",
    }
    cells |= {
        ("dim_department", node, "info", "parent_id"): parent
        for node, parent in parents.items()
    }
    cells["dim_department", "alone", "old", "parent_id"] = "0"
    return [(*cell_key, value, START_TIME) for cell_key, value in cells.items()]
