"""Expected rows for the stored-cell queries. Each public function is named after its query."""

import re
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal

from tests.brute_force.world import group_by


def _get_row_keys(dataset, target):
    return {cell_key[1] for cell_key in dataset.stored if cell_key[0] == target}


def _parse_timestamp(text):
    try:
        timestamp = datetime(*map(int, re.split("[- :]", text)), tzinfo=UTC)
    except ValueError:
        return None
    return timestamp if timestamp.year >= 1900 else None


def typed_dimension_export(dataset):
    parsers = {
        "sector_id": (r"\d{1,18}", int),
        "credit_limit": (r"-?\d{1,18}(\.\d\d?)?", Decimal),
        "active": ("true|false", lambda text: text == "true"),
        "updated_at": (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", _parse_timestamp),
    }
    for key in _get_row_keys(dataset, "dim_partner"):
        columns = (("info", "name"), ("info", "segment"), ("risk", "grade"))
        row = [
            dataset.stored.get(("dim_partner", key, *column)) or None
            for column in columns
        ]
        invalid_columns = []
        for name, (pattern, parse) in parsers.items():
            text = dataset.stored.get(("dim_partner", key, "info", name), "")
            row.append(parse(text) if re.fullmatch(pattern, text, re.ASCII) else None)
            if text and row[-1] is None:
                invalid_columns.append(name)
        yield key, *row, sorted(invalid_columns)


def dimension_profile(dataset):
    row_counts = Counter(
        target for target, _ in {cell_key[:2] for cell_key in dataset.stored}
    )
    for column, cell_keys in group_by(
        dataset.stored, lambda key: (key[0], *key[2:])
    ).items():
        values = [dataset.stored[cell_key] for cell_key in cell_keys]
        value_counts = Counter(filter(None, values))
        most_common = min(
            value_counts.items(),
            key=lambda item: (-item[1], item[0]),
            default=(None, 0),
        )
        stats = (
            len(values),
            values.count(""),
            len(value_counts),
            max(map(len, values)),
        )
        yield *column, row_counts[column[0]], *stats, *most_common


def dangling_references(dataset):
    for target, qualifier, referenced_table in (
        ("dim_partner", "sector_id", "dim_sector"),
        ("dim_partner", "manager_id", "dim_employee"),
        ("dim_employee", "department_id", "dim_department"),
        ("dim_asset", "partner_id", "dim_partner"),
        ("dim_contact", "partner_id", "dim_partner"),
    ):
        foreign_keys = {
            key: dataset.stored.get((target, key, "info", qualifier))
            for key in _get_row_keys(dataset, target)
        }
        valid_keys = _get_row_keys(dataset, referenced_table)
        for foreign_key, row_keys in group_by(foreign_keys, foreign_keys.get).items():
            if foreign_key and foreign_key not in valid_keys:
                yield target, qualifier, foreign_key, referenced_table, len(
                    row_keys
                ), min(row_keys)


def department_hierarchy(dataset):
    nodes = _get_row_keys(dataset, "dim_department")
    parents = {
        n: dataset.stored.get(("dim_department", n, "info", "parent_id")) or None
        for n in nodes
    }
    paths = {}
    for node in nodes:
        path = [node]
        while parents[path[0]] in nodes and parents[path[0]] not in path:
            path.insert(0, parents[path[0]])
        if parents[path[0]] in nodes:
            yield node, "cyclic", None, None, None, None
        else:
            paths[node] = path
    subtree_sizes = Counter(node for path in paths.values() for node in path)
    for node, path in paths.items():
        status = "dangling" if parents[path[0]] else "rooted"
        yield node, status, path[0], len(path) - 1, path, subtree_sizes[node] - 1


def stream_enrich_facts(dataset):
    def get_cell(target, key, qualifier):
        return dataset.stored.get((target, key, "info", qualifier))

    for change in dataset.row_changes:
        if (change.table, change.kind) == (
            "agreement",
            "put",
        ) and change.image is not None:
            get_field = change.image.get
            yield (
                change.seq,
                get_field("id"),
                get_field("amount"),
                get_cell("dim_partner", get_field("partner_id"), "name"),
                get_cell(
                    "dim_sector",
                    get_cell("dim_partner", get_field("partner_id"), "sector_id"),
                    "name",
                ),
                get_cell("dim_asset", get_field("asset_id"), "model"),
                get_cell("dim_employee", get_field("employee_id"), "name"),
            )
