"""Fields of documents over time and corrections of new versions, against plain-Python walks of the JSON."""

from __future__ import annotations

import json
from collections import defaultdict

import bruteforce_analyses as ba
from careplane.plans import documents
from test_analyses import keyed, naive
from test_no_silent_loss import land

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def values_below(value, path=""):
    children = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else \
        [(f"{path}[]", v) for v in value] if isinstance(value, list) else []
    for place, child in children:
        yield place, JSON_TYPES[type(child)]
        yield from values_below(child, place)


def test_document_schema_history(spark, base):
    ids, times = defaultdict(set), defaultdict(list)
    for rtype, row in ba.ok_lines(base):
        for field in values_below(row["doc"]):
            ids[(rtype, *field)].add(row["doc"]["id"])
            times[(rtype, *field)].append(naive(row["exported_at"]))
    found = keyed(documents.document_schema_history(spark, base), ["resource_type", "path", "json_type"],
                  ["documents", "first_exported_at", "last_exported_at"])
    assert found == {field: (len(ids[field]), min(times[field]), max(times[field])) for field in ids}


def test_any_depth_of_nesting(spark, tmp_path):
    deep = "[" * 40 + '{"a.b": [], "": {}, "x": null, "x": 1}' + "]" * 40
    land(spark, tmp_path, [f'{{"id": "a", "deep": {deep}}}'])
    found = {(r.path, r.json_type) for r in documents.document_schema_history(spark, str(tmp_path)).collect()}
    end = "deep" + "[]" * 40
    assert found == {("id", "string"), ("deep", "array"), *((f"deep{'[]' * i}", "array") for i in range(1, 40)), (end, "object"),
                     (f"{end}.a.b", "array"), (f"{end}.", "object"), (f"{end}.x", "number")}


def expected_changes(base):
    groups = defaultdict(list)
    for rtype, row in ba.ok_lines(base):
        groups[rtype, row["doc"]["id"]].append(row)
    out = {}
    for key, rows in groups.items():
        rows.sort(key=lambda r: (r["exported_at"], r["line_id"]))
        versions = [row for before, row in zip([None, *rows], rows, strict=False) if before is None or before["text"] != row["text"]]
        for number, (old, new) in enumerate(zip(versions, versions[1:], strict=False), 2):
            for member in (old["doc"].keys() | new["doc"].keys()) - {"meta"}:
                a, b = old["doc"].get(member), new["doc"].get(member)
                if a != b:
                    change = "added" if a is None else "removed" if b is None else "changed"
                    out[(*key, number, member)] = (naive(new["exported_at"]), change, a, b)
    return out


def found_changes(spark, base):
    rows = documents.resource_field_changes(spark, base).collect()
    out = {(r.resource_type, r.id, r.version_no, r.member): (naive(r.changed_at), r.change, r.old_value and json.loads(r.old_value),
                                                             r.new_value and json.loads(r.new_value)) for r in rows}
    assert len(out) == len(rows)
    return out


def test_resource_field_changes(spark, base):
    expected = expected_changes(base)
    assert expected and found_changes(spark, base) == expected


def test_values_compare_as_json(spark, tmp_path):
    """Made-up versions that differ in notation only, or truly."""
    land(spark, tmp_path, [
        '{"id": "a", "n": 1, "big": 9007199254740993, "e": 100, "o": {"x": 1, "y": [1, 2]}, "t": "1.0", "gone": 1, "nil": null, "arr": [], "neg": 0.0}',
        '{"nil": 5, "t": "1.0", "o": {"y": [1.0, 2], "x": 1.00}, "id": "a", "e": 1e2, "big": 9007199254740993, "n": 1.0, "gone": null, "arr": [], "neg": -0.0}',
        '{"nil": 5, "t": "1", "o": {"y": [2, 1], "x": 1}, "id": "a", "e": 100.5, "big": 9007199254740992, "n": 1, "arr": {}, "neg": 0}',
        '{"nil": 5, "t": "1", "o": {"y": [2, 1], "x": 1}, "id": "a", "e": 100.5, "big": 9007199254740992, "n": 1, "arr": {}, "neg": 0, "meta": {"v": 2}}'])
    assert {(number, member, change) for (_, _, number, member), (_, change, *_) in found_changes(spark, str(tmp_path)).items()} == {
        (2, "nil", "added"), (2, "gone", "removed"), (3, "t", "changed"), (3, "o", "changed"), (3, "e", "changed"), (3, "big", "changed"),
        (3, "arr", "changed")}
