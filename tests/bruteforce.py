"""Plain-Python versions of the jobs, used as the expected answers in tests.

They read the same Parquet tables with pyarrow and follow the rules line by
line with the standard library (json, datetime), sharing no code with the
Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq

TYPES = ("Patient", "Immunization", "Observation", "DiagnosticReport")
TABLES = {"Patient": "patient_ndjson", "Immunization": "immunization_ndjson",
          "Observation": "observation_ndjson", "DiagnosticReport": "report_ndjson"}
SUBJECT = {"Immunization": "patient", "Observation": "subject", "DiagnosticReport": "subject"}
LIPID = ("2093-3", "2089-1", "2571-8")
UTC = dt.timezone.utc


def read_rows(base: str, table: str) -> list[dict]:
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def classify(line: str):
    text = line.strip()
    if text == "":
        return "blank", text, None
    try:
        value = json.loads(text)
    except ValueError:
        return "invalid", text, None
    if not isinstance(value, dict):
        return "not_object", text, None
    ident = value.get("id")
    if not isinstance(ident, str) or ident == "":
        return "no_id", text, value
    return "ok", text, value


def lines(base: str, rtype: str) -> list[dict]:
    out = []
    for row in read_rows(base, TABLES[rtype]):
        status, text, doc = classify(row["line"])
        out.append({**row, "resource_type": rtype, "status": status, "text": text, "doc": doc})
    return out


def get(doc, *path):
    """Follow keys and indexes; None when a step is missing or of another shape."""
    cur = doc
    for step in path:
        if isinstance(step, int):
            if not isinstance(cur, list) or len(cur) <= step:
                return None
            cur = cur[step]
        else:
            if not isinstance(cur, dict) or step not in cur:
                return None
            cur = cur[step]
    return cur


def get_str(doc, *path):
    value = get(doc, *path)
    return value if isinstance(value, str) else None


def reference_of(doc, rtype):
    return get_str(doc, SUBJECT[rtype], "reference") if rtype in SUBJECT else None


def loaded(base: str, rtype: str) -> dict[str, dict]:
    """id -> winning line (greatest exported_at, line_id) among ok lines (facts need a string reference)."""
    best: dict[str, dict] = {}
    for row in lines(base, rtype):
        if row["status"] != "ok":
            continue
        if rtype in SUBJECT and reference_of(row["doc"], rtype) is None:
            continue
        key = row["doc"]["id"]
        if key not in best or (row["exported_at"], row["line_id"]) > (best[key]["exported_at"], best[key]["line_id"]):
            best[key] = row
    return best


def parse_instant(text):
    if text is None:
        return None
    leap = False
    if len(text) == 4:
        text = text + "-01-01T00:00:00+00:00"
    elif len(text) == 7:
        text = text + "-01T00:00:00+00:00"
    elif len(text) == 10:
        text = text + "T00:00:00+00:00"
    if len(text) > 19 and text[16:19] == ":60":
        leap = True
        text = text[:17] + "59" + text[19:]
    if text.endswith("Z"):
        text = text[:-1] + "+00:00"
    value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    value = value.astimezone(UTC)
    if leap:
        value = value + dt.timedelta(seconds=1)
    return value.replace(tzinfo=None)


def parse_date(text):
    if text is None:
        return None
    if len(text) == 4:
        text += "-01-01"
    elif len(text) == 7:
        text += "-01"
    return dt.date.fromisoformat(text)


def split_id(reference):
    parts = reference.split("/")
    return parts[1] if len(parts) > 1 else ""


def direct_id(reference):
    if reference is None or "/" not in reference:
        return None
    rest = reference.split("/", 1)[1]
    return rest or None


def stg_patient(base):
    out = {}
    for key, row in loaded(base, "Patient").items():
        d = row["doc"]
        out[key] = {"patient_id": key, "gender": get_str(d, "gender"),
                    "birth_date": parse_date(get_str(d, "birthDate")),
                    "deceased_at": parse_instant(get_str(d, "deceasedDateTime")),
                    "family_name": get_str(d, "name", 0, "family"),
                    "given_name": get_str(d, "name", 0, "given", 0), "resource": row["text"]}
    return out


def stg_immunization(base):
    out = {}
    for key, row in loaded(base, "Immunization").items():
        d = row["doc"]
        out[key] = {"immunization_id": key, "patient_reference": reference_of(d, "Immunization"),
                    "status": get_str(d, "status"),
                    "occurrence_at": parse_instant(get_str(d, "occurrenceDateTime")),
                    "cvx_system": get_str(d, "vaccineCode", "coding", 0, "system"),
                    "cvx_code": get_str(d, "vaccineCode", "coding", 0, "code"),
                    "vaccine_display": get_str(d, "vaccineCode", "coding", 0, "display"),
                    "resource": row["text"]}
    return out


def stg_observation(base):
    out = {}
    for key, row in loaded(base, "Observation").items():
        d = row["doc"]
        out[key] = {"observation_id": key, "patient_reference": reference_of(d, "Observation"),
                    "category": get_str(d, "category", 0, "coding", 0, "code"),
                    "code": get_str(d, "code", "coding", 0, "code"), "status": get_str(d, "status"),
                    "effective_at": parse_instant(get_str(d, "effectiveDateTime")), "resource": row["text"],
                    "doc": d}
    return out


def stg_report(base):
    out = {}
    for key, row in loaded(base, "DiagnosticReport").items():
        d = row["doc"]
        out[key] = {"diagnostic_report_id": key, "patient_reference": reference_of(d, "DiagnosticReport"),
                    "code": get_str(d, "code", "coding", 0, "code"), "status": get_str(d, "status"),
                    "effective_at": parse_instant(get_str(d, "effectiveDateTime")), "resource": row["text"],
                    "doc": d}
    return out


def is_flu(display, code):
    return "influenza" in (display or "").lower() or code == "140"


def mart_immunization_stats(base):
    imm = stg_immunization(base).values()
    flu = {split_id(r["patient_reference"]) for r in imm if is_flu(r["vaccine_display"], r["cvx_code"])}
    counts = Counter(r["vaccine_display"] if r["vaccine_display"] is not None else r["cvx_code"] for r in imm)
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:5]
    top = [(name, n) for name, n in ordered] or None
    return len(flu), top


def vital_counts(base):
    counts = Counter(split_id(r["patient_reference"]) for r in stg_observation(base).values()
                     if r["category"] == "vital-signs")
    return counts


def round_half_up(total, n):
    if n == 0:
        return None
    units = (200 * total + n) // (2 * n)
    from decimal import Decimal
    return Decimal(units) / Decimal(100)


def mart_vital_signs_per_patient(base):
    counts = vital_counts(base)
    return round_half_up(sum(counts.values()), len(counts))


def utc_day(ts):
    return ts.date()


def mart_recent_cholesterol_report(base):
    labs = {(split_id(r["patient_reference"]), utc_day(r["effective_at"]))
            for r in stg_observation(base).values() if r["code"] in LIPID and r["effective_at"] is not None}
    best = {}
    for r in stg_report(base).values():
        if r["effective_at"] is None:
            continue
        pid = split_id(r["patient_reference"])
        if (pid, utc_day(r["effective_at"])) not in labs:
            continue
        if pid not in best or _better(r, best[pid]):
            best[pid] = r
    return {pid: (r["diagnostic_report_id"], r["effective_at"], r["code"], r["resource"]) for pid, r in best.items()}


def _better(a, b):
    if a["effective_at"] != b["effective_at"]:
        return a["effective_at"] > b["effective_at"]
    return a["diagnostic_report_id"] < b["diagnostic_report_id"]


def mart_patient_profile(base):
    imm = Counter(split_id(r["patient_reference"]) for r in stg_immunization(base).values())
    vit = vital_counts(base)
    out = {}
    for pid, p in stg_patient(base).items():
        out[pid] = (p["gender"], p["birth_date"], p["deceased_at"], p["family_name"], p["given_name"],
                    imm.get(pid, 0), vit.get(pid, 0))
    return out


def objects(base, rtype):
    return [row for row in lines(base, rtype) if row["status"] in ("ok", "no_id")]


def q1_direct(base):
    out = set()
    for row in objects(base, "Immunization"):
        d = row["doc"]
        coding = get(d, "vaccineCode", "coding")
        if not isinstance(coding, list) or not coding:
            continue
        pid = direct_id(reference_of(d, "Immunization"))
        if pid is None:
            continue
        if is_flu(get_str(d, "vaccineCode", "coding", 0, "display"), get_str(d, "vaccineCode", "coding", 0, "code")):
            out.add(pid)
    return out


def q2_direct(base):
    counts = Counter()
    for row in objects(base, "Immunization"):
        d = row["doc"]
        display = get_str(d, "vaccineCode", "coding", 0, "display")
        code = get_str(d, "vaccineCode", "coding", 0, "code")
        counts[display or code or "Unknown"] += 1
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    return [(i + 1, name, n) for i, (name, n) in enumerate(ordered)]


def roster(base):
    return {row["doc"]["id"] for row in objects(base, "Patient")
            if isinstance(row["doc"].get("id"), str) and row["doc"]["id"] != ""}


def direct_vitals(base):
    counts = Counter()
    for row in objects(base, "Observation"):
        d = row["doc"]
        pid = direct_id(reference_of(d, "Observation"))
        if pid is not None and get_str(d, "category", 0, "coding", 0, "code") == "vital-signs":
            counts[pid] += 1
    return counts


def q3_direct(base):
    ids = roster(base)
    counts = direct_vitals(base)
    total = sum(counts.get(i, 0) for i in ids)
    avg = round_half_up(total, len(ids))
    from decimal import Decimal
    return (avg if avg is not None else Decimal("0.00")), len(ids)


def q4_direct(base):
    days = set()
    for row in objects(base, "Observation"):
        d = row["doc"]
        pid = direct_id(reference_of(d, "Observation"))
        eff = get_str(d, "effectiveDateTime")
        if pid and eff is not None and get_str(d, "code", "coding", 0, "code") in LIPID:
            days.add((pid, eff.split("T")[0]))
    best = {}
    for row in objects(base, "DiagnosticReport"):
        d = row["doc"]
        pid = direct_id(reference_of(d, "DiagnosticReport"))
        eff = get_str(d, "effectiveDateTime")
        if pid is None or eff is None or (pid, eff.split("T")[0]) not in days:
            continue
        rid = get_str(d, "id")
        cand = (eff, rid, get_str(d, "code", "coding", 0, "code"))
        if pid not in best:
            best[pid] = cand
        else:
            cur = best[pid]
            if cand[0] > cur[0] or (cand[0] == cur[0] and _id_before(cand[1], cur[1])):
                best[pid] = cand
    return best


def _id_before(a, b):
    if a is None:
        return False
    if b is None:
        return True
    return a < b


def q5_direct(base, patient_id=None):
    ids = roster(base)
    if not ids:
        return None
    pid = patient_id if patient_id is not None else min(ids)
    if pid not in ids:
        return None
    docs = sorted(row["text"] for row in objects(base, "Patient") if row["doc"].get("id") == pid)
    d = json.loads(docs[0])

    def na(*path):
        value = get(d, *path)
        return "N/A" if value is None else (value if isinstance(value, str) else json.dumps(value))

    imm = sum(1 for row in objects(base, "Immunization") if direct_id(reference_of(row["doc"], "Immunization")) == pid)
    return (pid, na("name", 0, "given", 0), na("name", 0, "family"), na("gender"), na("birthDate"), imm,
            pid in q1_direct(base), direct_vitals(base).get(pid, 0))


def load_counts(base):
    out = {}
    for rtype in TYPES:
        rows = lines(base, rtype)
        c = Counter(r["status"] for r in rows)
        ok = [r for r in rows if r["status"] == "ok"]
        kept = [r for r in ok if rtype not in SUBJECT or reference_of(r["doc"], rtype) is not None]
        distinct = len({r["doc"]["id"] for r in kept})
        out[rtype] = (len(rows), c["blank"], c["invalid"] + c["not_object"], c["no_id"], len(ok) - len(kept),
                      len(kept) - distinct, distinct)
    return out


def same_day_pairs(base):
    labs = defaultdict(list)
    for r in stg_observation(base).values():
        if r["code"] in LIPID and r["effective_at"] is not None:
            labs[(split_id(r["patient_reference"]), utc_day(r["effective_at"]))].append(r["observation_id"])
    pairs = set()
    for r in stg_report(base).values():
        if r["effective_at"] is None:
            continue
        for oid in labs.get((split_id(r["patient_reference"]), utc_day(r["effective_at"])), []):
            pairs.add((r["diagnostic_report_id"], oid))
    return pairs


def percentile_rank_bounds(q, n):
    lo = max(1, min(n, math.ceil((q - 0.01) * n)))
    hi = max(1, min(n, math.ceil((q + 0.01) * n)))
    return lo, hi
