"""Plain-Python versions of the analyses, built on the rules in bruteforce.py."""

from __future__ import annotations

import json
import math
import zlib
from collections import Counter, defaultdict

import bruteforce as bf

CVX = "urn:oid:2.16.840.1.113883.12.292"


def _pid(row):
    return bf.split_id(row["patient_reference"])


def _name(r):
    return r["vaccine_display"] if r["vaccine_display"] is not None else r["cvx_code"]


def vaccine_by_month(base):
    groups = defaultdict(list)
    for r in bf.stg_immunization(base).values():
        if r["occurrence_at"] is not None:
            groups[(r["occurrence_at"].date().replace(day=1), _name(r))].append(_pid(r))
    return {k: (len(v), len(set(v))) for k, v in groups.items()}


def coverage_by_season(base):
    patients = set(bf.stg_patient(base))
    seasons = defaultdict(list)
    for r in bf.stg_immunization(base).values():
        if bf.is_flu(r["vaccine_display"], r["cvx_code"]) and r["occurrence_at"] is not None:
            d = r["occurrence_at"]
            seasons[d.year - (1 if d.month < 7 else 0)].append(_pid(r))
    out = {}
    for season, pids in seasons.items():
        vaccinated = len({p for p in pids if p in patients})
        out[season] = (len(pids), vaccinated, vaccinated / len(patients) if patients else None)
    return out


def top_per_year(base, k=3):
    counts = defaultdict(Counter)
    for r in bf.stg_immunization(base).values():
        if r["occurrence_at"] is not None:
            counts[r["occurrence_at"].year][_name(r)] += 1
    out = {}
    for year, c in counts.items():
        ordered = sorted(c.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:k]
        for i, (name, n) in enumerate(ordered):
            out[(year, i + 1)] = (name, n)
    return out


def code_frequency(base):
    groups = defaultdict(list)
    for r in bf.stg_observation(base).values():
        groups[(r["category"], r["code"])].append(r)
    out = {}
    for key, rows in groups.items():
        times = [r["effective_at"] for r in rows if r["effective_at"] is not None]
        out[key] = (len(rows), len({_pid(r) for r in rows}), min(times) if times else None,
                    max(times) if times else None)
    return out


def status_breakdown(base):
    out = Counter()
    for rtype in bf.TYPES:
        for row in bf.loaded(base, rtype).values():
            out[(rtype, bf.get_str(row["doc"], "status"))] += 1
    return dict(out)


def histogram(base):
    out = defaultdict(lambda: [0, 0])
    for values in bf.mart_patient_profile(base).values():
        n = values[-1]
        low, high = (0, 0) if n == 0 else (1 << (n.bit_length() - 1), (1 << n.bit_length()) - 1)
        out[(low, high)][0] += 1
        out[(low, high)][1] += n
    return {k: tuple(v) for k, v in out.items()}


def _number(value):
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def latest_vital_values(base):
    best = {}
    for r in bf.stg_observation(base).values():
        value = _number(bf.get(r["doc"], "valueQuantity", "value"))
        if r["category"] != "vital-signs" or r["code"] is None or r["effective_at"] is None or value is None:
            continue
        key = (_pid(r), r["code"])
        cand = (r["effective_at"], r["observation_id"], value, bf.get_str(r["doc"], "valueQuantity", "unit"),
                r["status"])
        cur = best.get(key)
        if cur is None or cand[0] > cur[0] or (cand[0] == cur[0] and cand[1] < cur[1]):
            best[key] = cand
    return {k: (v[1], v[0], v[2], v[3], v[4]) for k, v in best.items()}


def facts(base):
    out = []
    for r in bf.stg_immunization(base).values():
        out.append(("Immunization", r["immunization_id"], _pid(r), r["patient_reference"], r["occurrence_at"]))
    for r in bf.stg_observation(base).values():
        out.append(("Observation", r["observation_id"], _pid(r), r["patient_reference"], r["effective_at"]))
    for r in bf.stg_report(base).values():
        out.append(("DiagnosticReport", r["diagnostic_report_id"], _pid(r), r["patient_reference"],
                    r["effective_at"]))
    return out


def activity_span(base):
    known = set(bf.stg_patient(base))
    groups = defaultdict(list)
    for f in facts(base):
        groups[f[2]].append(f)
    out = {}
    for pid, rows in groups.items():
        c = Counter(f[0] for f in rows)
        times = [f[4] for f in rows if f[4] is not None]
        out[pid] = (c["Immunization"], c["Observation"], c["DiagnosticReport"], min(times) if times else None,
                    max(times) if times else None, len({t.date() for t in times}), pid in known)
    return out


def demographics(base):
    out = defaultdict(lambda: [0, 0])
    for p in bf.stg_patient(base).values():
        decade = p["birth_date"].year // 10 * 10 if p["birth_date"] else None
        out[(p["gender"], decade)][0] += 1
        out[(p["gender"], decade)][1] += p["deceased_at"] is not None
    return {k: tuple(v) for k, v in out.items()}


def most_active(base, k=100):
    counts = Counter(f[2] for f in facts(base))
    ordered = sorted(((counts.get(p, 0), p) for p in bf.stg_patient(base)), key=lambda x: (-x[0], x[1]))[:k]
    return [(i + 1, p, n) for i, (n, p) in enumerate(ordered)]


def flu_and_lipid(base):
    flu = defaultdict(list)
    for r in bf.stg_immunization(base).values():
        if bf.is_flu(r["vaccine_display"], r["cvx_code"]):
            flu[_pid(r)].append(r["occurrence_at"])
    labs = defaultdict(list)
    for r in bf.stg_observation(base).values():
        if r["code"] in bf.LIPID:
            labs[_pid(r)].append(r["effective_at"])
    out = {}
    for pid in bf.stg_patient(base):
        if pid in flu and pid in labs:
            f = [t for t in flu[pid] if t is not None]
            lab = [t for t in labs[pid] if t is not None]
            out[pid] = (len(flu[pid]), len(labs[pid]), min(f) if f else None, min(lab) if lab else None)
    return out


def without_immunization(base):
    have = {_pid(r) for r in bf.stg_immunization(base).values()}
    return {p for p in bf.stg_patient(base) if p not in have}


def without_vitals(base):
    have = {_pid(r) for r in bf.stg_observation(base).values() if r["category"] == "vital-signs"}
    return {p for p in bf.stg_patient(base) if p not in have}


def orphans(base):
    known = set(bf.stg_patient(base))
    out = {}
    for f in facts(base):
        if f[2] in known:
            continue
        key = (f[0], f[2])
        n, ref = out.get(key, (0, None))
        out[key] = (n + 1, f[3] if ref is None or f[3] < ref else ref)
    return out


def code_set_usage(base):
    sets = bf.read_rows(base, "code_sets")
    imm = list(bf.stg_immunization(base).values())
    obs = list(bf.stg_observation(base).values())
    out = {}
    for s in sets:
        if s["set_name"] == "influenza_vaccine":
            rows = [r for r in imm if r["cvx_code"] == s["code"]]
        elif s["set_name"] == "vital_signs_category":
            rows = [r for r in obs if r["category"] == s["code"]]
        else:
            rows = [r for r in obs if r["code"] == s["code"]]
        out[s["entry_id"]] = (s["set_name"], s["code"], len(rows), len({_pid(r) for r in rows}))
    return out


def lab_days(base):
    days = defaultdict(list)
    for r in bf.stg_observation(base).values():
        if r["code"] in bf.LIPID and r["effective_at"] is not None:
            days[(_pid(r), r["effective_at"].date())].append(r["code"])
    reports = {(_pid(r), r["effective_at"].date()) for r in bf.stg_report(base).values()
               if r["effective_at"] is not None}
    return {k: (sorted(set(v)), len(v), k in reports) for k, v in days.items()}


def record_index(base):
    out = {p: ([], [], []) for p in bf.stg_patient(base)}
    slot = {"Immunization": 0, "Observation": 1, "DiagnosticReport": 2}
    for f in facts(base):
        if f[2] in out:
            out[f[2]][slot[f[0]]].append(f[1])
    return {p: tuple(sorted(v) for v in lists) for p, lists in out.items()}


def after_death(base):
    dead = {p: v["deceased_at"] for p, v in bf.stg_patient(base).items() if v["deceased_at"] is not None}
    out = {}
    for f in facts(base):
        if f[2] in dead and f[4] is not None and f[4] > dead[f[2]]:
            minutes = int((f[4] - dead[f[2]]).total_seconds() // 60)
            out[(f[0], f[1])] = (f[2], f[4], dead[f[2]], minutes)
    return out


def before_birth(base):
    born = {p: v["birth_date"] for p, v in bf.stg_patient(base).items() if v["birth_date"] is not None}
    out = {}
    for f in facts(base):
        if f[2] in born and f[4] is not None and f[4].date() < born[f[2]]:
            out[(f[0], f[1])] = (f[2], f[4], born[f[2]], (born[f[2]] - f[4].date()).days)
    return out


def ok_lines(base, types=bf.TYPES):
    for rtype in types:
        for row in bf.lines(base, rtype):
            if row["status"] == "ok":
                yield rtype, row


def duplicates(base):
    groups = defaultdict(list)
    for rtype, row in ok_lines(base):
        groups[(rtype, row["doc"]["id"])].append(row)
    out = {}
    for key, rows in groups.items():
        if len(rows) < 2:
            continue
        kept = max(rows, key=lambda r: (r["exported_at"], r["line_id"]))
        out[key] = (len(rows), len({r["text"] for r in rows}), len({r["export_id"] for r in rows}),
                    min(r["exported_at"] for r in rows), max(r["exported_at"] for r in rows), kept["line_id"])
    return out


def missing_reference(base):
    out = {}
    for rtype, row in ok_lines(base, ("Immunization", "Observation", "DiagnosticReport")):
        if bf.reference_of(row["doc"], rtype) is not None:
            continue
        member = row["doc"].get(bf.SUBJECT[rtype])
        out[(rtype, row["line_id"])] = (row["doc"]["id"], "no_field" if member is None else "no_reference")
    return out


def all_landed(base):
    for rtype in bf.TYPES:
        for row in bf.read_rows(base, bf.TABLES[rtype]):
            yield rtype, row


def reconciliation(base):
    claimed = {}
    for e in bf.read_rows(base, "export_log"):
        if e["event_id"] == "file_complete":
            d = json.loads(e["detail"])
            key = (e["export_id"], d.get("file"))
            claimed[key] = max(claimed.get(key, d.get("count")), d.get("count"))
    landed = defaultdict(list)
    for _, row in all_landed(base):
        landed[(row["export_id"], row["file_name"])].append(row["line_no"])
    out = {}
    for key in set(claimed) | set(landed):
        c = claimed.get(key)
        n = len(set(landed[key])) if key in landed else None
        rows = len(landed[key]) if key in landed else None
        status = "missing_file" if n is None else "unlisted" if c is None else "match" if c == n else "mismatch"
        out[key] = (c, n, rows, status)
    return out


def run_summary(base):
    log = bf.read_rows(base, "export_log")
    runs = defaultdict(list)
    for e in log:
        runs[e["export_id"]].append(e)
    landed = defaultdict(list)
    for _, row in all_landed(base):
        landed[row["export_id"]].append(row)
    out = {}
    for export_id in set(runs) | set(landed):
        events = runs.get(export_id, [])
        kick = sorted((e for e in events if e["event_id"] == "kickoff"), key=lambda e: (e["logged_at"], e["log_id"]))
        done = [e["logged_at"] for e in events if e["event_id"] == "export_complete"]
        rows = landed.get(export_id, [])
        is_delta = None
        if kick:
            is_delta = "_since=" in (json.loads(kick[0]["detail"]).get("exportUrl") or "")
        out[export_id] = (kick[0]["logged_at"].replace(tzinfo=None) if kick else None,
                          max(done).replace(tzinfo=None) if done else None, is_delta,
                          len({r["file_name"] for r in rows}), len(rows),
                          sum(1 for e in events if e["event_id"] == "error"),
                          max(r["exported_at"] for r in rows).replace(tzinfo=None) if rows else None)
    return out


def result_links(base):
    obs = {k: _pid(r) for k, r in bf.stg_observation(base).items()}
    out = {}
    for rid, r in bf.stg_report(base).items():
        results = bf.get(r["doc"], "result")
        if not isinstance(results, list):
            continue
        for i, element in enumerate(results):
            ref = bf.get_str(element, "reference")
            oid = ref[len("Observation/"):] if ref is not None and ref.startswith("Observation/") else None
            status = ("not_observation" if oid is None else "missing" if oid not in obs
                      else "other_patient" if obs[oid] != _pid(r) else "ok")
            out[(rid, i)] = (ref, oid, status)
    return out


def repeated_same_day(base):
    groups = defaultdict(list)
    for r in bf.stg_immunization(base).values():
        if r["cvx_code"] is not None and r["occurrence_at"] is not None and _pid(r) != "":
            groups[(_pid(r), r["cvx_code"], r["occurrence_at"].date())].append(r)
    return {k: (sorted(r["immunization_id"] for r in v), sorted({r["status"] for r in v if r["status"] is not None}))
            for k, v in groups.items() if len(v) >= 2}


def first_coding_other(base):
    out = {}
    for key, row in bf.loaded(base, "Immunization").items():
        coding = bf.get(row["doc"], "vaccineCode", "coding")
        if not isinstance(coding, list) or not coding:
            continue
        first_system = bf.get_str(coding, 0, "system")
        later = [c for c in coding[1:] if bf.get_str(c, "system") == CVX]
        if first_system != CVX and later:
            out[key] = (first_system, bf.get_str(coding, 0, "code"), bf.get_str(later[0], "code"))
    return out


def match_audit(base):
    out = Counter()
    for r in bf.stg_immunization(base).values():
        by_code = r["cvx_code"] == "140"
        by_text = "influenza" in (r["vaccine_display"] or "").lower()
        if by_code or by_text:
            out[("both" if by_code and by_text else "code_only" if by_code else "text_only",
                 r["cvx_code"], r["vaccine_display"])] += 1
    return dict(out)


def lab_monthly(base):
    groups = defaultdict(list)
    for r in bf.stg_observation(base).values():
        value = _number(bf.get(r["doc"], "valueQuantity", "value"))
        if r["category"] == "laboratory" and r["code"] is not None and r["effective_at"] is not None \
                and value is not None:
            key = (r["code"], bf.get_str(r["doc"], "valueQuantity", "unit"), r["effective_at"].date().replace(day=1))
            groups[key].append(value)
    return {k: (len(v), sum(v) / len(v), min(v), max(v)) for k, v in groups.items()}


def subset(base):
    chosen = [p for p in bf.stg_patient(base) if zlib.crc32(p.encode("utf-8")) % 100 == 0]
    counts = defaultdict(Counter)
    for f in facts(base):
        counts[f[2]][f[0]] += 1
    return {p: (counts[p]["Immunization"], counts[p]["Observation"], counts[p]["DiagnosticReport"]) for p in chosen}


def clean_export(base):
    return {(rtype, key): row["text"] for rtype in bf.TYPES for key, row in bf.loaded(base, rtype).items()}




def time_form(text, present):
    import re
    if not present:
        return "missing"
    if text is None:
        return "other"
    if re.fullmatch(r"\d{4}", text):
        return "year"
    if re.fullmatch(r"\d{4}-\d{2}", text):
        return "year_month"
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return "date"
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:60(\.\d+)?(Z|[+-]\d{2}:\d{2})?", text):
        return "leap_second"
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)", text):
        return "utc"
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}", text):
        return "offset"
    return "other"


TIME_FIELD = {"Patient": "birthDate", "Immunization": "occurrenceDateTime", "Observation": "effectiveDateTime",
              "DiagnosticReport": "effectiveDateTime"}


def time_audit(base):
    import re
    out = defaultdict(lambda: [0, 0])
    for rtype in bf.TYPES:
        for row in bf.loaded(base, rtype).values():
            value = row["doc"].get(TIME_FIELD[rtype])
            text = value if isinstance(value, str) else None
            form = time_form(text, value is not None)
            out[(rtype, form)][0] += 1
            out[(rtype, form)][1] += bool(text and re.search(r"T\d{2}:\d{2}:\d{2}\.\d+", text))
    return {k: tuple(v) for k, v in out.items()}


def reference_audit(base):
    import re
    known = set(bf.loaded(base, "Patient"))
    out = defaultdict(lambda: [0, 0, 0, 0])
    for rtype in ("Immunization", "Observation", "DiagnosticReport"):
        for row in bf.loaded(base, rtype).values():
            ref = bf.reference_of(row["doc"], rtype)
            if re.fullmatch(r"Patient/[^/]+", ref):
                form = "patient"
            elif re.fullmatch(r"Patient/[^/]+/_history/[^/]+", ref):
                form = "history"
            elif ref.startswith("urn:"):
                form = "urn"
            elif ref.startswith("http://") or ref.startswith("https://"):
                form = "url"
            elif re.fullmatch(r"[A-Za-z]+/[^/]+", ref):
                form = "other_type"
            else:
                form = "other"
            pid = bf.split_id(ref)
            counts = out[(rtype, form)]
            counts[0] += 1
            counts[1] += pid == ""
            counts[2] += "/" not in ref
            counts[3] += pid not in known
    return {k: tuple(v) for k, v in out.items()}


def version_history(base):
    groups = defaultdict(list)
    for rtype, row in ok_lines(base):
        groups[(rtype, row["doc"]["id"])].append(row)
    out = {}
    for (rtype, ident), rows in groups.items():
        rows.sort(key=lambda r: (r["exported_at"], r["line_id"]))
        versions = []
        for row in rows:
            if not versions or versions[-1]["text"] != row["text"]:
                versions.append(row)
        for i, row in enumerate(versions):
            valid_to = versions[i + 1]["exported_at"] if i + 1 < len(versions) else None
            meta_version = bf.get(row["doc"], "meta", "versionId")
            out[(rtype, ident, i + 1)] = (
                row["line_id"], row["exported_at"].replace(tzinfo=None),
                valid_to.replace(tzinfo=None) if valid_to else None, valid_to is None,
                None if meta_version is None else (meta_version if isinstance(meta_version, str)
                                                   else json.dumps(meta_version)),
                bf.parse_instant(bf.get_str(row["doc"], "meta", "lastUpdated")))
    return out


def late_arrivals(base):
    fact_types = ("Immunization", "Observation", "DiagnosticReport")
    exports = {}
    for rtype in fact_types:
        for row in bf.read_rows(base, bf.TABLES[rtype]):
            exports[row["export_id"]] = max(exports.get(row["export_id"], row["exported_at"]), row["exported_at"])
    ordered = sorted(exports.items(), key=lambda kv: (kv[1], kv[0]))
    previous = {ordered[i][0]: (ordered[i - 1][1] if i else None) for i in range(len(ordered))}
    out = {}
    for rtype, row in ok_lines(base, fact_types):
        field = "occurrenceDateTime" if rtype == "Immunization" else "effectiveDateTime"
        clinical = bf.parse_instant(bf.get_str(row["doc"], field))
        key = (rtype, row["export_id"])
        lines, dated, late, lag = out.get(key, (0, 0, 0, None))
        exported = row["exported_at"].replace(tzinfo=None)
        prev = previous[row["export_id"]]
        if clinical is not None:
            dated += 1
            if prev is not None and clinical < prev.replace(tzinfo=None):
                late += 1
            days = math.floor((exported - clinical).total_seconds() / 86400)
            lag = days if lag is None else max(lag, days)
        out[key] = (lines + 1, dated, late, lag)
    return out


def category_shapes(base):
    out = defaultdict(lambda: [0, 0, 0])
    for row in bf.loaded(base, "Observation").values():
        cat = row["doc"].get("category")
        if not isinstance(cat, list):
            shape = "missing"
        elif not cat:
            shape = "empty"
        elif isinstance(cat[0], str):
            shape = "strings"
        elif not (isinstance(cat[0], dict) and isinstance(cat[0].get("coding"), list) and cat[0]["coding"]):
            shape = "no_coding"
        elif len(cat) == 1:
            shape = "single"
        else:
            shape = "multiple"
        anywhere = False
        for item in cat if isinstance(cat, list) else []:
            if item == "vital-signs":
                anywhere = True
            codings = item.get("coding") if isinstance(item, dict) else None
            if isinstance(codings, list) and any(isinstance(c, dict) and c.get("code") == "vital-signs"
                                                 for c in codings):
                anywhere = True
        first = bf.get_str(row["doc"], "category", 0, "coding", 0, "code") == "vital-signs"
        counts = out[shape]
        counts[0] += 1
        counts[1] += anywhere
        counts[2] += first
    return {k: tuple(v) for k, v in out.items()}


def error_events(base):
    log = bf.read_rows(base, "export_log")
    completed = defaultdict(bool)
    for e in log:
        completed[e["export_id"]] |= e["event_id"] == "export_complete"
    landed = defaultdict(list)
    for _, row in all_landed(base):
        landed[row["export_id"]].append(row["file_name"])
    out = {}
    for e in log:
        if e["event_id"] != "error":
            continue
        d = json.loads(e["detail"])
        files = landed.get(e["export_id"], [])
        out[e["log_id"]] = (e["export_id"], e["logged_at"].replace(tzinfo=None), d.get("severity"), d.get("message"),
                            completed[e["export_id"]], len(set(files)), len(files))
    return out


def value_outliers(base, threshold=4.0, min_rows=10):
    rows = []
    for r in bf.stg_observation(base).values():
        value = _number(bf.get(r["doc"], "valueQuantity", "value"))
        if r["code"] is not None and value is not None:
            rows.append((r["observation_id"], _pid(r), r["code"], bf.get_str(r["doc"], "valueQuantity", "unit"), value))
    groups = defaultdict(list)
    for row in rows:
        groups[(row[2], row[3])].append(row[4])
    stats = {}
    for key, values in groups.items():
        if len(values) >= min_rows:
            mean = sum(values) / len(values)
            std = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
            if std > 0:
                stats[key] = (mean, std)
    out = {}
    for oid, pid, code, unit, value in rows:
        if (code, unit) in stats:
            mean, std = stats[(code, unit)]
            if abs((value - mean) / std) > threshold:
                out[oid] = (pid, code, unit, value)
    return out


def series_gaps(base):
    groups = defaultdict(list)
    for r in bf.stg_immunization(base).values():
        if r["cvx_code"] is not None and r["occurrence_at"] is not None and _pid(r) != "":
            groups[(_pid(r), r["cvx_code"])].append(r)
    out = {}
    for (pid, code), rows in groups.items():
        rows.sort(key=lambda r: (r["occurrence_at"], r["immunization_id"]))
        for i, r in enumerate(rows):
            prev = rows[i - 1]["occurrence_at"] if i else None
            days = math.floor((r["occurrence_at"] - prev).total_seconds() / 86400) if prev else None
            out[r["immunization_id"]] = (pid, code, i + 1, r["occurrence_at"], prev, days)
    return out
