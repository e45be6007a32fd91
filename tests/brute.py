"""Plain-Python versions of the JSON-driven jobs, used as test oracles."""

from __future__ import annotations

import json
import math
import re

import pandas as pd

STAMP = re.compile(r"_([0-9]{8}_[0-9]{6})_[0-9a-fA-F]{8}\.json")


def strict_json(text: str):
    def reject(token):
        raise ValueError(token)
    return json.loads(text, parse_constant=reject)


def lenient(v) -> int:
    if v is None or v is False:
        return 0
    if v is True:
        return 1
    t = str(v).strip()
    if re.fullmatch(r"[+-]?[0-9]+", t):
        n = int(t)
        return n if -2**63 <= n < 2**63 else 0
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        f = float(t)
        return int(f) if math.isfinite(f) and -2.0**63 <= f < 2.0**63 else 0
    return 0


def parse_files(files: pd.DataFrame):
    """(triage rows, {path: list of elements}) of a snapshot-file frame."""
    triage, docs = [], {}
    for path, content in zip(files.path, files.content):
        if content is None:
            triage.append((path, "unreadable", None))
            continue
        try:
            value = strict_json(content)
        except ValueError:
            triage.append((path, "malformed", None))
            continue
        if not isinstance(value, list):
            triage.append((path, "not_a_list", None))
            continue
        triage.append((path, "ok", len(value)))
        docs[path] = value
    return triage, docs


def silver_rows(docs: dict) -> list[tuple]:
    rows = []
    for path, works in docs.items():
        for i, w in enumerate(works):
            if not isinstance(w, dict) or w.get("authorships") is None or w.get("title") is None:
                continue
            pt = w.get("primary_topic") if isinstance(w.get("primary_topic"), dict) else None
            topic = pt.get("display_name") if pt else None
            dom = pt["domain"].get("display_name") if pt and isinstance(pt.get("domain"), dict) else None
            fld = pt["field"].get("display_name") if pt and isinstance(pt.get("field"), dict) else None
            for j, a in enumerate(w["authorships"]):
                a = a or {}
                au = a.get("author") or {}
                ins = a.get("institutions") or []
                inst = (ins[0] or {}).get("display_name") if ins else None
                rows.append((w.get("id"), w.get("title"), lenient(w.get("publication_year")),
                             lenient(w.get("cited_by_count")), topic, dom, fld, au.get("display_name"),
                             au.get("id"), inst, path, i, j))
    return rows


def latest_citations(docs: dict) -> dict:
    """work id -> (cited, stamp, path) of its newest snapshot element."""
    best = {}
    for path, works in docs.items():
        m = STAMP.search(path)
        stamp = m.group(1) if m else ""
        for i, w in enumerate(works):
            if not isinstance(w, dict) or w.get("id") is None:
                continue
            key = (stamp, path, -i)
            if w["id"] not in best or key > best[w["id"]][0]:
                best[w["id"]] = (key, lenient(w.get("cited_by_count")), path)
    return {k: (v[1], v[0][0], v[2]) for k, v in best.items()}
