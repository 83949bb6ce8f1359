"""A plain-Python reading of landed feed documents, for checking the Spark jobs.

Every landing is parsed with ``json.loads`` and turned into canonical event tuples
by the rules the jobs document; the tests compare these with the Spark results.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

PROPS = ("mag place time updated tz url detail felt cdi mmi alert status tsunami sig net code "
         "ids sources types nst dmin rms gap magType type title").split()
FLOATS = ("mag", "cdi", "mmi", "dmin", "rms", "gap")
INTS = ("tz", "felt", "tsunami", "sig", "nst")
_NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
EPOCH = dt.datetime(1970, 1, 1)


def fnum(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and _NUMBER.match(v.strip()):
        return float(v)
    return None


def inum(v):
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    if isinstance(v, str) and re.match(r"^\s*[+-]?[0-9]+\s*$", v):
        return int(v)
    f = fnum(v)
    return None if f is None else int(f)


def text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def area_suffix(place):
    if place is None:
        return None
    i = place.find("of")
    return place[i + 3:] if i >= 0 else place[2:]


def ms_to_dt(ms):
    return None if ms is None else EPOCH + dt.timedelta(milliseconds=ms)


def landings(data_dir: str):
    """Distinct landings as dicts (copies of one snapshot_id count once)."""
    table = pq.read_table(f"{data_dir}/feed_snapshots.parquet").to_pylist()
    seen, out = set(), []
    for row in table:
        if row["snapshot_id"] not in seen:
            seen.add(row["snapshot_id"])
            out.append(row)
    return out


def document(landing):
    """The parsed document of a good landing, else None."""
    body = landing["body"]
    if landing["http_status"] != 200 or body is None or not body.strip():
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def features(landing):
    doc = document(landing)
    return [] if doc is None else (doc.get("features") or [])


def canonical(feature, as_of):
    """Canonical 31-column tuple of one feature (as_of a naive UTC datetime)."""
    p = feature.get("properties") or {}
    coords = (feature.get("geometry") or {}).get("coordinates")
    coord = [None, None, None] if coords is None else [
        fnum(coords[i]) if i < len(coords) else None for i in range(3)]
    values = {"id": feature.get("id")}
    for k in PROPS:
        v = p.get(k)
        if k in FLOATS:
            values[k] = fnum(v)
        elif k in INTS or k in ("time", "updated"):
            values[k] = inum(v)
        else:
            values[k] = text(v)
    t = values["time"]
    return (
        values["id"], values["mag"], values["place"], ms_to_dt(t), ms_to_dt(values["updated"]),
        *[values[k] for k in PROPS[4:]],
        tuple(coord), area_suffix(values["place"]), as_of,
        None if t is None else (EPOCH + dt.timedelta(milliseconds=t)).date(),
    )


def latest_per_source(rows, feed, run_date):
    """Per source, the landing of ``feed`` and ``run_date`` with the latest fetch, then id."""
    best = {}
    for r in rows:
        if r["feed"] == feed and r["run_date"] == run_date:
            key = (r["fetched_at"], r["snapshot_id"])
            if r["source_id"] not in best or key > best[r["source_id"]][0]:
                best[r["source_id"]] = (key, r)
    return [v[1] for v in best.values()]
