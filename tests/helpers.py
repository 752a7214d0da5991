"""Small builders and plain-Python versions of the path rules, for comparisons."""

import datetime as dt

from pyspark.sql import types as T

from pingpaths.schemas import LANDED_PINGS

BASE = 1772870400  # 2026-03-07 08:00:00 UTC


def ts(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def landed(spark, rows):
    """Landed ping rows from tuples (agency, id, route, run, t, lng, lat[, file_epoch])."""
    out = []
    for r in rows:
        agency, vid, route, run, t, lng, lat = r[:7]
        fe = r[7] if len(r) > 7 else (t // 60 + 1) * 60
        out.append((agency, ts(fe).date().isoformat(), fe, vid, route, run, lng, lat, float(fe - t), None, True,
                    ts(t)))
    return spark.createDataFrame(out, LANDED_PINGS)


def sort_key(path):
    key, times = path
    return tuple("" if v is None else "~" + v for v in key), times


def keyed_paths(pings, gap=600):
    """pings: iterable of (key tuple, t). Returns sorted list of (key, [t...])."""
    by = {}
    for key, t in pings:
        by.setdefault(key, set()).add(t)
    out = []
    for key, times in by.items():
        cur = []
        for t in sorted(times):
            if cur and t - cur[-1] > gap:
                out.append((key, cur))
                cur = []
            cur.append(t)
        out.append((key, cur))
    return sorted(out, key=sort_key)


def vehicle_paths(pings, gap=600):
    """pings: iterable of (vehicle key, route, run, t), unique per (vehicle, route, run, t)."""
    by = {}
    for vkey, route, run, t in set(pings):
        by.setdefault(vkey, []).append((t, route, "" if run is None else "~" + run, run))
    out = []
    for vkey, rows in by.items():
        rows.sort(key=lambda r: (r[0], r[1], r[2]))
        cur = []
        for t, route, _, run in rows:
            if cur and (t - cur[-1][0] >= gap or route != cur[-1][1] or run != cur[-1][2]):
                out.append((vkey, cur[0][1], cur[0][2], [p[0] for p in cur]))
                cur = []
            cur.append((t, route, run))
        out.append((vkey, cur[0][1], cur[0][2], [p[0] for p in cur]))
    return sorted(out, key=lambda p: (p[0], p[3][0], p[1], p[2] or ""))


STRING = T.StringType()
