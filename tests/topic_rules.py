"""Direct Python statements of the topic measures, record by record, to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

from tests import message_rules as R

DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$", re.S)


def leading_day(text):
    if text is None or not DATE_RE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def nn(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def records(table):
    """Decoded records: dicts with partition, offset, ts, value and the decoded fields."""
    out = []
    for r in table:
        f = R.decode_full(r["value"])
        out.append(dict(partition=r["partition"], offset=r["offset"], ts=r["timestamp"], value=r["value"],
                        date_text=f[0], open=f[1], high=f[2], low=f[3], close=f[4], adj_close=f[5], volume=f[6],
                        symbol=f[7], corrupt=f[8], day=leading_day(f[0])))
    return out


def keyed(recs):
    return [r for r in recs if r["symbol"] is not None and r["day"] is not None]


def upsert(recs):
    best = {}
    for r in keyed(recs):
        k = (r["symbol"], r["day"])
        order = (r["ts"], r["partition"], r["offset"])
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    return {k: (nn(r["open"]), nn(r["high"]), nn(r["low"]), nn(r["close"]), nn(r["adj_close"]), r["volume"],
                r["partition"], r["offset"]) for k, (o, r) in best.items()}


def quarantine(recs):
    out = {}
    for r in recs:
        v = r["value"]
        if v is None:
            reason = "null_value"
        elif len(v) == 0:
            reason = "empty_value"
        elif R.parse_object(v.decode("utf-8", "replace")) is None:
            reason = "not_json"
        elif r["symbol"] is None:
            reason = "no_symbol"
        elif r["day"] is None:
            reason = "no_date"
        else:
            continue
        out[(r["partition"], r["offset"])] = (reason, None if v is None else v.decode("utf-8", "replace"))
    return out


def duplicates(recs):
    per = defaultdict(list)
    for r in keyed(recs):
        per[r["symbol"]].append(r)
    out = {}
    for s, rs in per.items():
        days = defaultdict(int)
        seen, identical = set(), 0
        for r in rs:
            days[r["day"]] += 1
            if r["value"] in seen:
                identical += 1
            seen.add(r["value"])
        out[s] = (len(rs), len(days), max(days.values()), identical, len(rs) / len(days))
    return out


def revisions(recs):
    per = defaultdict(list)
    for r in keyed(recs):
        a = nn(r["adj_close"])
        if a is not None:
            per[(r["symbol"], r["day"])].append(((r["ts"], r["partition"], r["offset"]), a))
    out = {}
    for k, xs in per.items():
        vals = {a for _, a in xs}
        if len(vals) > 1:
            xs.sort()
            out[k] = (xs[0][1], xs[-1][1], len(vals), len(xs))
    return out


def daily(recs):
    per = defaultdict(lambda: [0, 0, 0, 0, 0, set()])
    for r in recs:
        day = r["ts"].astimezone(dt.timezone.utc).date()
        c = per[day]
        v = r["value"]
        c[0] += 1
        blank = v is None or len(v) == 0
        c[1] += blank
        c[2] += (not blank) and R.parse_object(v.decode("utf-8", "replace")) is None
        c[3] += bool(r["corrupt"])
        if r["symbol"] is not None and r["day"] is not None:
            c[4] += 1
            c[5].add(r["symbol"])
    return {d: (c[0], c[1], c[2], c[3], c[4], len(c[5])) for d, c in per.items()}


def late(recs):
    per = defaultdict(list)
    for r in keyed(recs):
        per[r["symbol"]].append(((r["ts"], r["partition"], r["offset"]), r["day"]))
    out = {}
    for s, xs in per.items():
        xs.sort()
        newest, n_late, worst = None, 0, 0
        for _, d in xs:
            if newest is not None and d < newest:
                n_late += 1
                worst = max(worst, (newest - d).days)
            newest = d if newest is None else max(newest, d)
        out[s] = (len(xs), n_late, worst)
    return out
