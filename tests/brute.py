"""Brute-force models of the jobs, in plain Python over rows read with pyarrow.

They state the rules directly (record copies, UTF-8 repair, tokens, JSON typing, 5-second
batches) and serve as the reference for jobs that SQL cannot state exactly.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
INT32 = (-(2**31), 2**31 - 1)


class Bad(Exception):
    pass


class _Parser:
    """JSON with single-quoted strings allowed, as the payload rules accept it."""

    WS = " \t\r\n"

    def __init__(self, s: str):
        self.s, self.i = s, 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in self.WS:
            self.i += 1

    def value(self):
        self.ws()
        if self.i >= len(self.s):
            raise Bad("end")
        c = self.s[self.i]
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in "\"'":
            return ("str", self.string())
        if self.s.startswith("true", self.i):
            self.i += 4
            return ("bool", True)
        if self.s.startswith("false", self.i):
            self.i += 5
            return ("bool", False)
        if self.s.startswith("null", self.i):
            self.i += 4
            return ("null", None)
        return self.number()

    def obj(self):
        self.i += 1
        out = {}
        self.ws()
        if self.i < len(self.s) and self.s[self.i] == "}":
            self.i += 1
            return ("obj", out)
        while True:
            self.ws()
            if self.i >= len(self.s) or self.s[self.i] not in "\"'":
                raise Bad("name")
            k = self.string()
            self.ws()
            if self.i >= len(self.s) or self.s[self.i] != ":":
                raise Bad(":")
            self.i += 1
            out[k] = self.value()
            self.ws()
            if self.i < len(self.s) and self.s[self.i] == ",":
                self.i += 1
                continue
            if self.i < len(self.s) and self.s[self.i] == "}":
                self.i += 1
                return ("obj", out)
            raise Bad("obj")

    def arr(self):
        self.i += 1
        out = []
        self.ws()
        if self.i < len(self.s) and self.s[self.i] == "]":
            self.i += 1
            return ("arr", out)
        while True:
            out.append(self.value())
            self.ws()
            if self.i < len(self.s) and self.s[self.i] == ",":
                self.i += 1
                continue
            if self.i < len(self.s) and self.s[self.i] == "]":
                self.i += 1
                return ("arr", out)
            raise Bad("arr")

    def string(self):
        q = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Bad("str")
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(out)
            if ord(c) < 0x20:
                raise Bad("ctl")
            if c == "\\":
                e = self.s[self.i + 1 : self.i + 2]
                simple = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "'": "'"}
                if e in simple:
                    out.append(simple[e])
                    self.i += 2
                    continue
                if e == "u":
                    h = self.s[self.i + 2 : self.i + 6]
                    if len(h) < 4 or any(x not in "0123456789abcdefABCDEF" for x in h):
                        raise Bad("u")
                    out.append(chr(int(h, 16)))
                    self.i += 6
                    continue
                raise Bad("esc")
            out.append(c)
            self.i += 1

    def number(self):
        j = self.i
        if j < len(self.s) and self.s[j] == "-":
            j += 1
        k = j
        while j < len(self.s) and self.s[j].isdigit():
            j += 1
        digits = self.s[k:j]
        if not digits or (len(digits) > 1 and digits[0] == "0"):
            raise Bad("num")
        frac = False
        if j < len(self.s) and self.s[j] == ".":
            frac = True
            j += 1
            m = j
            while j < len(self.s) and self.s[j].isdigit():
                j += 1
            if m == j:
                raise Bad("frac")
        if j < len(self.s) and self.s[j] in "eE":
            frac = True
            j += 1
            if j < len(self.s) and self.s[j] in "+-":
                j += 1
            m = j
            while j < len(self.s) and self.s[j].isdigit():
                j += 1
            if m == j:
                raise Bad("exp")
        text = self.s[self.i : j]
        self.i = j
        return ("float", float(text)) if frac else ("int", int(text))


def _compact(v):
    kind, x = v
    if kind == "obj":
        return {k: _compact(y) for k, y in x.items()}
    if kind == "arr":
        return [_compact(y) for y in x]
    return x


def parse(text: str | None, fields: dict[str, str]):
    """Typed field values of one payload, or None when the record is invalid.

    ``fields`` maps a field name to ``int`` (32-bit integer), ``number`` or ``string``.
    """
    if text is None:
        return None
    p = _Parser(text)
    try:
        p.ws()
        if p.i >= len(text) or text[p.i] != "{":
            return None
        kind, obj = p.value()
        p.ws()
        if p.i != len(text):
            return None
    except (Bad, IndexError, ValueError):
        return None
    out = {}
    for name, typ in fields.items():
        if name not in obj or obj[name][0] == "null":
            out[name] = None
            continue
        k, x = obj[name]
        if typ == "int":
            if k != "int" or not (INT32[0] <= x <= INT32[1]):
                return None
            out[name] = x
        elif typ == "number":
            if k not in ("int", "float"):
                return None
            out[name] = float(x)
        else:
            if k == "str":
                out[name] = x
            else:
                out[name] = json.dumps(_compact((k, x)), separators=(",", ":"), ensure_ascii=False)
    return out


RATING = {"id": "int", "year": "int", "rating": "number", "duration": "int"}
NAME = {"id": "int", "name": "string"}


def read_log(folder: str, name: str):
    """Rows of a topic log, each record once, payload decoded, with its 5-second batch."""
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        ts = r["timestamp"]
        us = (ts - EPOCH) // dt.timedelta(microseconds=1)
        start = us - (us % 5_000_000)
        r["batch_start"] = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=start)
        r["text"] = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
        out.append(r)
    return out


def rating_records(folder):
    out = []
    for r in read_log(folder, "feed_log"):
        if r["topic"] != "test":
            continue
        p = parse(r["text"], RATING) or dict.fromkeys(RATING)
        out.append((r["partition"], r["offset"], p["id"], p["year"], p["rating"], p["duration"]))
    return out


def ratings_with_timestamp(folder):
    out = []
    for r in read_log(folder, "feed_log"):
        if r["topic"] != "test":
            continue
        p = parse(r["text"], RATING) or dict.fromkeys(RATING)
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append((r["partition"], r["offset"], p["id"], p["year"], p["rating"], p["duration"], ts))
    return out


def name_records(folder):
    out = []
    for r in read_log(folder, "feed_log"):
        if r["topic"] != "topic1":
            continue
        p = parse(r["text"], NAME) or dict.fromkeys(NAME)
        out.append((r["partition"], r["offset"], p["id"], p["name"]))
    return out


def _year_counts(rows):
    c = Counter(rows)
    return [(y, n) for y, n in c.items()]


def ratings_year_counts(folder):
    return _year_counts((parse(r["text"], RATING) or {"year": None})["year"] for r in read_log(folder, "feed_log") if r["topic"] == "test")


def year_counts_ordered(folder):
    return _year_counts(
        (parse(r["text"], RATING) or {"year": None})["year"]
        for r in read_log(folder, "feed_log")
        if r["topic"] in ("test", "topic1")
    )


def batch_year_counts(folder):
    c = Counter(
        (r["batch_start"], (parse(r["text"], RATING) or {"year": None})["year"])
        for r in read_log(folder, "feed_log")
        if r["topic"] == "test"
    )
    return [(b, y, n) for (b, y), n in c.items()]


def year_count_snapshots(folder):
    per = defaultdict(Counter)
    for r in read_log(folder, "feed_log"):
        if r["topic"] in ("test", "topic1"):
            per[r["batch_start"]][(parse(r["text"], RATING) or {"year": None})["year"]] += 1
    total, out = Counter(), []
    for b in sorted(per):
        total.update(per[b])
        out.extend((b, y, n) for y, n in total.items())
    return out


def payload_error_counts(folder):
    agg = defaultdict(lambda: [0, 0])
    for r in read_log(folder, "feed_log"):
        schema = {"test": RATING, "topic1": NAME}.get(r["topic"])
        bad = r["text"] is None or (schema is not None and parse(r["text"], schema) is None)
        a = agg[(r["batch_start"], r["topic"])]
        a[0] += 1
        a[1] += int(bad)
    return [(b, t, n, f) for (b, t), (n, f) in agg.items()]


def _join(folder):
    recs = read_log(folder, "feed_log")
    names = defaultdict(list)
    for r in recs:
        if r["topic"] == "topic1":
            p = parse(r["text"], NAME)
            if p and p["id"] is not None:
                names[p["id"]].append((p["name"], r["batch_start"]))
    for r in recs:
        if r["topic"] == "test":
            p = parse(r["text"], RATING)
            if p and p["id"] is not None:
                for name, nb in names.get(p["id"], []):
                    yield max(r["batch_start"], nb), p["id"], name, p["year"], p["rating"]


def rating_name_join(folder):
    return [(i, m, y, r) for _, i, m, y, r in _join(folder)]


def join_emission_batches(folder):
    return list(_join(folder))


def joined_ratings_by_year(folder):
    return _year_counts(y for _, _, _, y, _ in _join(folder))


def rating_validation_quarantine(folder):
    out = []
    for r in read_log(folder, "feed_log"):
        if r["topic"] != "test":
            continue
        p = parse(r["text"], RATING)
        ok = p is not None
        p = p or dict.fromkeys(RATING)
        out.append((r["partition"], r["offset"], ok, p["id"], p["year"], p["rating"], p["duration"]))
    return out


def retried_messages(folder):
    recs = {(r["topic"], r["partition"], r["offset"]): r for r in read_log(folder, "feed_log")}
    out = []
    for (t, p, o), r in recs.items():
        prev = recs.get((t, p, o - 1))
        if prev is not None and prev["key"] == r["key"] and prev["value"] == r["value"]:
            key = None if r["key"] is None else bytes(r["key"]).decode("utf-8", "replace")
            out.append((t, p, o, key, r["text"]))
    return out


def compacted_names(folder):
    latest = {}
    for r in read_log(folder, "feed_log"):
        if r["topic"] != "topic1" or r["key"] is None:
            continue
        k = (r["partition"], bytes(r["key"]).decode("utf-8", "replace"))
        if k not in latest or latest[k]["offset"] < r["offset"]:
            latest[k] = r
    out = []
    for (p, key), r in latest.items():
        if r["value"] is None:
            continue
        n = parse(r["text"], NAME) or dict.fromkeys(NAME)
        out.append((p, key, r["offset"], n["id"], n["name"]))
    return out


def auto_commit_crash_recovery(folder, group="group02", topic="lines"):
    recs = [r for r in read_log(folder, "text_log") if r["topic"] == topic]
    by_part = defaultdict(list)
    for r in recs:
        by_part[r["partition"]].append(r)
    commits = [c for c in pq.read_table(f"{folder}/group_commits.parquet").to_pylist()
               if c["group_id"] == group and c["topic"] == topic and c["partition"] in by_part]
    out = []
    for c in commits:
        rows = by_part[c["partition"]]
        least = min(r["offset"] for r in rows)
        end = max(r["offset"] for r in rows) + 1
        ts = c["commit_ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        done = [r["offset"] for r in rows if r["batch_start"] + dt.timedelta(seconds=5) <= ts]
        frontier = max(done) + 1 if done else least
        restart = c["committed_offset"] if least <= c["committed_offset"] <= end else end
        lost = sum(1 for r in rows if frontier <= r["offset"] < restart)
        repeated = sum(1 for r in rows if restart <= r["offset"] < frontier)
        out.append((c["commit_seq"], group, topic, c["partition"], ts, c["committed_offset"], restart, frontier,
                    lost, repeated))
    return out


def retry_free_year_counts(folder):
    rows = {(r["topic"], r["partition"], r["offset"]): r for r in read_log(folder, "feed_log") if r["topic"] in ("test", "topic1")}

    def again(t, p, o):
        r, last = rows[t, p, o], rows.get((t, p, o - 1))
        return last is not None and (r["key"], r["value"]) == (last["key"], last["value"])

    return _year_counts((parse(r["text"], RATING) or {"year": None})["year"] for k, r in rows.items() if not again(*k))


def _named(folder):
    """Namings by id, in order: ((time, partition, offset), name)."""
    out = defaultdict(list)
    for r in read_log(folder, "feed_log"):
        if r["topic"] != "topic1":
            continue
        p = parse(r["text"], NAME) or dict.fromkeys(NAME)
        key = None if r["key"] is None else bytes(r["key"]).decode("utf-8", "replace")
        i, name = p["id"], p["name"]
        if r["value"] is None and key and key.isascii() and key.lstrip("-").isdigit() and str(int(key)) == key and INT32[0] <= int(key) <= INT32[1]:
            i, name = int(key), None
        if i is not None:
            out[i].append(((r["timestamp"], r["partition"], r["offset"]), name))
    return {i: sorted(v, key=lambda x: x[0]) for i, v in out.items()}


def rating_report(folder):
    names, by = _named(folder), defaultdict(list)
    for _, _, i, _, rating, duration in rating_records(folder):
        if i is not None:
            by[i].append((rating, duration))
    out = []
    for i, rows in by.items():
        r, d = [x for x, _ in rows if x is not None], [x for _, x in rows if x is not None]
        out.append((i, names[i][-1][1] if i in names else None, len(rows), sum(r) / len(r) if r else None, sum(d) if d else None))
    return out


def ratings_with_name_at_time(folder):
    names, out = _named(folder), []
    for r in read_log(folder, "feed_log"):
        if r["topic"] == "test":
            p = parse(r["text"], RATING) or dict.fromkeys(RATING)
            known = [n for (t, *_), n in names.get(p["id"], []) if t <= r["timestamp"]]
            out.append((r["partition"], r["offset"], p["id"], known[-1] if known else None, p["year"], p["rating"]))
    return out


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def name_history(folder):
    out = []
    for i, named in _named(folder).items():
        last = {t: name for (t, *_), name in named}
        now, since = None, None
        for t, name in [*sorted(last.items()), (None, None)]:
            if name != now or t is None:
                if now is not None:
                    out.append((i, now, _utc(since), t and _utc(t)))
                now, since = name, t
    return out


def unnamed_ratings(folder):
    hour, log, named = dt.timedelta(hours=1), read_log(folder, "feed_log"), {}
    for i, rows in _named(folder).items():
        named[i] = min((t for (t, *_), name in rows if name is not None), default=None)
    end, out = max((r["timestamp"] for r in log), default=None), []
    for r in log:
        p = parse(r["text"], RATING) if r["topic"] == "test" and r["timestampType"] != -1 else None
        if p and p["id"] is not None and r["timestamp"] + hour < end:
            at = named.get(p["id"])
            if at is None or at > r["timestamp"] + hour:
                out.append((r["partition"], r["offset"], p["id"], p["year"], p["rating"], _utc(r["timestamp"])))
    return out


def rating_quartiles_by_year(folder):
    by = defaultdict(list)
    for _, _, _, year, rating, _ in rating_records(folder):
        if rating is not None:
            by[year].append(rating)
    return [(y, len(v), *(sorted(v)[-(-len(v) * q // 4) - 1] for q in (1, 2, 3))) for y, v in by.items()]


def shifts_of(minutes):
    """(direction, start, detected, end) of the shifts in a list of (minute, records)."""
    counts = Counter(dict(minutes))
    span = range(min(counts), max(counts) + 1)
    total, out = sum(counts.values()), []
    for way in ("rise", "fall"):
        at, run = 0, []
        for m in [*span, None]:
            # In units of the mean over twice the number of minutes.
            more = 0 if m is None else 2 * len(span) * counts[m]
            at = 0 if m is None else max(0, at + (more - 3 * total if way == "rise" else total - more))
            if at:
                run.append((m, at))
            elif run:
                if found := [x for x, s in run if s > 10 * total]:
                    out.append((way, run[0][0], found[0], max(run, key=lambda x: (x[1], -x[0]))[0]))
                run = []
    return out


def rate_shifts(folder):
    by = defaultdict(Counter)
    for r in read_log(folder, "text_log"):
        if r["topic"] in ("lines", "chat"):
            by[r["topic"]][(r["timestamp"] - EPOCH) // dt.timedelta(minutes=1)] += 1
    return [(t, way, *(dt.datetime(1970, 1, 1) + dt.timedelta(minutes=m) for m in ms)) for t, c in by.items() for way, *ms in shifts_of(c.items())]
