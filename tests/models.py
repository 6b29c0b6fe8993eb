"""Plain-Python models of the jobs, used as brute-force references on small inputs."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict


def java_split(s: str, sep: str = " ") -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def decode(b) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def word_counts(bodies) -> dict[str, int]:
    out: dict[str, int] = defaultdict(int)
    for b in bodies:
        t = decode(b)
        if t is None:
            continue
        for w in java_split(t):
            out[w] += 1
    return dict(out)


ASCII_WS = " \t\n\x0b\x0c\r"


def last_token(s: str) -> str:
    s = s.rstrip(ASCII_WS)
    m = re.search(f"[^{re.escape(ASCII_WS)}]+$", s)
    return m.group(0) if m else ""


def window_starts(t: int, size: int, slide: int) -> list[int]:
    hi = t // slide
    lo = (t - size) // slide + 1
    return [k * slide for k in range(lo, hi + 1)]


def firings(rows, size=3000, slide=2000, delay=1000, lateness=5000):
    """rows: (seq, topic, event_ms) in any order. Returns set of (topic, start, end, firing_no, trigger, n)."""
    rows = sorted(rows)
    max_seen = None
    kept = defaultdict(int)        # window -> non-dropped rows so far
    on_time = defaultdict(int)     # window -> on-time rows
    crossed, fired = set(), set()
    pending = set()
    out = defaultdict(list)        # window -> [(trigger, n)]
    for seq, topic, t in rows:
        wm = None if max_seen is None else max_seen - delay
        for s in window_starts(t, size, slide):
            key = (topic, s)
            end = s + size
            if wm is not None and end - 1 + lateness <= wm:
                continue
            kept[key] += 1
            if wm is not None and end - 1 <= wm:
                out[key].append((seq, kept[key]))
                fired.add(key)
            else:
                on_time[key] += 1
                pending.add(key)
        max_seen = t if max_seen is None else max(max_seen, t)
        for key in list(pending):
            if max_seen - delay >= key[1] + size - 1:
                pending.discard(key)
                if key not in crossed:
                    crossed.add(key)
                    out[key].append((seq, on_time[key]))
                    fired.add(key)
    for key, n in kept.items():
        if key not in fired and n > 0:
            out[key].append((None, n))
    result = set()
    for (topic, s), fs in out.items():
        fs.sort(key=lambda x: (x[0] is None, x[0] if x[0] is not None else 0))
        for i, (trig, n) in enumerate(fs, 1):
            result.add((topic, s, s + size, i, trig, n))
    return result


def components(edges, titles):
    """edges: (user, title) with non-null user; titles: all titles. Returns {(kind, node): smallest title}."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, t in edges:
        a, b = find(("user", u)), find(("title", t))
        if a != b:
            parent[a] = b
    for t in titles:
        find(("title", t))
    best = {}
    for node in list(parent):
        if node[0] == "title":
            r = find(node)
            if r not in best or node[1].encode() < best[r].encode():
                best[r] = node[1]
    return {node: best[find(node)] for node in parent}


TIME_FORMAT = "%b %d, %Y %I:%M:%S %p"
FIELDS = [("fWaferID", int), ("moduleName", str), ("deviceName", str), ("lotId", str), ("recipe", str),
          ("waferId", str), ("startTime", "time"), ("endTime", "time")]


def parse_time(v):
    if not isinstance(v, str):
        return None
    try:
        return dt.datetime.strptime(v, TIME_FORMAT)
    except ValueError:
        return None


def wafer_elements(body):
    """List of typed field tuples, or None when the body is not a JSON array of objects."""
    text = decode(body)
    if text is None or not text.lstrip(" \t\r\n").startswith("["):
        return None
    try:
        arr = json.loads(text)
    except ValueError:
        return None
    if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
        return None
    out = []
    for e in arr:
        vals = []
        for name, typ in FIELDS:
            v = e.get(name)
            if typ == "time":
                vals.append(parse_time(v))
            elif typ is int:
                vals.append(v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None)
            else:
                vals.append(v if isinstance(v, str) else None)
        out.append(tuple(vals))
    return out
