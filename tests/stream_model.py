"""A plain-Python model of the hourly line-stream semantics, for checking the Spark streams.

It replays parsed lines hour by hour and applies the rules directly:

* ``W_k`` is the latest valid event time in hours ``1..k``, truncated to
  milliseconds, minus the delay, never below ``W_(k-1)``; ``W_0`` is the epoch.
* Sessions: in hour ``k`` a line with ``time + gap <= late watermark`` is
  dropped; the others join their key's open sessions (events at most ``gap``
  apart share one); after the hour, open sessions whose ``last + gap`` is at
  or before the emit watermark are output and closed.
* Windows: each (line, window) pair is dropped when the window end is at or
  before the late watermark; windows with ``end <= `` emit watermark are
  output once.

With per-hour closing (``lag=0``) the late watermark of hour ``k`` is
``W_(k-1)`` and the emit watermark ``W_k``; for one uninterrupted run without
no-data batches (``lag=1``) they are ``W_(k-2)`` and ``W_(k-1)``, and a last
empty batch emits with ``W_K``.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_TIME = re.compile(r"^\s*(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?\s*$", re.ASCII)


def parse_time(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    m = _TIME.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(
            int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "").ljust(6, "0")), tzinfo=dt.timezone.utc
        )
    except ValueError:
        return None


def parse_line(value: str) -> tuple[str | None, dt.datetime | None]:
    """(key, time) of a line; key is None without a separator, time None when invalid."""
    pos = value.find("  ")
    if pos < 0:
        return None, None
    rest = value[pos + 2 :]
    nxt = rest.find("  ")
    text = rest if nxt < 0 else rest[:nxt]
    return value[:pos], parse_time(text)


def hour_of(ts: dt.datetime) -> dt.datetime:
    return ts.replace(minute=0, second=0, microsecond=0)


def _truncate_ms(ts: dt.datetime) -> dt.datetime:
    return ts.replace(microsecond=ts.microsecond // 1000 * 1000)


def batches(lines):
    """[(hour, [(line_id, key, time)])] of valid lines, hours in order (empty hours kept)."""
    by_hour = defaultdict(list)
    for line_id, received_at, value in lines:
        key, t = parse_line(value)
        by_hour[hour_of(received_at)].append((line_id, key, t))
    return [(h, [(i, k, t) for i, k, t in by_hour[h] if t is not None]) for h in sorted(by_hour)]


def watermarks(hourly, delay: dt.timedelta) -> list[dt.datetime]:
    """[W_0, W_1, ..., W_K]."""
    out = [EPOCH]
    latest = None
    for _h, rows in hourly:
        for _i, _k, t in rows:
            latest = t if latest is None or t > latest else latest
        w = _truncate_ms(latest) - delay if latest is not None else EPOCH
        out.append(max(out[-1], w))
    return out


def sessions(hourly, gap: dt.timedelta, delay: dt.timedelta, lag: int = 0):
    """Emitted sessions (key, start, end, n) under the rules above."""
    marks = watermarks(hourly, delay)

    def mark(i: int) -> dt.datetime:
        return marks[max(i, 0)]

    open_ = defaultdict(list)  # key -> [[start, last, n]]
    out = []
    k_total = len(hourly)
    for k in range(1, k_total + 1):
        late_w, emit_w = (mark(k - 1), mark(k)) if lag == 0 else (mark(k - 2), mark(k - 1))
        for _i, key, t in hourly[k - 1][1]:
            if t + gap <= late_w:
                continue
            open_[key].append([t, t, 1])
        for key in list(open_):
            frags = sorted(open_[key])
            merged = []
            for f in frags:
                if merged and f[0] <= merged[-1][1] + gap:
                    merged[-1][1] = max(merged[-1][1], f[1])
                    merged[-1][2] += f[2]
                else:
                    merged.append(list(f))
            keep = []
            for s in merged:
                if s[1] + gap <= emit_w:
                    out.append((key, s[0], s[1] + gap, s[2]))
                else:
                    keep.append(s)
            open_[key] = keep
    if lag == 1:
        emit_w = mark(k_total)
        for key, frags in open_.items():
            for s in frags:
                if s[1] + gap <= emit_w:
                    out.append((key, s[0], s[1] + gap, s[2]))
    return out


def windows(hourly, size: dt.timedelta, slide: dt.timedelta, delay: dt.timedelta):
    """Emitted (key, start, end, n) of fixed windows, per-hour closing."""
    marks = watermarks(hourly, delay)
    counts = defaultdict(int)
    emitted = set()
    out = []
    slide_us = slide // dt.timedelta(microseconds=1)
    for k in range(1, len(hourly) + 1):
        late_w, emit_w = marks[k - 1], marks[k]
        for _i, key, t in hourly[k - 1][1]:
            us = (t - EPOCH) // dt.timedelta(microseconds=1)
            last_start = us - us % slide_us
            start = last_start
            while start > us - size // dt.timedelta(microseconds=1):
                ws = EPOCH + dt.timedelta(microseconds=start)
                if ws + size > late_w and (key, ws) not in emitted:
                    counts[(key, ws)] += 1
                start -= slide_us
        for (key, ws), n in list(counts.items()):
            if ws + size <= emit_w:
                out.append((key, ws, ws + size, n))
                emitted.add((key, ws))
                del counts[(key, ws)]
    return out


def late_lines(hourly, gap: dt.timedelta, delay: dt.timedelta):
    """(line_id, key, time, hour, watermark) for valid lines dropped as late (per-hour closing)."""
    marks = watermarks(hourly, delay)
    out = []
    for k in range(1, len(hourly) + 1):
        w = marks[k - 1]
        hour = hourly[k - 1][0]
        for i, key, t in hourly[k - 1][1]:
            if t + gap <= w:
                out.append((i, key, t, hour, w))
    return out
