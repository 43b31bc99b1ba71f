"""Gap-based sessions per key that stay balanced when one key is hot.

A session is a maximal run of a key's events, in time order, in which each
event follows the previous one by at most ``gap``; it spans its first event to
its last event plus ``gap``.  Events exactly ``gap`` apart stay together.

Spark's ``session_window`` shuffles and sorts every event by key, so one key
holding a third of the rows would land in one task.  :func:`sessionize` works
in two levels instead:

1. Events are summed up per key and slice of time as long as the gap.  Events
   of one slice always share a session, so a slice needs only its first and
   last event and their number.  The sums start before the shuffle.
2. The slices of a key are joined where they follow each other closely enough.

The second level holds at most one row per key and slice, however many events
the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from eventframe.functions.timeparse import MICROS_PER_SECOND, micros

DEFAULT_BUCKET_SECONDS = 3600


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _is_zone_free(df: DataFrame, ts: str) -> bool:
    return isinstance(df.schema[ts].dataType, TimestampNTZType)


def slice_start(ts: Column | str, seconds: float, zone_free: bool = False) -> Column:
    """Start of the slice of ``seconds`` that ``ts`` lies in, aligned to 1970-01-01 00:00, in microseconds."""
    us = micros(ts, zone_free)
    return us - F.pmod(us, F.lit(max(1, round(seconds * MICROS_PER_SECOND))))


def time_slices(df: DataFrame, keys: str | Sequence[str], ts: str, seconds: float) -> DataFrame:
    """Events summed up per key and slice of ``seconds``, aligned to 1970-01-01 00:00.

    Returns the keys, ``_slice`` (its start in microseconds), ``_first`` and
    ``_last`` (first and last event time, in the type of ``ts``) and ``n``.
    Rows with a NULL time are left out.
    """
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(*_keys(keys), slice_start(ts, seconds, _is_zone_free(df, ts)).alias("_slice"))
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("n"))
    )


def _in_sessions(pieces: DataFrame, keys: Sequence[str], gap_seconds: float) -> DataFrame:
    """``pieces`` with ``_s``, the place of their session among those of the key, from 1."""
    gap_us = round(gap_seconds * MICROS_PER_SECOND)
    zone_free = _is_zone_free(pieces, "_first")
    # Times are compared as they are: columns made for the comparison would be shuffled with the pieces.
    in_order = Window.partitionBy(*keys).orderBy("_first", "_last")
    latest = F.max("_last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("_latest").isNull() | (micros("_first", zone_free) - micros("_latest", zone_free) > F.lit(gap_us))
    return (
        pieces.withColumn("_latest", latest)
        .withColumn("_s", F.sum(opens.cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .drop("_latest")
    )


def _interval(gap_seconds: float) -> Column:
    return F.expr(f"INTERVAL {round(gap_seconds * MICROS_PER_SECOND)} MICROSECONDS")


def _summed(placed: DataFrame, keys: Sequence[str], gap_seconds: float, counts: Sequence[str] = ("n",)) -> DataFrame:
    """One row per session of the pieces that :func:`_in_sessions` has placed."""
    bounds = F.min("_first").alias("window_start"), F.max("_last").alias("_end")
    sums = placed.groupBy(*keys, "_s").agg(*bounds, *(F.sum(c).alias(c) for c in counts))
    return sums.select(*keys, "window_start", (F.col("_end") + _interval(gap_seconds)).alias("window_end"), *counts)


def join_slices(
    pieces: DataFrame, keys: str | Sequence[str], gap_seconds: float, counts: Sequence[str] = ("n",)
) -> DataFrame:
    """Sessions made of pieces (keys, ``_first``, ``_last``, ``counts``), each of which lies in one session.

    A piece continues a session when it starts within the gap of the latest
    event so far.  Returns the keys, ``window_start``, ``window_end`` and the
    sum of each of ``counts``.
    """
    ks = _keys(keys)
    return _summed(_in_sessions(pieces.select(*ks, "_first", "_last", *counts), ks, gap_seconds), ks, gap_seconds, counts)


def sessionize(df: DataFrame, keys: str | Sequence[str], ts: str, gap_seconds: float) -> DataFrame:
    """Split each key's events into gap-separated sessions and count them.

    ``ts`` may be ``TIMESTAMP`` (instants) or ``TIMESTAMP_NTZ`` (wall clock);
    bounds keep that type.  NULL keys form one key of their own and rows with
    a NULL time are left out.

    Returns the keys, ``window_start``, ``window_end`` and ``n``.
    """
    return join_slices(time_slices(df, keys, ts, gap_seconds), keys, gap_seconds)


def _as_pieces(sessions: DataFrame, keys: Sequence[str], gap_seconds: float) -> DataFrame:
    last = F.col("window_end") - _interval(gap_seconds)
    return sessions.select(*keys, F.col("window_start").alias("_first"), last.alias("_last"), "n")


def extend_sessions(
    sessions: DataFrame | None,
    events: DataFrame,
    keys: str | Sequence[str],
    ts: str,
    gap_seconds: float,
) -> DataFrame:
    """Sessions of earlier events plus ``events``, as if all were sessionized at once.

    ``sessions`` holds the keys, ``window_start``, ``window_end`` and ``n``
    of the earlier events (``None`` for none), so a table of sessions can be
    kept up to date batch by batch.
    """
    pieces = time_slices(events, keys, ts, gap_seconds).drop("_slice")
    if sessions is not None:
        pieces = _as_pieces(sessions, _keys(keys), gap_seconds).unionByName(pieces)
    return join_slices(pieces, keys, gap_seconds)


def session_changes(
    sessions: DataFrame | None,
    events: DataFrame,
    keys: str | Sequence[str],
    ts: str,
    gap_seconds: float,
) -> DataFrame:
    """What changes in ``sessions`` when ``events`` are added: far fewer rows than all sessions.

    ``action`` is ``withdraw`` for a session that no longer holds and ``add`` for
    one that is new.  A session changes exactly when an event falls into it or
    within the gap of it, because then at least its count grows.  Only keys with
    new events are looked at.
    """
    ks = _keys(keys)
    pieces = time_slices(events, ks, ts, gap_seconds).drop("_slice").withColumn("_new", F.lit(True))
    if sessions is not None:
        active = pieces.select(F.struct(*ks).alias("_active")).distinct()
        earlier = _as_pieces(sessions, ks, gap_seconds).withColumn("_new", F.lit(False))
        pieces = pieces.unionByName(earlier.join(active, F.struct(*ks) == F.col("_active"), "left_semi"))
    touched = F.max("_new").over(Window.partitionBy(*ks, "_s"))
    placed = _in_sessions(pieces, ks, gap_seconds).withColumn("_touched", touched).where("_touched")
    end = (F.col("_last") + _interval(gap_seconds)).alias("window_end")
    withdrawn = placed.where("not _new").select(*ks, F.col("_first").alias("window_start"), end, "n")
    return (
        _summed(placed, ks, gap_seconds)
        .withColumn("action", F.lit("add"))
        .unionByName(withdrawn.withColumn("action", F.lit("withdraw")))
    )


def _before_buckets(ends: DataFrame, gap: Column) -> DataFrame:
    """What :func:`label_events` adds to the events of each key and bucket, given the last event of each.

    ``_sessions`` is added to the number of a session in its bucket.  If the
    bucket's first session began earlier, ``_open_start`` is its start and
    ``_open_events`` the number of its events so far, else NULL and 0.
    """
    zone_free = _is_zone_free(ends, "_last")
    by_time = Window.partitionBy("_key").orderBy("_bucket")
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    linked = ends.select(
        "*", F.lag("_last").over(by_time).alias("_previous_last"), F.coalesce(F.sum("_row").over(earlier), F.lit(0)).alias("_events")
    )
    goes_on = F.coalesce(micros("_first", zone_free) - micros("_previous_last", zone_free) <= gap, F.lit(False))
    new = F.col("_s") - goes_on.cast("int")
    # Starts only grow from bucket to bucket, so the largest is that of the latest session.
    open_start = F.max(F.when(new > 0, F.col("_start"))).over(earlier)
    open_row = F.max(F.when(new > 0, F.col("_events") + F.col("_start_row"))).over(earlier)
    return linked.select(
        "_key",
        "_bucket",
        (F.coalesce(F.sum(new).over(earlier), F.lit(0)) - goes_on.cast("int")).alias("_sessions"),
        F.when(goes_on, open_start).alias("_open_start"),
        F.when(goes_on, F.col("_events") + 1 - open_row).otherwise(0).alias("_open_events"),
    )


def label_events(
    df: DataFrame, keys: str | Sequence[str], ts: str, gap_seconds: float, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Every event with its session and its place there, however many events a key has.

    Returns the keys, ``ts``, ``window_start`` (the session's first event),
    ``session_no`` (the session's place among those of the key) and ``position``
    (the event's place in the session), both from 1.  Events at the same time
    take consecutive places.  Rows with a NULL time are left out.

    Events are shuffled once, by key and time bucket, and labelled within their
    bucket.  The last event of each bucket then tells what later buckets need to
    know: how many sessions came before, and which one is still open.
    """
    zone_free = _is_zone_free(df, ts)
    gap = F.lit(round(gap_seconds * MICROS_PER_SECOND))
    bucket = slice_start(ts, bucket_seconds, zone_free).alias("_bucket")
    # Keys are compared as a struct, in which NULLs are equal.
    own = df.where(F.col(ts).isNotNull()).select(F.struct(*_keys(keys)).alias("_key"), ts, bucket)

    in_order = Window.partitionBy("_key", "_bucket").orderBy(ts)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = own.select(
        "*",
        F.row_number().over(in_order).alias("_row"),
        F.lag(ts).over(in_order).alias("_previous"),
        F.lead(ts).over(in_order).alias("_next"),
    )
    opens = F.col("_previous").isNull() | (micros(ts, zone_free) - micros("_previous", zone_free) > gap)
    placed = numbered.select(
        "_key",
        "_bucket",
        ts,
        "_row",
        "_next",
        F.min(ts).over(so_far).alias("_first"),
        F.count(F.when(opens, 1)).over(so_far).alias("_s"),
        F.max(F.when(opens, F.col(ts))).over(so_far).alias("_start"),
        F.max(F.when(opens, F.col("_row"))).over(so_far).alias("_start_row"),
    )
    before = _before_buckets(placed.where("_next is null").withColumnRenamed(ts, "_last"), gap)
    # An inner join would filter the events on one side only, and so shuffle them twice.
    return placed.join(before, ["_key", "_bucket"], "left").select(
        "_key.*",
        ts,
        F.coalesce(F.when(F.col("_s") == 1, F.col("_open_start")), F.col("_start")).alias("window_start"),
        (F.col("_sessions") + F.col("_s")).alias("session_no"),
        (F.col("_row") - F.col("_start_row") + 1 + F.when(F.col("_s") == 1, F.col("_open_events")).otherwise(0)).alias("position"),
    )


def previous_event_gaps(
    df: DataFrame,
    keys: str | Sequence[str],
    ts: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Seconds from each event to the key's previous event, skew-safe.

    One row per event after the first of its key, with column ``gap_seconds``
    (DOUBLE).  Gaps inside a ``(key, bucket)`` come from ``lag``.  The gap
    before a bucket's first event is found among the first and last events of
    the key's buckets, taken from the same shuffled rows.
    """
    ks = _keys(keys)
    us = micros(ts, _is_zone_free(df, ts))
    width = F.lit(int(bucket_seconds) * MICROS_PER_SECOND)
    ev = df.where(F.col(ts).isNotNull()).select(*ks, us.alias("_us"), (us - F.pmod(us, width)).alias("_b"))
    w = Window.partitionBy(*ks, "_b").orderBy("_us")
    marked = ev.withColumn("_prev", F.lag("_us").over(w)).withColumn("_next", F.lead("_us").over(w))
    edges = marked.where("_prev is null or _next is null")
    # Of equal times, a bucket's first event comes first.
    across = edges.withColumn("_before", F.lag("_us").over(Window.partitionBy(*ks).orderBy("_us", F.col("_prev").asc_nulls_first())))
    gaps = marked.where("_prev is not null").unionByName(
        across.where("_prev is null and _before is not null").withColumn("_prev", F.col("_before")).drop("_before")
    )
    return gaps.select(*ks, ((F.col("_us") - F.col("_prev")) / F.lit(float(MICROS_PER_SECOND))).alias("gap_seconds"))


def overlapping_session_pairs(sessions: DataFrame, key: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Pairs of sessions ``A``, ``B`` of one key with ``A.start < B.start < A.end``.

    A range self-join on the key alone would pair every two sessions of a
    key.  Instead each session is listed under every time bucket its span
    touches and each candidate second session under the bucket of its start,
    and the join is on key and bucket: only sessions that share a bucket meet.
    Input columns: ``key``, ``window_start``, ``window_end`` (TIMESTAMP), ``n``.
    Returns ``key``, ``first_start``, ``first_end``, ``first_n``,
    ``second_start``, ``second_end``, ``second_n``.
    """
    width = bucket_seconds * MICROS_PER_SECOND
    first = sessions.select(
        F.col(key).alias("_k1"),
        F.col("window_start").alias("first_start"),
        F.col("window_end").alias("first_end"),
        F.col("n").alias("first_n"),
        F.explode(
            F.sequence(
                F.floor(micros("window_start") / F.lit(width)),
                F.floor((micros("window_end") - F.lit(1)) / F.lit(width)),
            )
        ).alias("_b1"),
    )
    second = sessions.select(
        F.col(key).alias("_k2"),
        F.col("window_start").alias("second_start"),
        F.col("window_end").alias("second_end"),
        F.col("n").alias("second_n"),
        F.floor(micros("window_start") / F.lit(width)).alias("_b2"),
    )
    cond = (
        F.col("_k1").eqNullSafe(F.col("_k2"))
        & (F.col("_b1") == F.col("_b2"))
        & (F.col("first_start") < F.col("second_start"))
        & (F.col("second_start") < F.col("first_end"))
    )
    return first.join(second, cond).select(
        F.col("_k1").alias(key), "first_start", "first_end", "first_n", "second_start", "second_end", "second_n"
    )
