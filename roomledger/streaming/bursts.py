"""Alarms while a hotel gets many bad reviews in a short time.

Reviews count by the time at which they were written, and may arrive up to a day
later.  So an alarm is reported as soon as the reviews at hand call for it, and
reported anew when a late one changes it: it can begin earlier, grow, merge with its
neighbour, or close later.  For each hotel the state holds the bad reviews of about a
day; what is older can't change any more and is summed up.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roomledger.operators import reviews as rv
from roomledger.streaming.monitor import EVERY_3_SECONDS, TableSink, Trigger, start_foreach_batch

MICROS = 1_000_000
HOUR = 3600 * MICROS
#: A burst ends once no bad review follows within this time.
WINDOW = 2 * HOUR
#: So many bad reviews within the window open an alarm.
ALARM_REVIEWS = 3
#: Reviews that arrive this long after they were written are left out.
LATEST = 24 * HOUR
#: How far the feed may be out of order; reviews further behind are lost.
DISORDER = "10 minutes"

ALARM_LOG = "hotel_id int, opened_at timestamp, closed_at timestamp, bad_reviews long, status string, revision long"
_STATE = (
    "pending array<long>, recent array<long>, reviews long, opened long, "
    "opened_at array<long>, closed_at array<long>, bad_reviews array<long>, open array<boolean>, revision long"
)


@dataclass
class Burst:
    """Bad reviews of one hotel without a longer pause; ``recent`` has the last times."""

    recent: list[int] = field(default_factory=list)
    reviews: int = 0
    opened: int | None = None

    def add(self, t: int) -> None:
        self.recent = [*self.recent, t][-ALARM_REVIEWS:]
        self.reviews += 1
        if self.opened is None and len(self.recent) == ALARM_REVIEWS and t - self.recent[0] < WINDOW:
            self.opened = t


def follow(burst: Burst, times: list[int]) -> list[Burst]:
    """Go on from a burst with later reviews; returns it and those that begin after it."""
    found = [Burst(burst.recent, burst.reviews, burst.opened)]
    for t in times:
        if found[-1].recent and t - found[-1].recent[-1] >= WINDOW:
            found.append(Burst())
        found[-1].add(t)
    return found


@dataclass
class HotelAlarms:
    """What is known of one hotel: final reviews in ``burst``, later ones in ``pending``."""

    pending: list[int] = field(default_factory=list)
    burst: Burst = field(default_factory=Burst)
    #: opening time of each alarm reported -> closing time, reviews, whether still open
    reported: dict[int, tuple[int, int, bool]] = field(default_factory=dict)
    revision: int = 0

    def update(self, times: list[int], now: int) -> Iterator[tuple[int, int, int, str, int]]:
        """Take in reviews; returns the alarms that they or the time open, change, close or withdraw."""
        for t in times:
            insort(self.pending, t)
        alarms = {b.opened: (b.recent[-1] + WINDOW, b.reviews, b.recent[-1] + WINDOW > now) for b in follow(self.burst, self.pending) if b.opened is not None}
        changed = [k for k in sorted({*alarms, *self.reported}) if alarms.get(k) != self.reported.get(k)]
        for opened in changed:
            self.revision += 1
            closed, reviews, is_open = alarms.get(opened) or self.reported[opened]
            yield opened, closed, reviews, ("open" if is_open else "closed") if opened in alarms else "withdrawn", self.revision
        self.reported = alarms
        self.settle(now - LATEST)

    def settle(self, final: int) -> None:
        """Sum up the reviews until ``final``, as all that are still to come were written later."""
        count = sum(t <= final for t in self.pending)
        *over, self.burst = follow(self.burst, self.pending[:count])
        self.pending = self.pending[count:]
        if self.burst.recent and self.burst.recent[-1] + WINDOW <= final:
            over, self.burst = [*over, self.burst], Burst()
        for burst in over:
            self.reported.pop(burst.opened, None)

    def next_change(self) -> int | None:
        """When something happens without another review: an alarm closes or reviews become final."""
        closing = [closed for closed, _, is_open in self.reported.values() if is_open]
        last = [*self.burst.recent, *self.pending][-1:]
        return min(closing or [t + LATEST + WINDOW for t in last], default=None)


def _load(state: GroupState) -> HotelAlarms:
    if not state.exists:
        return HotelAlarms()
    pending, recent, reviews, opened, opened_at, closed_at, counts, is_open, revision = state.get
    burst = Burst(list(recent), reviews, None if opened < 0 else opened)
    return HotelAlarms(list(pending), burst, dict(zip(opened_at, zip(closed_at, counts, is_open))), revision)


def _store(state: GroupState, alarms: HotelAlarms, now: int) -> None:
    upcoming = alarms.next_change()
    if upcoming is None:
        state.remove()
        return
    burst, reported = alarms.burst, alarms.reported
    closed_at, counts, is_open = ([v[i] for v in reported.values()] for i in range(3))
    opened = -1 if burst.opened is None else burst.opened
    state.update((alarms.pending, burst.recent, burst.reviews, opened, list(reported), closed_at, counts, is_open, alarms.revision))
    state.setTimeoutTimestamp(max(upcoming, now) // 1000 + 1)


def _hotel_alarms(key: tuple[int], rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    now = state.getCurrentWatermarkMs() * 1000
    alarms = _load(state)
    times = [] if state.hasTimedOut else [int(t) for part in rows for t in part["written"]]
    changes = list(alarms.update(times, now))
    _store(state, alarms, now)
    if changes:
        out = pd.DataFrame([(*key, *c) for c in changes], columns=["hotel_id", "opened_at", "closed_at", "bad_reviews", "status", "revision"])
        yield out.assign(**{c: pd.to_datetime(out[c], unit="us") for c in ("opened_at", "closed_at")})


def bad_review_times(feed: DataFrame) -> DataFrame:
    """``hotel_id``, ``received_ts`` and ``written`` (in microseconds) of the bad reviews that count.

    ``feed`` has ``written_ts``, ``received_ts`` and ``line``.  A missing time of writing,
    or one after the arrival, is replaced by that of the arrival.
    """
    written = F.when(F.col("written_ts") <= F.col("received_ts"), F.col("written_ts")).otherwise(F.col("received_ts"))
    bad = rv.bad_reviews(rv.with_parse(feed).where(F.col("reason").isNull()))
    times = bad.select("hotel_id", "received_ts", F.unix_micros(written).alias("written"))
    return times.where(F.unix_micros("received_ts") - F.col("written") < LATEST)


def start_complaint_alarms(feed: DataFrame, log: TableSink, checkpoint: str, trigger: Trigger = EVERY_3_SECONDS) -> StreamingQuery:
    """Log every change of an alarm as it happens (see :func:`current_alarms`).

    Good reviews count for the clock, so an alarm also closes if only those follow.
    """
    changes = (
        bad_review_times(feed.withWatermark("received_ts", DISORDER))
        .groupBy("hotel_id")
        .applyInPandasWithState(_hotel_alarms, ALARM_LOG, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )
    return start_foreach_batch(changes, "complaint_alarms", checkpoint, trigger, log.append)


def current_alarms(log: DataFrame) -> DataFrame:
    """Each alarm as last reported, without those withdrawn; ``status`` is ``open`` or ``closed``."""
    latest = log.groupBy("hotel_id", "opened_at").agg(F.max_by(F.struct("closed_at", "bad_reviews", "status"), "revision").alias("last"))
    return latest.where(F.col("last.status") != "withdrawn").select("hotel_id", "opened_at", "last.*")


# DuckDB reference SQL: the same alarms from all reviews at once.
COMPLAINT_BURSTS_SQL = (
    rv.PARSE_REVIEWS_SQL.removesuffix("SELECT * FROM ok")
    .replace("FROM review_feed", "FROM timed_review_feed")
    .replace("feed_partition, feed_offset, ingest_ts", "written_ts, received_ts")
    + """
, bad AS (
  SELECT hotel_id, received_ts, CASE WHEN written_ts <= received_ts THEN written_ts ELSE received_ts END AS t FROM ok WHERE sum_score <= 3
), counted AS (
  SELECT *, COUNT(*) OVER w AS within, MAX(t) OVER (PARTITION BY hotel_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM bad WHERE received_ts - t < INTERVAL 24 HOUR
  WINDOW w AS (PARTITION BY hotel_id ORDER BY t RANGE BETWEEN INTERVAL '7199.999999 seconds' PRECEDING AND CURRENT ROW)
), numbered AS (
  SELECT *, SUM(CASE WHEN before IS NULL OR t - before >= INTERVAL 2 HOUR THEN 1 ELSE 0 END) OVER (PARTITION BY hotel_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS burst
  FROM counted
)
SELECT hotel_id, MIN(t) FILTER (WHERE within >= 3) AS opened_at, MAX(t) + INTERVAL 2 HOUR AS closed_at, COUNT(*) AS bad_reviews
FROM numbered GROUP BY hotel_id, burst HAVING COUNT(*) FILTER (WHERE within >= 3) > 0
"""
)
