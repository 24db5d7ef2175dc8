"""Complaint alarms: the same whatever the batches, and reported when they open."""

import datetime as dt
import random
import tempfile
from roomledger.streaming import bursts

MINUTE = 60 * bursts.MICROS


def alarms_of(times):
    """All alarms from the whole list of times."""
    found = [b for b in bursts.follow(bursts.Burst(), sorted(times)) if b.opened is not None]
    return {b.opened: (b.recent[-1] + bursts.WINDOW, b.reviews) for b in found}


def test_late_reviews_and_any_batches_give_the_same_alarms():
    rng = random.Random(3)
    for _ in range(60):
        written = [rng.randrange(6 * 24 * 60) * MINUTE for _ in range(rng.randrange(120))]
        arrivals = sorted((t + rng.choice([0, 1, 30, 500, 1439]) * MINUTE, t) for t in written)
        hotel, log, now = bursts.HotelAlarms(), {}, 0
        while arrivals:
            size = rng.randrange(1, 30)
            batch, arrivals = arrivals[:size], arrivals[size:]
            for opened, closed, reviews, status, revision in hotel.update([t for _, t in batch], now):
                log[opened] = (closed, reviews, status)
            now = batch[-1][0]  # known only after the batch
        for opened, closed, reviews, status, revision in hotel.update([], now + 3 * bursts.LATEST):
            log[opened] = (closed, reviews, status)
        assert {k: v[:2] for k, v in log.items() if v[2] != "withdrawn"} == alarms_of(written)
        assert "open" not in {v[2] for v in log.values()}
        assert hotel.next_change() is None and not hotel.pending and not hotel.reported
