"""Runnable jobs: each takes a session and a folder of exported tables
(plus its own parameters, with defaults) and returns its result DataFrame.

* :mod:`roomledger.plans.reports`   - occupancy, rooms, guests, reservations.
* :mod:`roomledger.plans.calendar`  - calendar jobs on stays, bookings, booked rooms.
* :mod:`roomledger.plans.reviews`   - review parsing and review statistics (batch).
* :mod:`roomledger.plans.warehouse` - scans, snapshots, monthly loads, exports, validation.
* :mod:`roomledger.plans.streams`   - the streaming review monitor.
"""
