"""State of the streamed battery ledger: waiting events are kept in the portions that they came in."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from uuid import uuid4

import numpy as np
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: What puts a vehicle's events in order, and what each does to the balance.
ORDER, FUNCTION = ("ts_us", "seq", "event_id"), ("s", "lo", "hi")
APPLIED = "vehicle_id long, event_id long, ts_us long, seq long, charge_kwh double"
EVENT = np.dtype([(c, "<i8") for c in ORDER] + [(c, "<f8") for c in FUNCTION])
#: Most events in one portion, and those applied at once.
PORTION = 4096


class BatteryLedger(StatefulProcessor):
    """Applies a vehicle's events in order of (ts, seq, event id) once the watermark has passed them.

    Takes rows of ``vehicle_id``, then the fields of ``EVENT``; further columns are left alone. What a batch brings is stored in portions, each
    written once and removed once all of it is applied; in between, events up to the last one applied are passed over.
    So state is accessed by portion, not by event. A timer wakes the vehicle when its earliest waiting event is due.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "ts_us long, seq long, event_id long, charge_kwh double")
        self.waiting = handle.getMapState("waiting", "portion string", "events binary")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        last, earliest = self.last.get(), None
        events = (tuple(row[1:7]) for row in rows)
        # Others were delivered and applied before.
        for portion in batched((e for e in events if last is None or e[:3] > tuple(last)[:3]), PORTION):
            self.waiting.updateValue((uuid4().hex,), (np.array(list(portion), EVENT).tobytes(),))
            first = min(portion)[0]
            earliest = first if earliest is None else min(earliest, first)
        if earliest is not None:
            self.handle.registerTimer(earliest // 1000 + 1)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        portions = [(name, np.frombuffer(events, EVENT)) for (name,), (events,) in self.waiting.iterator()]
        if not portions:
            return
        last = self.last.get()
        charge = 0.0 if last is None else last[3]
        events = np.concatenate([events for _, events in portions])
        source = np.repeat(np.arange(len(portions)), [len(events) for _, events in portions])
        order = np.lexsort([events[c] for c in reversed(ORDER)])
        events, source = events[order], source[order]
        passed = int(np.searchsorted(events["ts_us"], timerValues.getCurrentWatermarkInMs() * 1000))
        done = None if last is None else tuple(last)[:3]
        for at in range(0, passed, PORTION):
            for *event, step, lo, hi in events[at: min(at + PORTION, passed)].tolist():
                if done is None or tuple(event) > done:  # else applied before, or delivered twice
                    done, charge = tuple(event), min(hi, max(lo, charge + step))
                    yield Row(vehicle_id=key[0], event_id=event[2], ts_us=event[0], seq=event[1], charge_kwh=charge)
        if not passed:
            return
        self.last.update((*done, charge))
        if passed == len(events):
            self.waiting.clear()
            return
        for i in np.setdiff1d(source[:passed], source[passed:]):
            self.waiting.removeKey((portions[i][0],))
        self.handle.registerTimer(int(events["ts_us"][passed]) // 1000 + 1)
