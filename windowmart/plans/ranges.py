"""Which days each model of a chain must rebuild.

Lookback and lookahead always belong to the consuming model of an edge.

* Anchored backfill: a parent must cover ``[child.start - lb, child.end + la)``.
* Forward cascade: a child rebuilds ``[parent.start - lb, parent.end + la)``.
* Repair: a changed parent day ``p`` changes child days ``p - la .. p + lb``,
  the days whose windows read it.

Ranges never start before a model's ``begin``.
"""

from __future__ import annotations

import datetime as dt

from windowmart.plans.chains import Chain

Range = tuple[dt.date, dt.date]


def _clamp(rng: Range, begin: dt.date | None) -> Range:
    start, end = rng
    if begin is not None and start < begin:
        start = begin
    return start, max(start, end)


def _merge(a: Range | None, b: Range) -> Range:
    return b if a is None else (min(a[0], b[0]), max(a[1], b[1]))


def anchored_ranges(chain: Chain, anchor: str, start: dt.date, end: dt.date) -> dict[str, Range]:
    """Range per model for a backfill of ``anchor`` over ``[start, end)``."""
    ranges: dict[str, Range] = {anchor: _clamp((start, end), chain.model(anchor).begin)}
    for m in reversed(chain.models):
        if m.name not in ranges:
            continue
        s, e = ranges[m.name]
        for p in m.inputs:
            if p in chain.sources:
                continue
            proposed = (s - dt.timedelta(days=m.back(p)), e + dt.timedelta(days=m.ahead(p)))
            ranges[p] = _clamp(_merge(ranges.get(p), proposed), chain.model(p).begin)
    return {n: ranges[n] for n in chain.ancestors(anchor)}


def cascade_ranges(chain: Chain, entry: str, start: dt.date, end: dt.date) -> dict[str, Range]:
    """Range per model for a forward run from ``entry`` over ``[start, end)``."""
    ranges: dict[str, Range] = {entry: (start, end)}
    for m in chain.models:
        if m.name in ranges:
            continue
        proposals = [
            (ranges[p][0] - dt.timedelta(days=m.back(p)), ranges[p][1] + dt.timedelta(days=m.ahead(p)))
            for p in m.inputs
            if p in ranges
        ]
        if proposals:
            merged = None
            for rng in proposals:
                merged = _merge(merged, rng)
            ranges[m.name] = _clamp(merged, m.begin)
    return {n: ranges[n] for n in chain.downstream(entry)}


def repair_days(chain: Chain, entry: str, touched: set[dt.date]) -> dict[str, list[dt.date]]:
    """Days per model that read a changed day of ``entry``."""
    days: dict[str, set[dt.date]] = {entry: set(touched)}
    for m in chain.models:
        if m.name in days:
            continue
        found: set[dt.date] = set()
        for p in m.inputs:
            for d in days.get(p, ()):
                for k in range(-m.ahead(p), m.back(p) + 1):
                    found.add(d + dt.timedelta(days=k))
        if found:
            days[m.name] = found
    out: dict[str, list[dt.date]] = {}
    for name in chain.downstream(entry):
        begin = chain.model(name).begin
        out[name] = sorted(d for d in days.get(name, ()) if begin is None or d >= begin)
    return out
