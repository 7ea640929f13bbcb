"""Change-feed jobs checked by replaying the feed in plain Python and by round trips."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tributary.operators import changes as ch
from tributary.plans import vaccination as vac

COLS = ["country", "num_vaccinated", "available_doses"]


@pytest.fixture(scope="module")
def feed(sf):
    return pd.read_parquet(os.path.join(sf, "vaccination_changes.parquet"))


def _val(v):
    return None if pd.isna(v) else v


def replay(feed: pd.DataFrame, version: int, country: str | None = None) -> dict:
    state = {}
    rows = feed[(feed[ch.CV] <= version) & (feed[ch.CT] != "update_preimage")].sort_values(ch.CV)
    for d in rows.to_dict("records"):
        if d[ch.CT] == "delete":
            state.pop(d["site_id"], None)
        else:
            state[d["site_id"]] = tuple(_val(d[c]) for c in COLS)
    if country is not None:
        state = {k: v for k, v in state.items() if v[0] == country}
    return state


def as_state(rows) -> dict:
    return {r["site_id"]: tuple(r[c] for c in COLS) for r in rows}


def apply(state: dict, rows) -> dict:
    out = dict(state)
    for r in sorted(rows, key=lambda r: r[ch.CV] if ch.CV in r else 0):
        if r[ch.CT] == "delete":
            out.pop(r["site_id"], None)
        elif r[ch.CT] in ("insert", "update_postimage"):
            out[r["site_id"]] = tuple(r[c] for c in COLS)
    return out


def test_snapshot_version(spark, sf, feed):
    assert as_state(vac.vaccination_snapshot_version(spark, sf).collect()) == replay(feed, 5)


def test_history_counts(spark, sf, feed):
    hist = {r[ch.CV]: r for r in vac.vaccination_history(spark, sf).collect()}
    assert sorted(hist) == sorted(feed[ch.CV].unique())
    for v, r in hist.items():
        assert r["rows_after"] == len(replay(feed, v))
        assert r["inserted"] == int(((feed[ch.CV] == v) & (feed[ch.CT] == "insert")).sum())


def test_change_capture_round_trip(spark, sf, feed):
    rows = [r.asDict() for r in vac.vaccination_change_capture(spark, sf).collect()]
    assert apply(replay(feed, 3), rows) == replay(feed, 9)


def test_retention_keeps_later_snapshots(spark, sf, feed):
    kept = vac.vaccination_retention(spark, sf)
    for v in (6, 8, int(feed[ch.CV].max())):
        assert as_state(ch.snapshot(kept, ["site_id"], v).collect()) == replay(feed, v)


def test_restore_round_trip(spark, sf, feed):
    rows = [r.asDict() for r in vac.vaccination_restore(spark, sf).collect()]
    assert apply(replay(feed, int(feed[ch.CV].max())), rows) == replay(feed, 4)


def test_share_changes_rebuild_every_later_version(spark, sf, feed):
    rows = [r.asDict() for r in vac.vaccination_share_changes(spark, sf).collect()]
    state = replay(feed, 4, "India")
    for v in range(5, int(feed[ch.CV].max()) + 1):
        state = apply(state, [r for r in rows if r[ch.CV] == v])
        assert state == replay(feed, v, "India")


def test_changes_between_is_a_range(spark, sf, feed):
    got = vac.vaccination_changes_between(spark, sf).count()
    assert got == int(((feed[ch.CV] >= 3) & (feed[ch.CV] <= 7)).sum())
