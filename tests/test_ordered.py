"""Neighbouring rows across blocks, with one key holding most of the rows."""

from __future__ import annotations

import random

import pytest

from tripflow.operators.ordered import with_neighbors
from tripflow.sinks.loads import snapshot_versions


def made_up_rows(seed: int = 7):
    rng = random.Random(seed)
    rows = [("hot", t, rng.choice(["a", "b", None])) for t in range(300)]
    rows += [(f"k{i}", t, rng.choice(["a", "b"])) for i in range(20) for t in range(rng.randint(1, 6))]
    rng.shuffle(rows)
    return rows


def brute_force(rows):
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    out = {}
    for k, items in by_key.items():
        items.sort()
        for i, (t, v) in enumerate(items):
            prev = items[i - 1] if i > 0 else None
            nxt = items[i + 1] if i + 1 < len(items) else None
            out[(k, t)] = (prev is not None, prev[1] if prev else None, nxt is not None, nxt[1] if nxt else None)
    return out


@pytest.mark.parametrize("blocks", [1, 3, 8])
def test_neighbors_match_brute_force(spark, blocks):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {
        (r.k, r.t): (r.has_prev, r.prev_v, r.has_next, r.next_v)
        for r in with_neighbors(df, "k", ["t"], ["v"], blocks=blocks).collect()
    }
    assert got == brute_force(rows)


def test_snapshot_versions_do_not_depend_on_blocks(spark):
    rows = made_up_rows(11)
    df = spark.createDataFrame(rows, "k string, t int, v string")
    results = [
        sorted(tuple(r) for r in snapshot_versions(df, "k", "t", ["v"], blocks=b).collect()) for b in (1, 5)
    ]
    assert results[0] == results[1]
    hot = [r for r in results[0] if r[0] == "hot"]
    expected_starts = [t for (k, t), (has_prev, pv, _, _) in sorted(brute_force(rows).items())
                       if k == "hot" and (not has_prev or pv != dict(((kk, tt), vv) for kk, tt, vv in rows)[(k, t)])]
    assert [r[1] for r in hot] == expected_starts


def brute_force_sessions(events, gap):
    by_key = {}
    for a, b, t in events:
        by_key.setdefault((a, b), []).append(t)
    out = set()
    for (a, b), times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.add((a, b, start, prev + gap, n))
                start, n = t, 0
            prev = t
            n += 1
        out.add((a, b, start, prev + gap, n))
    return out


@pytest.mark.parametrize("blocks", [1, 4, 9])
def test_sessionize_matches_brute_force_with_a_hot_pair(spark, blocks):
    import datetime as dt

    from tripflow.operators.ordered import sessionize

    rng = random.Random(3)
    base = dt.datetime(2019, 10, 1)
    # One frequent pair with gaps around the 300 s limit, and many rare pairs.
    events = [(1, 2, base + dt.timedelta(seconds=s)) for s in sorted(rng.sample(range(0, 200000), 600))]
    events += [(1, 2, base + dt.timedelta(seconds=s)) for s in (250000, 250300, 250601)]
    events += [(i, i + 1, base + dt.timedelta(seconds=rng.randint(0, 5000))) for i in range(3, 40) for _ in range(3)]
    events += [(1, 2, events[5][2])]  # a redelivered event at an existing time
    rows = [(a, b, t, i) for i, (a, b, t) in enumerate(events)]
    df = spark.createDataFrame(rows, "a int, b int, t timestamp, o long")
    got = {
        (r.a, r.b, r.session_start, r.session_end, r.events)
        for r in sessionize(df, ["a", "b"], "t", 300, "o", blocks=blocks).collect()
    }
    assert got == brute_force_sessions(events, dt.timedelta(seconds=300))
