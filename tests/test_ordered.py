"""Ordered label folds against a plain-Python fold written from their rules."""

import datetime as dt
import random


def plain_daily_fold(nodes, edges):
    """nodes: {id: day}; edges: set of (seed, other).  Returns {id: label id}."""
    order = sorted(nodes)
    label = {n: n for n in order}
    for day in sorted(set(nodes.values())):
        seeds = [n for n in order if nodes[n] == day]
        today = {}
        for s in seeds:
            for o in [s] + [o for (a, o) in edges if a == s]:
                today[o] = min(today.get(o, label[s]), label[s])
        new = {}
        for n in order:
            if n in today and label[n] not in new:
                new[label[n]] = today[n]
        label = {n: new.get(label[n], label[n]) for n in order}
    return label


def plain_row_fold(keys, edges):
    """keys: {id: link key or ''}; edges: set of (seed, other).  Returns {id: label id}."""
    order = sorted(keys)
    label = {n: None for n in order}
    for i in order:
        if label[i] is not None:
            continue
        label[i] = i
        hit = [o for (a, o) in edges if a == i and o != i]
        former = {label[o] for o in hit if label[o] is not None}
        for o in hit:
            label[o] = i
        for n in order:
            if label[n] in former:
                label[n] = i
        if keys[i]:
            for n in order:
                if keys[n] == keys[i]:
                    label[n] = i
    return label


def _components(ids, pairs):
    parent = {n: n for n in ids}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in ids}


def _random_graph(seed, n=60, m=90):
    rnd = random.Random(seed)
    days = {i: dt.date(2023, 6, 1) + dt.timedelta(days=rnd.randrange(6)) for i in range(1, n + 1)}
    edges = {(rnd.randrange(1, n + 1), rnd.randrange(1, n + 1)) for _ in range(m)}
    return days, {(a, b) for a, b in edges if a != b}


def test_assoc_perimeter_ordered_matches_plain_fold_on_data(spark, sf0001):
    from pyrolink.plans import perimeters
    from pyrolink.plans.common import Inputs

    f, e = perimeters.perimeter_fires(Inputs(spark, sf0001))
    recs = f.select("row_id", "source", "fire_key").collect()
    keys = {row.row_id: (f"{row.source}/{row.fire_key}" if row.fire_key else "") for row in recs}
    edges = {(row.seed_id, row.other_id) for row in e.collect()}
    want = plain_row_fold(keys, edges)
    got = {row.perim_id: row.seed_perim_id for row in perimeters.assoc_perimeter_ordered(spark, sf0001).collect()}
    assert got == want


def plain_key_fold(rows):
    """rows: {id: (key, start, end, window_start, window_end)}.  Returns {id: label id}."""
    order = sorted(rows)
    label = {n: None for n in order}
    for i in order:
        if label[i] is not None:
            continue
        label[i] = i
        key, _, _, ws, we = rows[i]
        if not key:
            continue
        for j in order:
            k, s, e, _, _ = rows[j]
            if j != i and k == key and s <= we and e >= ws:
                label[j] = i
    return label


def test_assoc_by_id_ordered_matches_plain_fold_on_data(spark, sf0001):
    from pyrolink.plans import ground
    from pyrolink.plans.common import Inputs

    inp = Inputs(spark, sf0001)
    f = ground.ground_fires(inp).collect()
    p = {r.source: (r.back_days or 0, r.forward_days or 0) for r in inp.params.collect()}
    rows = {}
    for r in f:
        back, fwd = p.get(r.source, (0, 0))
        key = f"{r.source}/{r.fire_key}" if r.fire_key else ""
        rows[r.row_id] = (key, r.start_date, r.end_date,
                          r.start_date - dt.timedelta(days=int(back)), r.end_date + dt.timedelta(days=int(fwd)))
    want = plain_key_fold(rows)
    got = {r.report_id: r.seed_report_id for r in ground.assoc_by_id_ordered(spark, sf0001).collect()}
    assert got == want


def _jobs(spark, run):
    group = f"fold-{random.random()}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        found = run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return found, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
