import random

from pyspark.sql import functions as F

from pyrolink.operators import assoc
from pyrolink.operators import components
from pyrolink.operators.components import connected_components
from pyrolink.operators.spatial_join import box_pairs, prefixed


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def run_cc(spark, nodes, edges):
    nd = spark.createDataFrame([(n,) for n in nodes], "node long")
    ed = spark.createDataFrame(edges or [(0, 0)], "u long, v long")
    if not edges:
        ed = ed.where("false")
    return {r.node: r.component for r in connected_components(nd, ed).collect()}


def test_components_random_graph(spark):
    rng = random.Random(3)
    nodes = list(range(1, 400))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(300)]
    edges += [(5, 5), (7, 9), (9, 7)]
    assert run_cc(spark, nodes, edges) == union_find(nodes, edges)


def test_components_long_chain_and_star(spark):
    nodes = list(range(1, 301))
    order = nodes[:]
    random.Random(1).shuffle(order)
    chain = list(zip(order[:-1], order[1:]))[:150]
    star = [(300, k) for k in range(200, 260)]
    edges = chain + star
    assert run_cc(spark, nodes, edges) == union_find(nodes, edges)


def test_components_struct_ids(spark):
    nd = spark.createDataFrame([(1, "b"), (1, "a"), (2, "a"), (3, "z")], "id long, s string").select(
        F.struct("id", "s").alias("node")
    )
    ed = spark.createDataFrame([(2, "a", 1, "b")], "i1 long, s1 string, i2 long, s2 string").select(
        F.struct(F.col("i1").alias("id"), F.col("s1").alias("s")).alias("u"),
        F.struct(F.col("i2").alias("id"), F.col("s2").alias("s")).alias("v"),
    )
    got = {(r.node.id, r.node.s): (r.component.id, r.component.s) for r in connected_components(nd, ed).collect()}
    assert got == {(1, "b"): (1, "b"), (2, "a"): (1, "b"), (1, "a"): (1, "a"), (3, "z"): (3, "z")}


def test_box_pairs_match_brute_force(spark):
    rng = random.Random(11)
    boxes = []
    for i in range(150):
        x, y = rng.uniform(0, 5000), rng.uniform(0, 5000)
        w, h = rng.uniform(1, 900), rng.uniform(1, 900)
        boxes.append((i, x, y, x + w, y + h))
    df = spark.createDataFrame(boxes, "id long, minx double, miny double, maxx double, maxy double")
    pairs = box_pairs(prefixed(df, "a_"), prefixed(df, "b_"), 500.0).where("a_id < b_id")
    got = sorted((r.a_id, r.b_id) for r in pairs.collect())
    want = sorted(
        (a[0], b[0])
        for a in boxes
        for b in boxes
        if a[0] < b[0] and a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    )
    assert got == want


def test_id_islands_match_pairwise_components(spark):
    import datetime as dt

    rng = random.Random(5)
    rows = []
    for i in range(1, 200):
        key = rng.choice(["A", "B", "C", "", "A"])
        s = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        e = s + dt.timedelta(days=rng.choice([0, 0, 1, 3, 10]))
        rows.append(("src", i, key, s, e, 2))
    # Repeated rows with the same dates.
    rows.append(("src", 500, "A", rows[0][3], rows[0][4], 2))
    df = spark.createDataFrame(rows, "source string, row_id long, fire_key string, start_date date, end_date date, gap int")
    got = {r.row_id: r.fire_id for r in assoc.id_islands(df, "gap").collect()}
    edges = []
    for a in rows:
        for b in rows:
            if a[1] < b[1] and a[2] == b[2] and a[2] != "":
                g = dt.timedelta(days=2)
                link = (a[3] - g <= b[4] and b[3] <= a[4] + g) or (b[3] - g <= a[4] and a[3] <= b[4] + g)
                if link:
                    edges.append((a[1], b[1]))
    assert got == union_find([r[1] for r in rows], edges)


def test_edges_of_one_place_become_stars(spark):
    chains = spark.range(600).where("id % 60 <> 59").select(
        F.col("id").alias("u"), (F.col("id") + 1).alias("v"), F.floor(F.col("id") / 60).alias("place")
    )
    edges = components.starred(chains.unionByName(chains), ["place"])
    assert {(r.u, r.v) for r in edges.collect()} == {(i - i % 60, i) for i in range(600) if i % 60}
    assert edges.count() == 590


def test_leaves_take_no_part_in_the_rounds(spark, monkeypatch):
    large_star, sizes = components._large_star, []

    def counted(e):
        sizes.append(e.count())
        return large_star(e)

    monkeypatch.setattr(components, "_large_star", counted)
    pairs = [(0, i) for i in range(2, 40)] + [(1, i) for i in range(40, 80)] + [(0, 99), (1, 99)]
    stars = components.star_edges(spark.createDataFrame(pairs, "u bigint, v bigint")).collect()
    assert {(r.u, r.v) for r in stars} == {(0, v) for v in [*range(1, 80), 99]} and len(stars) == 80
    assert max(sizes) <= 2
