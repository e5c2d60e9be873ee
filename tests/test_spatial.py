import datetime as dt
import math
import random

from blotter.operators import spatial
from blotter.session import checkpoint_dir


def brute_dbscan(points, eps, min_samples):
    """Reference DBSCAN over a small list of (lat, lon) with the documented numbering rules."""
    n = len(points)
    nbrs = [[j for j in range(n) if math.sqrt((points[i][0] - points[j][0]) ** 2 + (points[i][1] - points[j][1]) ** 2) <= eps] for i in range(n)]
    core = [len(nb) >= min_samples for nb in nbrs]
    comp = list(range(n))

    def find(a):
        while comp[a] != a:
            comp[a] = comp[comp[a]]
            a = comp[a]
        return a

    for i in range(n):
        if core[i]:
            for j in nbrs[i]:
                if core[j]:
                    comp[find(i)] = find(j)
    firsts = {}
    for i in range(n):
        if core[i]:
            r = find(i)
            firsts[r] = min(firsts.get(r, points[i]), points[i])
    number = {r: k for k, (r, _) in enumerate(sorted(firsts.items(), key=lambda kv: kv[1]))}
    labels = []
    for i in range(n):
        if core[i]:
            labels.append(number[find(i)])
        else:
            cands = [number[find(j)] for j in nbrs[i] if core[j]]
            labels.append(min(cands) if cands else -1)
    return labels


def test_dbscan_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = [(41.80, -87.70)] * 20 + [(41.90, -87.60)] * 19  # 20 identical points cluster, 19 do not
    for _ in range(300):  # a cloud and a chain on a block-precision grid
        pts.append((round(41.70 + rnd.random() * 0.05, 4), round(-87.80 + rnd.random() * 0.05, 4)))
    for k in range(60):
        pts += [(41.60 + k * 0.004, -87.55)] * 3
    rows = [(i, lat, lon, 5) for i, (lat, lon) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, latitude double, longitude double, severity_level int").repartition(5)
    got = {r["id"]: r["cluster"] for r in spatial.dbscan(df, 0.01, 20).collect()}
    want = brute_dbscan(pts, 0.01, 20)
    assert [got[i] for i in range(len(pts))] == want
    assert got[0] != -1 and got[20] == -1


def test_nearest_beat_matches_brute_force(spark):
    beats = [(111, 1, 41.70, -87.70), (112, 1, 41.71, -87.70), (211, 2, 41.80, -87.60)]
    bdf = spark.createDataFrame(beats, "beat int, district int, centroid_lat double, centroid_lon double")
    pts = [(1, 111, 41.705, -87.70), (2, 0, 41.79, -87.61), (3, 112, 41.7101, -87.7)]
    pdf = spark.createDataFrame(pts, "id long, beat int, latitude double, longitude double")
    got = {r["id"]: (r["nearest_beat"], r["agrees"]) for r in spatial.nearest_beat_assignment(pdf, bdf).collect()}
    assert got == {1: (111, True), 2: (211, False), 3: (112, True)}  # point 1 is a tie, the smaller beat wins


def test_each_cell_knows_every_beat_that_a_point_of_it_may_need(spark):
    """Beats made up for the test: crowded in one corner, far apart elsewhere, two on one spot."""
    rng = random.Random(5)
    beats = [(100 + i, 1, 41.7 + rng.random() / (50 if i % 2 else 3), -87.8 + rng.random() / (50 if i % 2 else 3)) for i in range(60)]
    beats += [(99, 1, *beats[3][2:]), (98, 1, None, None)]
    spots = [(41.65 + rng.random() / 2, -87.85 + rng.random() / 2) for _ in range(400)] + [b[2:] for b in beats[:5]] + [(41.7, -87.8), (41.71, -87.79)]
    points = spark.createDataFrame([(i, 0, *p) for i, p in enumerate(spots)], "id long, beat int, latitude double, longitude double")
    frame = spark.createDataFrame(beats, "beat int, district int, centroid_lat double, centroid_lon double")
    found = {r["id"]: (r["distance"], r["nearest_beat"]) for r in spatial.nearest_beat_assignment(points, frame).collect()}
    assert found == {i: min((math.sqrt((p[0] - b[2]) ** 2 + (p[1] - b[3]) ** 2), b[0]) for b in beats if b[2]) for i, p in enumerate(spots)}
    cells = points.selectExpr("floor(latitude / 0.01) ci", "floor(longitude / 0.01) cj").distinct()
    assert spatial._beats_by_cell(cells, frame, 0.01).selectExpr("avg(size(near))").first()[0] < 8


def test_near_repeat_pairs_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2022, 1, 1)
    rows = [(i, base + dt.timedelta(hours=rnd.randint(0, 24 * 30)), round(41.8 + rnd.random() * 0.01, 4), round(-87.7 + rnd.random() * 0.01, 4)) for i in range(150)]
    df = spark.createDataFrame(rows, "id long, date timestamp_ntz, latitude double, longitude double")
    got = {(r["id_a"], r["id_b"]) for r in spatial.near_repeat_pairs(df).collect()}
    want = set()
    for a in rows:
        for b in rows:
            first = a[1] < b[1] or (a[1] == b[1] and a[0] < b[0])
            if first and (b[1] - a[1]) <= dt.timedelta(days=7) and math.sqrt((a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2) <= 0.002:
                want.add((a[0], b[0]))
    assert got == want and len(want) > 0


def test_recent_points_equal_full_ordering(spark):
    from pyspark.sql import functions as F

    base = dt.datetime(2022, 1, 1)
    rows = [(i % 40, base + dt.timedelta(hours=i % 97), 41.8, -87.7, 5, f"u{i % 3}") for i in range(400)]
    geo = spark.createDataFrame(rows, "id long, date timestamp_ntz, latitude double, longitude double, severity_level int, updated_on string")
    for n in (1, 37, 250, 1000):
        got = spatial.recent_geo_points(geo, n)
        want = geo.orderBy(F.col("date").desc(), F.col("id").desc(), F.col("updated_on").desc_nulls_last()).limit(n).select(*got.columns)
        assert got.count() == min(n, 400) and got.exceptAll(want).count() == 0


def test_hotspot_monthly_activity_groups_clusters(spark):
    rows = [(0, dt.datetime(2022, 1, 5), 6), (0, dt.datetime(2022, 1, 20), 5), (0, dt.datetime(2022, 2, 1), 7),
            (1, dt.datetime(2022, 1, 9), 3), (-1, dt.datetime(2022, 1, 9), 9)]
    df = spark.createDataFrame(rows, "cluster int, date timestamp_ntz, severity_level int")
    out = [(r["cluster"], r["month_start"].isoformat(), r["incidents"], r["avg_severity"]) for r in spatial.hotspot_monthly_activity(df).collect()]
    assert out == [(0, "2022-01-01", 2, 5.5), (0, "2022-02-01", 1, 7.0), (1, "2022-01-01", 1, 3.0)]


def test_cell_links_equal_all_pairs(spark):
    """Cells with points all over, so that some pairs are settled by their edge points and others only by a closer look."""
    rng = random.Random(12)
    eps, side = 0.01, 0.01 / 1.5
    places = [(41 + rng.random() / 15, -87 + rng.random() / 15) for _ in range(260)]
    cells = [(int(lat // side), int(lon // side)) for lat, lon in places]
    number = {c: k for k, c in enumerate(sorted(set(cells)))}
    core = spark.createDataFrame([(number[c], *c, *p) for c, p in zip(cells, places)], "cell long, ci long, cj long, latitude double, longitude double")
    want = {tuple(sorted((number[a], number[b]))) for a, p in zip(cells, places) for b, q in zip(cells, places)
            if a != b and math.sqrt((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2) <= eps}
    checkpoint_dir(spark)
    found = [tuple(sorted((r["src"], r["dst"]))) for r in spatial._cell_links(core, eps).collect()]
    assert len(found) == len(set(found)) and set(found) == want
