"""Spatial jobs: density clustering (DBSCAN), nearest beat, near-repeat pairs, density grid.

Every proximity search is an equi-join on grid cells instead of a radius
self-join, so the work grows with the number of neighbouring candidates, not
with the square of the point count. Identical coordinates are collapsed
into weighted points first: coordinates are recorded at block precision, so
the number of distinct points (and of candidates per cell) is bounded by the
city's geometry rather than by the number of incidents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.graph import connected_components
from blotter.session import broadcast_if_small, checkpoint_dir

NEIGHBOURS = [(di, dj) for di in range(-2, 3) for dj in range(-2, 3)]


def _dist(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    dlat = lat1 - lat2
    dlon = lon1 - lon2
    return F.sqrt(dlat * dlat + dlon * dlon)


def recent_geo_points(geo: DataFrame, n: int | None = 100000) -> DataFrame:
    """The ``n`` most recent valid points (time, then id, then update text, all descending).

    A per-day histogram (one row per calendar day) finds the oldest day that
    can still hold one of the ``n`` newest rows; only rows from that day on
    reach the final ordered take, so no task has to merge ``n`` rows from
    every partition.
    """
    cols = ["id", "date", "latitude", "longitude", "severity_level"]
    if n is None:
        return geo.select(*cols)
    days = geo.groupBy(F.to_date("date").alias("_d")).agg(F.count(F.lit(1)).alias("_c"))
    newest_first = Window.orderBy(F.col("_d").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = days.withColumn("_cum", F.sum("_c").over(newest_first)).agg(F.max(F.when(F.col("_cum") >= n, F.col("_d"))).alias("_cut"))
    cand = geo.crossJoin(F.broadcast(cut)).where(F.col("_cut").isNull() | (F.to_date("date") >= F.col("_cut")))
    ordered = cand.orderBy(F.col("date").desc(), F.col("id").desc(), F.col("updated_on").desc_nulls_last())
    return ordered.limit(n).select(*cols)


def _offsets(column_pairs: list[tuple[int, int]]) -> Column:
    return F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj")) for a, b in column_pairs])


def _gap(lat: Column, lon: Column, box: str) -> Column:
    """Distance from a point to the bounding box of a cell's core points."""
    dlat = F.greatest(F.lit(0.0), F.col(f"{box}.south") - lat, lat - F.col(f"{box}.north"))
    dlon = F.greatest(F.lit(0.0), F.col(f"{box}.west") - lon, lon - F.col(f"{box}.east"))
    return F.sqrt(dlat * dlat + dlon * dlon)


def _cell_links(core: DataFrame, eps: float) -> DataFrame:
    """``src, dst``: pairs of cells that hold core points within ``eps`` of each other.

    Each cell is known by its bounding box and the four points on its edges.
    Boxes too far apart aren't linked, and cells with edge points close enough
    are; that settles nearly all pairs of dense cells. Only for the others are
    points compared, and of these only the ones within reach of the other box.
    """
    lat, lon = F.struct("latitude", "longitude"), F.struct("longitude", "latitude")
    cells = core.groupBy("cell", "ci", "cj").agg(F.min(lat).alias("s"), F.max(lat).alias("n"), F.min(lon).alias("w"), F.max(lon).alias("e"))
    tips = F.array(*[F.struct(F.col(f"{c}.latitude").alias("latitude"), F.col(f"{c}.longitude").alias("longitude")) for c in "snwe"])
    box = F.struct("cell", tips.alias("tips"), F.col("s.latitude").alias("south"), F.col("n.latitude").alias("north"), F.col("w.longitude").alias("west"), F.col("e.longitude").alias("east"))
    cells = cells.select("ci", "cj", box.alias("box"))
    ahead = [o for o in NEIGHBOURS if o > (0, 0)]  # each pair of cells once
    probe = cells.select(F.col("box").alias("a"), F.explode(_offsets(ahead)).alias("o"), "ci", "cj")
    pairs = probe.select("a", (F.col("ci") + F.col("o.di")).alias("ci"), (F.col("cj") + F.col("o.dj")).alias("cj")).join(cells.withColumnRenamed("box", "b"), ["ci", "cj"])
    dlat = F.greatest(F.lit(0.0), F.col("a.south") - F.col("b.north"), F.col("b.south") - F.col("a.north"))
    dlon = F.greatest(F.lit(0.0), F.col("a.west") - F.col("b.east"), F.col("b.west") - F.col("a.east"))
    touching = F.exists("a.tips", lambda x: F.exists("b.tips", lambda y: _dist(x["latitude"], x["longitude"], y["latitude"], y["longitude"]) <= eps))
    pairs = pairs.where(F.sqrt(dlat * dlat + dlon * dlon) <= eps).select("a", "b", touching.alias("near")).checkpoint()

    def points(side: str, other: str) -> DataFrame:
        found = pairs.where("NOT near").join(core.select("cell", "latitude", "longitude"), F.col(f"{side}.cell") == F.col("cell"))
        found = found.where(_gap(F.col("latitude"), F.col("longitude"), other) <= eps)
        return found.select(F.col("a.cell").alias("src"), F.col("b.cell").alias("dst"), F.col("latitude").alias(f"{side}_lat"), F.col("longitude").alias(f"{side}_lon"))

    close = points("a", "b").join(points("b", "a"), ["src", "dst"]).where(_dist(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= eps)
    return pairs.where("near").select(F.col("a.cell").alias("src"), F.col("b.cell").alias("dst")).unionByName(close.select("src", "dst").distinct())


def dbscan(points: DataFrame, eps: float = 0.01, min_samples: int = 20) -> DataFrame:
    """Label every row with its DBSCAN cluster (numbered from 0) or -1 for noise.

    Grid method: cells of side ``eps / 1.5`` guarantee two points of one cell
    are neighbours and that every neighbour lies in the surrounding 5 x 5
    cells. Core points of heavy cells are settled by the cell's weight; the
    rest count neighbours through a cell equi-join. Cells holding linked core
    points form a graph whose connected components are the clusters.
    Clusters are numbered by their smallest core (latitude, longitude); a
    border point takes the lowest-numbered cluster of a core point within
    ``eps``. The result does not depend on input order or partitioning.
    """
    side = eps / 1.5
    eps2 = eps
    pts = points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    w = pts.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("w"))
    w = w.withColumns({"ci": F.floor(F.col("latitude") / side).cast("long"), "cj": F.floor(F.col("longitude") / side).cast("long")})
    cell_w = w.groupBy("ci", "cj").agg(F.sum("w").alias("cell_w"))
    w = w.join(cell_w, ["ci", "cj"])

    # Core test: heavy cells are core outright; other points count neighbours in the 5 x 5 block.
    light = w.where(F.col("cell_w") < min_samples).select("latitude", "longitude", "ci", "cj")
    probe = light.select("latitude", "longitude", F.explode(_offsets(NEIGHBOURS)).alias("o"), "ci", "cj").select(
        F.col("latitude").alias("plat"), F.col("longitude").alias("plon"),
        (F.col("ci") + F.col("o.di")).alias("ci"), (F.col("cj") + F.col("o.dj")).alias("cj"),
    )
    near = probe.join(w.select("ci", "cj", "latitude", "longitude", "w"), ["ci", "cj"]).where(
        _dist(F.col("plat"), F.col("plon"), F.col("latitude"), F.col("longitude")) <= eps2
    )
    counts = near.groupBy(F.col("plat").alias("latitude"), F.col("plon").alias("longitude")).agg(F.sum("w").alias("nbrs"))
    w = w.join(counts, ["latitude", "longitude"], "left").withColumn(
        "core", (F.col("cell_w") >= min_samples) | (F.coalesce(F.col("nbrs"), F.lit(0)) >= min_samples)
    )
    w = w.withColumn("cell", F.xxhash64("ci", "cj"))
    checkpoint_dir(w.sparkSession)
    w = w.checkpoint()
    core = w.where("core").select("cell", "ci", "cj", "latitude", "longitude")

    links = _cell_links(core, eps)
    # A cell without links is a cluster of its own.
    comps = core.select("cell").distinct().join(connected_components(links).withColumnRenamed("node", "cell"), "cell", "left")
    comps = comps.select("cell", F.coalesce("component", "cell").alias("comp"))

    # Number clusters by their smallest core coordinate.
    core_c = core.join(comps, "cell")
    firsts = core_c.groupBy("comp").agg(F.min(F.struct("latitude", "longitude")).alias("_first"))
    numbered = firsts.withColumn("cluster", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int")).select("comp", "cluster")
    core_lab = core_c.join(numbered, "comp").select("ci", "cj", "latitude", "longitude", "cluster")

    # Border points: lowest cluster among core points within eps.
    non_core = w.where(~F.col("core")).select("latitude", "longitude", "ci", "cj")
    probe_b = non_core.select(
        F.col("latitude").alias("plat"), F.col("longitude").alias("plon"), F.explode(_offsets(NEIGHBOURS)).alias("o"), "ci", "cj"
    ).select("plat", "plon", (F.col("ci") + F.col("o.di")).alias("ci"), (F.col("cj") + F.col("o.dj")).alias("cj"))
    border = probe_b.join(core_lab, ["ci", "cj"]).where(
        _dist(F.col("plat"), F.col("plon"), F.col("latitude"), F.col("longitude")) <= eps2
    ).groupBy(F.col("plat").alias("latitude"), F.col("plon").alias("longitude")).agg(F.min("cluster").alias("cluster"))
    point_lab = core_lab.select("latitude", "longitude", "cluster").unionByName(border)
    labelled = pts.join(point_lab, ["latitude", "longitude"], "left").withColumn("cluster", F.coalesce("cluster", F.lit(-1)).cast("int"))
    return labelled


def hotspot_summary(labelled: DataFrame) -> DataFrame:
    """Per cluster: centre, incident count and mean severity (4 decimals), largest first."""
    g = labelled.where(F.col("cluster") != -1).groupBy("cluster").agg(
        F.avg("latitude").alias("_lat"), F.avg("longitude").alias("_lon"), F.count(F.lit(1)).alias("crime_count"), F.avg("severity_level").alias("_sev")
    )
    return g.select(
        "cluster", F.bround("_lat", 4).alias("center_lat"), F.bround("_lon", 4).alias("center_lon"), "crime_count",
        F.bround("_sev", 4).alias("avg_severity"),
    ).orderBy(F.col("crime_count").desc(), "cluster")


def hotspot_noise(labelled: DataFrame) -> DataFrame:
    return labelled.agg(
        F.count_distinct(F.when(F.col("cluster") != -1, F.col("cluster"))).cast("bigint").alias("clusters"),
        F.count_if(F.col("cluster") == -1).alias("noise_points"),
    )


BEAT_CELL = 0.01
BEAT_CELLS_BROADCAST = 200_000


def _beats_by_cell(cells: DataFrame, beats: DataFrame, side: float) -> DataFrame:
    """``ci, cj, near``: for every grid cell the beats that are nearest to some point of it.

    No point of a cell is farther from its nearest centre than ``reach``, the
    least distance within which one centre has the whole cell. Only centres
    with a part of the cell inside that reach can be nearest to a point of it.
    """
    centres = beats.where("centroid_lat IS NOT NULL AND centroid_lon IS NOT NULL").agg(
        F.sort_array(F.collect_list(F.struct("beat", "centroid_lat", "centroid_lon"))).alias("_beats"))
    lat, lon = (F.col("ci") + 0.5) * side, (F.col("cj") + 0.5) * side

    def far(b: Column) -> Column:
        return _dist(F.abs(lat - b["centroid_lat"]) + side / 2, F.abs(lon - b["centroid_lon"]) + side / 2, F.lit(0.0), F.lit(0.0))

    def close(b: Column) -> Column:
        return _dist(F.greatest(F.abs(lat - b["centroid_lat"]) - side / 2, F.lit(0.0)), F.greatest(F.abs(lon - b["centroid_lon"]) - side / 2, F.lit(0.0)), F.lit(0.0), F.lit(0.0))

    reach = F.array_min(F.transform("_beats", far)) + side * 1e-6  # room for rounding
    # Passed on as an element, the reach is computed once per cell and not once per beat.
    near = F.transform(F.array(reach), lambda r: F.filter("_beats", lambda b: close(b) <= r))[0]
    return cells.crossJoin(F.broadcast(centres)).select("ci", "cj", near.alias("near"))


def nearest_beat_assignment(geo: DataFrame, beats: DataFrame, side: float = BEAT_CELL) -> DataFrame:
    """Nearest beat centre of every valid point (ties to the smaller beat) and agreement flag.

    The list of beats is searched once per grid cell that holds points; a
    point is then compared with the few beats near its cell. The cells are
    bounded by the area covered, not by the number of incidents.
    """
    points = geo.select("id", "beat", "latitude", "longitude", F.floor(F.col("latitude") / side).alias("ci"), F.floor(F.col("longitude") / side).alias("cj"))
    near = broadcast_if_small(_beats_by_cell(points.select("ci", "cj").distinct(), beats, side), BEAT_CELLS_BROADCAST)
    init = F.struct(F.lit(None).cast("double").alias("d"), F.lit(None).cast("int").alias("b"))

    def step(acc: Column, b: Column) -> Column:
        d = _dist(F.col("latitude"), F.col("longitude"), b["centroid_lat"], b["centroid_lon"])
        better = acc["d"].isNull() | (d < acc["d"])
        return F.when(better, F.struct(d.alias("d"), b["beat"].alias("b"))).otherwise(acc)

    out = points.join(near, ["ci", "cj"]).select("id", F.col("beat").alias("reported_beat"), F.aggregate("near", init, step).alias("_best"))
    return out.select(
        "id", "reported_beat", F.col("_best.b").alias("nearest_beat"), F.col("_best.d").alias("distance"),
        F.coalesce(F.col("reported_beat") == F.col("_best.b"), F.lit(False)).alias("agrees"),
    )


def _epoch_seconds(ts: Column) -> Column:
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400 + secs


def near_repeat_pairs(rows: DataFrame, max_days: int = 7, radius: float = 0.002) -> DataFrame:
    """Pairs (a, b) with b at most ``max_days`` after a and within ``radius`` degrees.

    Rows are keyed by a space cell of side ``radius`` and a time bucket of
    ``max_days``; each b probes the 3 x 3 cells around it in its own and the
    previous bucket, so each candidate pair is met exactly once.
    """
    window_s = max_days * 86400
    x = rows.select(
        "id", F.col("date").alias("ts"), "latitude", "longitude",
        _epoch_seconds(F.col("date")).alias("_t"),
    ).withColumns({
        "ci": F.floor(F.col("latitude") / radius).cast("long"),
        "cj": F.floor(F.col("longitude") / radius).cast("long"),
    }).withColumn("tb", F.floor(F.col("_t") / window_s).cast("long"))
    a = x.select(*[F.col(c).alias(f"a_{c}") for c in x.columns])
    offs = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"), F.lit(dt).alias("dt"))
                     for di in (-1, 0, 1) for dj in (-1, 0, 1) for dt in (0, 1)])
    b = x.select(*[F.col(c).alias(f"b_{c}") for c in x.columns], F.explode(offs).alias("o")).select(
        "*", (F.col("b_ci") + F.col("o.di")).alias("k_ci"), (F.col("b_cj") + F.col("o.dj")).alias("k_cj"), (F.col("b_tb") - F.col("o.dt")).alias("k_tb")
    )
    j = a.join(b, (F.col("a_ci") == F.col("k_ci")) & (F.col("a_cj") == F.col("k_cj")) & (F.col("a_tb") == F.col("k_tb")))
    first = (F.col("a_ts") < F.col("b_ts")) | ((F.col("a_ts") == F.col("b_ts")) & (F.col("a_id") < F.col("b_id")))
    dist = _dist(F.col("a_latitude"), F.col("a_longitude"), F.col("b_latitude"), F.col("b_longitude"))
    j = j.where(first & ((F.col("b__t") - F.col("a__t")) <= window_s) & (dist <= radius))
    return j.select(
        F.col("a_id").alias("id_a"), F.col("b_id").alias("id_b"),
        ((F.col("b__t") - F.col("a__t")) / 3600.0).alias("hours_apart"), dist.alias("distance"),
    )


def hotspot_monthly_activity(labelled: DataFrame) -> DataFrame:
    """Per hotspot cluster and calendar month: incidents and mean severity (4 decimals).

    Shows whether a cluster is growing or fading; noise points are left out.
    """
    g = labelled.where(F.col("cluster") != -1).groupBy("cluster", F.trunc(F.to_date("date"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("severity_level").alias("_sev")
    )
    return g.select("cluster", "month_start", "incidents", F.bround("_sev", 4).alias("avg_severity")).orderBy("cluster", "month_start")
