"""Column expressions shared by the jobs.

All of these build native Spark expressions (no Python UDFs), so they stay
inside whole-stage code generation and run on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter import rules

US_TIME_RE = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)$"
ISO_TIME_RE = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).try_cast("int")


def parse_us_time(c: str | Column) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM/PM`` as a zone-less timestamp.

    One regular-expression test validates the fixed-width layout; the parts
    are then cut by position. Impossible dates (30 February, month 13, hour 0
    on a 12-hour clock) and any other text give NULL instead of an error, and
    no time zone is involved, so 02:30 on a clock-change night stays 02:30.
    """
    s = _col(c)
    h12 = _num(s, 12, 2)
    hour = F.when((h12 >= 1) & (h12 <= 12), (h12 % 12) + F.when(F.substring(s, 21, 2) == "PM", 12).otherwise(0))
    ts = F.try_make_timestamp_ntz(_num(s, 7, 4), _num(s, 1, 2), _num(s, 4, 2), hour, _num(s, 15, 2), _num(s, 18, 2))
    return F.when(s.rlike(US_TIME_RE), ts)


def parse_iso_time(c: str | Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` as a zone-less timestamp, NULL when invalid."""
    s = _col(c)
    ts = F.try_make_timestamp_ntz(_num(s, 1, 4), _num(s, 6, 2), _num(s, 9, 2), _num(s, 12, 2), _num(s, 15, 2), _num(s, 18, 2))
    return F.when(s.rlike(ISO_TIME_RE), ts)


def parse_incident_time(c: str | Column) -> Column:
    """Incident time as exported: the US 12-hour form, or ISO as a fallback."""
    return F.coalesce(parse_us_time(c), parse_iso_time(c))


def format_us_time(c: str | Column) -> Column:
    """Format a zone-less timestamp back into the export's ``MM/dd/yyyy hh:mm:ss AM/PM`` text.

    Built from the time's own parts: formatting through the session's time
    zone would move times that a clock change skips.
    """
    t = _col(c)

    def two(part: Column) -> Column:
        return F.lpad(part.cast("string"), 2, "0")

    day = F.concat_ws("/", two(F.month(t)), two(F.dayofmonth(t)), F.lpad(F.year(t).cast("string"), 4, "0"))
    time = F.concat_ws(":", two((F.hour(t) + 11) % 12 + 1), two(F.minute(t)), two(F.second(t)))
    return F.when(t.isNotNull(), F.concat_ws(" ", day, time, F.when(F.hour(t) < 12, "AM").otherwise("PM")))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def title_case(c: str | Column) -> Column:
    """Lower-case the text, then upper-case each letter at the start or after a non-letter.

    ``' NON-CRIMINAL '`` becomes ``'Non-Criminal'`` and ``OWNER'S`` becomes
    ``Owner'S``. The text is cut after every non-letter and each piece is
    capitalised, since ``initcap`` alone only starts words after spaces.
    """
    s = F.lower(strip_ws(c))
    pieces = F.split(s, r"(?<=\P{L})")
    general = F.array_join(F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))), "")
    # Text of plain letters and single spaces is what initcap already handles (and most labels are).
    return F.when(s.rlike(r"^[a-z]+( [a-z]+)*$"), F.initcap(s)).otherwise(general)


def area_code(c: str | Column) -> Column:
    """Read numeric area text (``'0832'``, ``'832'``, ``' 832.0 '``) as an int; junk is NULL."""
    s = _col(c)
    pattern = r"^\s*(\d+)(\.\d*)?\s*$"
    return F.when(s.rlike(pattern), F.regexp_extract(s, pattern, 1).try_cast("int"))


def half_up_ratio(num: Column, den: Column, scale: int = 2, factor: int = 100) -> Column:
    """``factor * num / den`` rounded half-up (away from zero) to ``scale`` decimals.

    Computed in exact integer arithmetic on the absolute value, so the result
    never suffers a double rounding step; returns ``decimal(38, scale)``.
    NULL when ``den`` is 0 or NULL.
    """
    unit = 10**scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(n) * F.lit(2 * factor * unit).cast("decimal(38,0)") + F.abs(d)
    b = F.abs(d) * F.lit(2).cast("decimal(38,0)")
    q = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed / F.lit(unit)).cast(f"decimal(38,{scale})"))


def rate_pct(num: Column, den: Column) -> Column:
    """Percentage ``100 * num / den`` half-up to 2 decimals, as ``decimal(5,2)``."""
    return half_up_ratio(num, den).cast("decimal(5,2)")


def int_mean(total: Column, count: Column) -> Column:
    """Truncated integer mean (``sum div count``), as SQL Server averages integers."""
    return F.when(count != 0, (total.cast("bigint") / count).cast("bigint")).cast("int")


def time_of_day(hour: str | Column) -> Column:
    """Hour band: Morning 6-11, Afternoon 12-17, Evening 18-21, else Night."""
    h = _col(hour)
    expr = None
    for label, lo, hi in rules.TIME_OF_DAY_BANDS:
        cond = (h >= lo) & (h <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(h.isNull(), None).otherwise(expr.otherwise(rules.NIGHT))


def shift_period(hour: str | Column) -> Column:
    """Patrol shift: Day 7-14, Evening 15-22, else Night."""
    h = _col(hour)
    expr = None
    for label, lo, hi in rules.SHIFT_BANDS:
        cond = (h >= lo) & (h <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(rules.NIGHT)


def severity(label: str | Column) -> Column:
    """Severity score of a final offense label, by exact match with a default."""
    lab = _col(label)
    expr = None
    for name, score in rules.SEVERITY_BY_TYPE.items():
        cond = lab == name
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    return expr.otherwise(rules.DEFAULT_SEVERITY).cast("int")


def offense_category(label: str | Column) -> Column:
    """Violent, Property or Other by case-sensitive substring of the label."""
    lab = _col(label)
    expr = None
    for cat, words in rules.OFFENSE_CATEGORIES:
        cond = _any_contains(lab, words)
        expr = F.when(cond, cat) if expr is None else expr.when(cond, cat)
    return expr.otherwise(rules.OTHER_OFFENSE)


def location_category(description: str | Column) -> Column:
    """First place category whose keyword occurs in the upper-cased description."""
    up = F.upper(_col(description))
    expr = None
    for cat, words in rules.LOCATION_CATEGORIES:
        cond = _any_contains(up, words)
        expr = F.when(cond, cat) if expr is None else expr.when(cond, cat)
    return expr.otherwise(rules.OTHER_LOCATION)


def _any_contains(c: Column, words: Iterable[str]) -> Column:
    cond = None
    for w in words:
        t = F.coalesce(c.contains(w), F.lit(False))
        cond = t if cond is None else cond | t
    return cond


def in_bbox(lat: str | Column, lon: str | Column, bbox: dict | None = None) -> Column:
    """True when both coordinates are inside the box (bounds included); NULL gives False."""
    b = bbox or rules.CITY_BBOX
    la, lo = _col(lat), _col(lon)
    return F.coalesce(la.between(b["lat_min"], b["lat_max"]) & lo.between(b["lon_min"], b["lon_max"]), F.lit(False))


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """Calendar parts of a timestamp, Monday = 0, ISO week, full English names."""
    t = _col(ts)
    dow = F.weekday(t)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "month_name": F.date_format(t, "MMMM"),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "day_of_week": dow,
        "day_name": F.date_format(t, "EEEE"),
        "is_weekend": (dow >= 5).cast("int"),
        "quarter": F.quarter(t),
        "week_of_year": F.weekofyear(t),
        "time_of_day": time_of_day(F.hour(t)),
    }


def row_text(cols: Iterable[str]) -> Column:
    """Struct of the columns cast to text, for ``compared as text, nulls first`` tie-breaks."""
    return F.struct(*[F.col(c).cast("string").alias(c) for c in cols])


def null_safe_key(cols: Iterable[str]) -> Column:
    """64-bit key of a tuple of columns; NULL and values are told apart by a null mask."""
    cols = list(cols)
    mask = F.lit(0)
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), 1 << i).otherwise(0)
    return F.xxhash64(*[F.col(c) for c in cols], mask)


def whole_days_between(lo: Column, hi: Column) -> Column:
    """Whole 24-hour periods between two timestamps, truncated."""
    def secs(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

    total = F.datediff(F.to_date(hi), F.to_date(lo)).cast("bigint") * 86400 + secs(hi) - secs(lo)
    return F.floor(total / F.lit(86400)).cast("bigint")


def exact_percentiles(df, col: str, qs: dict[str, float]):
    """Exact percentiles with linear interpolation, as a one-row DataFrame.

    Built from the value histogram (one row per distinct value, aggregated
    partially before the shuffle) and cumulative counts over it, so no task
    ever holds the raw values; the window runs over distinct values only.
    """
    from pyspark.sql import Window

    hist = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumns({"_cum": F.sum("_c").over(w), "_n": F.sum("_c").over(Window.partitionBy())})
    aggs = []
    for name, q in qs.items():
        pos = (F.col("_n") - 1) * F.lit(q)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.min(F.when(F.col("_cum") > lo, F.col("_v"))).alias(f"_{name}_lo"),
            F.min(F.when(F.col("_cum") > hi, F.col("_v"))).alias(f"_{name}_hi"),
            F.max(pos - lo).alias(f"_{name}_frac"),
        ]
    r = hist.agg(*aggs)
    return r.select(*[
        (F.col(f"_{n}_lo").cast("double") + F.col(f"_{n}_frac") * (F.col(f"_{n}_hi").cast("double") - F.col(f"_{n}_lo").cast("double"))).alias(n)
        for n in qs
    ])
