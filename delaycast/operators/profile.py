"""Profiling and data-quality gates of the raw file, Silver, Gold and the training matrix.

Each profile is a single pass: one aggregate with a conditional count per
column, then a small unpivot of that one row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.functions.risk import delay_label, round_half_up
from delaycast.operators.layers import clean_code

_FLOAT_TYPES = (T.DoubleType, T.FloatType)


def _missing(field: T.StructField) -> F.Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, _FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL (or NaN for floats) count, total rows and percent (2 decimals)."""
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.count_if(_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing"))
                     for i, f in enumerate(fields)])
    return one.select(F.inline(rows), F.col("_total").alias("total")).select(
        "column_name", "missing", "total",
        F.when(F.col("total") > 0, round_half_up(F.col("missing") * 100.0 / F.col("total"), 2)).alias("missing_pct"))


def table_overview(df: DataFrame, date_col: str = "FL_DATE") -> DataFrame:
    """Rows, columns, first and last date and their years."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.min(date_col).alias("first_date"),
                  F.max(date_col).alias("last_date")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"), "first_date", "last_date",
        F.year("first_date").alias("first_year"), F.year("last_date").alias("last_year"))


def _clean(c: F.Column) -> F.Column:
    return F.when(~F.isnan(c), c)


def year_impact(raw: DataFrame, year: int = 2020) -> DataFrame:
    """Mean arrival delay in the year, in the other known years and overall; rows before and after."""
    y = F.year("FL_DATE")
    d = _clean(F.col("ARR_DELAY"))
    return raw.agg(
        round_half_up(F.avg(F.when(y == year, d)), 2).alias("avg_delay_in_year"),
        round_half_up(F.avg(F.when(y != year, d)), 2).alias("avg_delay_other_years"),
        round_half_up(F.avg(d), 2).alias("avg_delay_all"),
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(y.isNotNull() & (y != year)).alias("rows_after"))


def calendar_shares(silver: DataFrame, flags=("is_weekend", "is_holiday", "is_near_holiday")) -> DataFrame:
    one = silver.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(f)).alias(f) for f in flags])
    rows = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("flights")) for f in flags])
    return one.select(F.inline(rows), "_n").select(
        "flag", "flights", F.when(F.col("_n") > 0, round_half_up(F.col("flights") * 100.0 / F.col("_n"), 2)).alias("pct"))


def label_distribution(silver: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    g = silver.groupBy(delay_label(F.col("arrival_delay")).alias("label")).agg(F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy())
    return g.select("label", "flights", round_half_up(F.col("flights") * 100.0 / total, 2).alias("pct"))


def delay_rate(raw: DataFrame) -> DataFrame:
    """Share of all rows with ARR_DELAY > 0 (NULL and NaN rows count in the denominator only)."""
    one = raw.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(_clean(F.col("ARR_DELAY")) > 0).alias("n_delayed"))
    return one.select("n_rows", "n_delayed", F.when(F.col("n_rows") > 0, round_half_up(
        F.col("n_delayed") * 100.0 / F.col("n_rows"), 2)).alias("delay_rate_pct"))


def airline_counts(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("AIRLINE").isNotNull()).groupBy(F.col("AIRLINE").alias("airline"))
            .agg(F.count(F.lit(1)).alias("flights")).orderBy(F.col("flights").desc(), F.col("airline").asc()))


def top_destinations(raw: DataFrame, k: int = 20) -> DataFrame:
    from delaycast.operators.ordered import top_k
    g = raw.where(F.col("DEST").isNotNull()).groupBy(F.col("DEST").alias("dest")).agg(F.count(F.lit(1)).alias("flights"))
    return top_k(g, [F.col("flights").desc(), F.col("dest").asc()], k).select("dest", "flights", "rank")


def sample_rows(df: DataFrame, n: int = 50000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, each row equally likely.

    A row's key is a hash of the seed and all its values, so it doesn't depend on how
    the input is split; the sample is the ``n`` smallest keys.  To keep the final sort small, rows are first cut at a key
    bound that keeps ``n`` rows with overwhelming probability; the bound is
    dropped (and the whole input sorted) in the rare case it keeps too few.
    """
    keyed = df.withColumn("_key", F.xxhash64(F.lit(seed), *df.columns))
    total = keyed.count()
    if total <= n:
        return keyed.drop("_key")
    margin = 10 * math.sqrt(n) + 100
    bound = min(1.0, (n + margin) / total)
    cut = keyed.where(F.col("_key") < int(bound * 2**64) - 2**63) if bound < 1.0 else keyed
    if bound < 1.0 and cut.count() < n:
        cut = keyed
    return cut.orderBy("_key").limit(n).drop("_key")


def delay_histogram(raw: DataFrame, cols=("DEP_DELAY", "ARR_DELAY"), lo: float = -50.0, hi: float = 250.0,
                    bins: int = 60) -> DataFrame:
    """Equal-width bin counts on ``[lo, hi]`` (the top edge in the last bin), empty bins included."""
    width = (hi - lo) / bins
    spark = raw.sparkSession
    values = raw.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])))
    v = F.col("v")
    kept = values.where(v.isNotNull() & ~F.isnan(v) & (v >= lo) & (v <= hi))
    binned = kept.groupBy("column_name", F.least(F.floor((v - lo) / width) + 1, F.lit(bins)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame([(c, b) for c in cols for b in range(1, bins + 1)], "column_name string, bin int")
    return (grid.join(binned, ["column_name", "bin"], "left").select(
        "column_name", "bin", (F.lit(lo) + F.lit(width) * (F.col("bin") - 1)).alias("bin_low"),
        (F.lit(lo) + F.lit(width) * F.col("bin")).alias("bin_high"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def delay_density(raw: DataFrame, col: str = "ARR_DELAY", lo: int = -50, hi: int = 250) -> DataFrame:
    """Gaussian kernel density on the integer grid ``lo..hi``, Scott's bandwidth.

    Values are first counted per distinct value (a partial aggregate), and each
    distinct value contributes to the fixed grid of ``hi - lo + 1`` points.
    """
    v = F.col(col)
    kept = raw.where(v.isNotNull() & ~F.isnan(v) & (v >= lo) & (v <= hi)).select(v.alias("v"))
    stats = kept.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s")).first()
    n, s = int(stats["n"]), stats["s"]
    spark = raw.sparkSession
    if n < 2 or not s:
        return spark.range(lo, hi + 1).select(F.col("id").cast("double").alias("x"), F.lit(None).cast("double").alias("density"))
    h = s * n ** (-0.2)
    counts = kept.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    x = F.col("x")
    terms = counts.select("c", "v", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("_x")).withColumn(
        "x", F.col("_x").cast("double"))
    kernel = F.col("c") * F.exp(-F.pow((x - F.col("v")) / h, 2) / 2)
    norm = n * h * math.sqrt(2 * math.pi)
    return terms.groupBy("x").agg((F.sum(kernel) / norm).alias("density"))


def monthly_delay(raw: DataFrame) -> DataFrame:
    d = _clean(F.col("ARR_DELAY"))
    return (raw.where(F.col("FL_DATE").isNotNull() & d.isNotNull())
            .groupBy(F.year("FL_DATE").alias("year"), F.month("FL_DATE").alias("month"))
            .agg(F.count(F.lit(1)).alias("flights"), F.avg(d).alias("avg_arrival_delay")))


CORRELATION_COLUMNS = ["DEP_DELAY", "ARR_DELAY", "TAXI_OUT", "TAXI_IN", "AIR_TIME", "CRS_ELAPSED_TIME",
                       "DISTANCE", "year", "month"]
CENTRING_ROWS = 1000


def correlation_matrix(raw: DataFrame, cols=None) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, in one scan.

    Rows are grouped by which columns they carry (a bit mask, at most 2^k
    groups, in practice a handful), keeping per group the count, each column's
    sum and every square and cross product: plain sums that combine map-side.
    A pair's statistics are the sums over the groups carrying both columns;
    that bounded summary (at most 2^k rows) is combined on the driver.  Values are
    taken relative to the mean of a few rows first: with numbers near zero, the
    sums of squares keep their digits.
    """
    cols = list(cols or CORRELATION_COLUMNS)
    base = raw.withColumns({"year": F.year("FL_DATE").cast("double"), "month": F.month("FL_DATE").cast("double")})
    known = [_clean(F.col(c).cast("double")) for c in cols]
    middle = base.limit(CENTRING_ROWS).agg(*[F.avg(v) for v in known]).first()
    vals = [v - F.lit(m or 0.0) for v, m in zip(known, middle, strict=True)]
    mask = sum((F.when(v.isNotNull(), 1 << i).otherwise(0) for i, v in enumerate(vals)), F.lit(0))
    x = [F.coalesce(v, F.lit(0.0)) for v in vals]
    k = len(cols)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    groups = base.groupBy(mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(x[i]).alias(f"s{i}") for i in range(k)],
        *[F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in pairs],
        *[F.min(v).alias(f"lo{i}") for i, v in enumerate(vals)], *[F.max(v).alias(f"hi{i}") for i, v in enumerate(vals)])

    summary = groups.collect()
    out = []
    for i, j in pairs:
        n = sa = sb = saa = sbb = sab = 0.0
        for g in summary:
            if g["mask"] & (1 << i) and g["mask"] & (1 << j):
                n += g["n"]
                sa, sb = sa + g[f"s{i}"], sb + g[f"s{j}"]
                saa, sbb, sab = saa + g[f"p{i}_{i}"], sbb + g[f"p{j}_{j}"], sab + g[f"p{i}_{j}"]
        r = None
        both = [g for g in summary if g["mask"] & (1 << i) and g["mask"] & (1 << j)]
        # Sums of very many equal values leave a little variance by rounding; their range has none.
        if n >= 2 and all(min(g[f"lo{c}"] for g in both) < max(g[f"hi{c}"] for g in both) for c in (i, j)):
            va, vb = saa - sa * sa / n, sbb - sb * sb / n
            if va > 0 and vb > 0:
                r = max(-1.0, min(1.0, (sab - sa * sb / n) / math.sqrt(va * vb)))
        for a, b in {(i, j), (j, i)}:
            out.append((cols[a], cols[b], int(n), r))
    return raw.sparkSession.createDataFrame(out, "col_a string, col_b string, n bigint, r double")


MATRIX_FEATURES = [f"f{i:02d}" for i in range(1, 21)]


def matrix_profile(matrix: DataFrame, features=MATRIX_FEATURES, target: str = "target") -> DataFrame:
    """Per split: rows, width, NaN-or-NULL cells among features and target, positive rate, pass flag."""
    def bad(c):
        return F.col(c).isNull() | F.isnan(c)

    nan_cells = sum((F.when(bad(c), 1).otherwise(0) for c in features), F.lit(0))
    t = F.col(target)
    g = matrix.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(nan_cells).cast("long").alias("nan_features"),
        F.count_if(bad(target)).alias("nan_target"), F.avg(F.when(~bad(target), t)).alias("positive_rate"))
    return g.select("split", "n_rows", F.lit(len(features)).cast("int").alias("n_features"),
                    F.coalesce("nan_features", F.lit(0)).cast("long").alias("nan_features"), "nan_target",
                    "positive_rate", ((F.col("nan_features") + F.col("nan_target")) == 0).alias("passed"))


_FAMILIES = {"integer": "int", "long": "int", "short": "int", "byte": "int", "boolean": "int",
             "float": "float", "double": "float"}


def _family(dt: T.DataType) -> str:
    return _FAMILIES.get(dt.typeName(), dt.typeName())


def schema_report(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Contract check: status per column, types, values failing the cast, and the overall pass flag."""
    spark: SparkSession = df.sparkSession
    actual = {f.name.upper(): f for f in df.schema.fields}
    expected = {f.name.upper(): f for f in contract.fields}
    names = list(expected) + [n for n in actual if n not in expected]
    rows, checks = [], []
    for name in names:
        e, a = expected.get(name), actual.get(name)
        if e is None:
            status = "extra"
        elif a is None:
            status = "missing"
        elif _family(e.dataType) != _family(a.dataType):
            status = "mismatch"
        else:
            status = "ok"
        rows.append((name, status, e.dataType.simpleString() if e else None, a.dataType.simpleString() if a else None))
        if e is not None and a is not None:
            c = F.col(f"`{a.name}`")
            checks.append(F.count_if(c.isNotNull() & c.try_cast(e.dataType).isNull()).alias(name))
    passed = not any(s in ("missing", "mismatch") for _, s, _, _ in rows)
    meta = spark.createDataFrame(rows, "column_name string, status string, expected_type string, actual_type string")
    if checks:
        counts = df.agg(*checks)
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").cast("long").alias("uncastable"))
            for n in counts.columns])))
        meta = meta.join(stacked, "column_name", "left")
    else:
        meta = meta.withColumn("uncastable", F.lit(None).cast("long"))
    return meta.select("column_name", "status", "expected_type", "actual_type",
                       F.coalesce("uncastable", F.lit(0)).cast("long").alias("uncastable"),
                       F.lit(passed).alias("passed"))


def schema_passes(df: DataFrame, contract: T.StructType) -> tuple[bool, list[str]]:
    """Metadata-only check: missing or mistyped columns fail, extra columns only warn."""
    actual = {f.name.upper(): f for f in df.schema.fields}
    problems, warnings = [], []
    for f in contract.fields:
        a = actual.get(f.name.upper())
        if a is None:
            problems.append(f"missing {f.name}")
        elif _family(a.dataType) != _family(f.dataType):
            problems.append(f"mismatch {f.name}")
    names = {f.name.upper() for f in contract.fields}
    warnings = [f"extra {n}" for n in actual if n not in names]
    return not problems, problems + warnings


def feature_readiness(gold: DataFrame, required) -> DataFrame:
    """Per required feature: present, missing (NULL or NaN) count and readiness."""
    spark = gold.sparkSession
    fields = {f.name: f for f in gold.schema.fields}
    present = [c for c in required if c in fields]
    counts = {}
    if present:
        row = gold.agg(*[F.count_if(_missing(fields[c])).alias(c) for c in present]).first()
        counts = row.asDict()
    rows = [(c, c in fields, counts.get(c)) for c in required]
    out = spark.createDataFrame(rows, "feature string, present boolean, missing bigint")
    return out.withColumn("ready", F.col("present") & (F.coalesce("missing", F.lit(1)) == 0))


DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")


def delay_cause_breakdown(raw: DataFrame) -> DataFrame:
    """Minutes, flights and share of delay per airline and cause; five rows for every airline."""
    minutes = {c: F.when(~F.isnan(f"DELAY_DUE_{c.upper()}"), F.col(f"DELAY_DUE_{c.upper()}")) for c in DELAY_CAUSES}
    sums = raw.groupBy(clean_code(F.col("AIRLINE_CODE")).alias("airline_code")).agg(
        *[F.struct(F.lit(c).alias("cause"), F.count_if(m > 0).alias("delayed_flights"), F.coalesce(F.sum(m), F.lit(0.0)).alias("total_minutes")).alias(c)
          for c, m in minutes.items()])
    total = sum((F.col(f"{c}.total_minutes") for c in DELAY_CAUSES), F.lit(0.0))
    rows = sums.select("airline_code", total.alias("total"), F.inline(F.array(*DELAY_CAUSES)))
    return rows.select("airline_code", "cause", "delayed_flights", "total_minutes",
                       F.try_divide("total_minutes", "delayed_flights").alias("mean_minutes"), F.try_divide("total_minutes", "total").alias("share_of_minutes"))
