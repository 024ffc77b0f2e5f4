"""Distributed summary statistics: quantiles, histograms, box plots, densities,
correlations and null profiles.

Everything is a grouped aggregate with map-side combining; per-group results
are small.  Exact quantiles count and rank the values in buckets; the ``approx_*``
variants take a single pass with ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative rank accuracy of approximate quantiles: rank error <= n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000
QUANTILE_BUCKETS = 256
STEP = 16  # a search among ascending edges looks at every 16th, then at those between two of them


def long_measures(df: DataFrame, measures: Sequence[str], keep: Sequence[str] = (),
                  name: str = "measure", value: str = "x") -> DataFrame:
    """Unpivot ``measures`` into (measure, x) rows, keeping the ``keep`` columns."""
    pairs = F.array(*[F.struct(F.lit(m).alias(name), F.col(m).cast("double").alias(value))
                      for m in measures])
    return df.select(*keep, F.inline(pairs))


def edges_below(x: F.Column, edges: str, coarse: str) -> F.Column:
    """How many of the ascending ``edges`` are less than ``x``; ``coarse`` holds every ``STEP``-th of them."""
    def below(some):
        return F.size(F.filter(some, lambda e: e < x))

    passed = below(coarse) * STEP
    return passed + below(F.slice(edges, passed + 1, STEP))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, qs: Sequence[float],
                    buckets: int = QUANTILE_BUCKETS) -> DataFrame:
    """Linear interpolation between order statistics, per group: (groups..., _q in ``qs`` order).

    For few groups of any size.  Values are counted and cut into buckets of similar
    weight; bucket totals tell where each wanted rank lies, and only the values of
    those buckets are ordered.  No task sees all values of a group.  Nulls are
    ignored; a group without values, or with a null key, has no row.
    """
    keys, x = list(group_cols), F.col("_x")
    values = df.select(*keys, F.col(value_col).cast("double").alias("_x")).filter(x.isNotNull())
    levels = [i / buckets for i in range(1, buckets)]
    edges = (values.groupBy(*keys).agg(F.array_distinct(F.percentile_approx("_x", levels, APPROX_ACCURACY)).alias("_edges"))
                   .withColumn("_coarse", F.filter("_edges", lambda e, i: i % STEP == STEP - 1)))
    counts = (values.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))
                    .join(F.broadcast(edges), keys)  # one row per group
                    .withColumn("_b", edges_below(x, "_edges", "_coarse")).drop("_edges", "_coarse"))

    whole = Window.partitionBy(*keys)
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = F.col("_total") - 1
    ranks = F.array_distinct(F.array(*[r(last * F.lit(float(q))) for q in qs for r in (F.floor, F.ceil)]))
    inside = lambda start, size: lambda r: (r >= start) & (r < start + size)
    wanted = (counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_n"))
                    .withColumns({"_before": before, "_total": F.sum("_n").over(whole)})
                    .withColumn("_ranks", F.filter(ranks, inside(F.col("_before"), F.col("_n"))))
                    .filter(F.size("_ranks") > 0).drop("_n"))

    running = Window.partitionBy(*keys, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    found = (counts.join(F.broadcast(wanted), [*keys, "_b"])  # at most two buckets per quantile and group
                   .withColumn("_start", F.col("_before") + F.sum("_c").over(running) - F.col("_c"))
                   .select(*keys, "_x", "_total", F.explode(F.filter("_ranks", inside(F.col("_start"), F.col("_c")))).alias("_rank"))
                   .groupBy(*keys).agg(F.first("_total").alias("_total"),
                                       F.map_from_entries(F.collect_list(F.struct("_rank", "_x"))).alias("_at")))

    def interpolated(q: float) -> F.Column:
        place = last * F.lit(float(q))
        low, high = F.col("_at")[F.floor(place)], F.col("_at")[F.ceil(place)]
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return found.select(*keys, F.array(*[interpolated(q) for q in qs]).alias("_q"))


def approx_quantiles(col: str, qs: Sequence[float], accuracy: int = APPROX_ACCURACY) -> F.Column:
    """Values present in the data whose rank is within n / accuracy of each quantile's."""
    return F.percentile_approx(F.col(col), [float(q) for q in qs], accuracy)


def equal_width_histogram(df: DataFrame, measure_col: str, value_col: str, bins: dict[str, int],
                          group_cols: Sequence[str] = (), count_name: str = "count") -> DataFrame:
    """Equal-width bins over each measure's [min, max], empty bins included.

    ``df`` is long: one row per (groups..., measure, value).  Edges are shared by
    all groups of a measure.  Bin b (1-based) holds lower <= x < upper, the
    maximum going to the last bin; with min = max everything is in bin 1.
    """
    nbins = F.create_map(*[x for m, b in bins.items() for x in (F.lit(m), F.lit(b))])
    ranges = (df.groupBy(measure_col)
                .agg(F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi"))
                .withColumn("_bins", nbins[F.col(measure_col)])
                .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_bins")))
    ranges = F.broadcast(ranges)  # one row per measure
    x, lower_edge = F.col(value_col), lambda b: F.col("_lo") + (b - 1) * F.col("_w")
    near = F.least(F.floor((x - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.col("_bins"))
    # the quotient may be rounded over an edge: the edges as reported decide
    settled = (F.when(x < lower_edge(near), near - 1)
                .when((near < F.col("_bins")) & (x >= lower_edge(near + 1)), near + 1).otherwise(near))
    binned = (df.filter(x.isNotNull()).join(ranges, measure_col)
                .withColumn("bin", F.when(F.col("_w") > 0, settled).otherwise(1))
                .groupBy(*group_cols, measure_col, "bin").agg(F.count(F.lit(1)).alias(count_name)))
    groups = df.select(*group_cols, measure_col).distinct()
    frame = (groups.join(ranges, measure_col)
                   .withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("_bins"))))
                   .withColumn("lower", F.when(F.col("_w") > 0, lower_edge(F.col("bin")))
                               .otherwise(F.col("_lo")))
                   .withColumn("upper", F.when(F.col("bin") == F.col("_bins"), F.col("_hi"))
                               .when(F.col("_w") > 0, lower_edge(F.col("bin") + 1))
                               .otherwise(F.col("_hi"))))
    return (frame.join(binned, [*group_cols, measure_col, "bin"], "left")
                 .select(*group_cols, measure_col, F.col("bin").cast("int"),
                         F.col("lower").cast("double"), F.col("upper").cast("double"),
                         F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def box_stats(df: DataFrame, group_cols: Sequence[str], value_col: str = "x") -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per group."""
    q = (df.groupBy(*group_cols).agg(F.count(value_col).alias("n"))
           .join(exact_quantiles(df, group_cols, value_col, [0.25, 0.5, 0.75]), list(group_cols), "left")
           .select(*group_cols, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                   F.col("_q")[2].alias("q3")))
    fences = q.withColumns({"_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                            "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    x = F.col(value_col)
    whiskers = (df.join(F.broadcast(fences.select(*group_cols, "_lo", "_hi")), list(group_cols))
                  .groupBy(*group_cols)
                  .agg(F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
                       F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
                       F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("outliers")))
    return q.join(whiskers, list(group_cols))


def gaussian_density(df: DataFrame, group_cols: Sequence[str], value_col: str = "x",
                     points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth h = sample sd * n^(-1/5); the grid runs from min - 3h to max + 3h.
    Groups with fewer than two values or no spread are skipped.  Values are
    first collapsed to (value, count), and each distinct value adds its
    weighted kernel to every grid point inside a single aggregation stage.
    """
    stats = (df.groupBy(*group_cols)
               .agg(F.count(value_col).alias("_n"), F.stddev_samp(value_col).alias("_sd"),
                    F.min(value_col).alias("_min"), F.max(value_col).alias("_max"))
               .filter((F.col("_n") >= 2) & (F.col("_sd") > 0))
               .withColumn("bandwidth", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
               .withColumn("_start", F.col("_min") - 3 * F.col("bandwidth"))
               .withColumn("_step", (F.col("_max") + 3 * F.col("bandwidth") - F.col("_start"))
                           / F.lit(points - 1)))
    distinct = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    grid = F.broadcast(stats.withColumn("point_no", F.explode(F.sequence(F.lit(1), F.lit(points))))
                       .withColumn("px", F.col("_start") + (F.col("point_no") - 1) * F.col("_step")))
    h = F.col("bandwidth")
    z = (F.col("px") - F.col(value_col)) / h
    kernel = F.exp(-z * z / 2) / (h * F.lit((2 * 3.141592653589793) ** 0.5))
    return (distinct.join(grid, list(group_cols))
                    .groupBy(*group_cols, "point_no", "px", "bandwidth")
                    .agg((F.sum(kernel * F.col("_c")) / F.first("_n")).alias("density"))
                    .select(*group_cols, F.col("point_no").cast("int"), F.col("px").alias("x"),
                            "density", "bandwidth"))


def pearson_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair, names in code-point order.

    One pass computes all sample covariances and deviations; a constant
    column has no correlation (null).
    """
    cols = sorted(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    sd = {c: F.stddev_samp(F.col(c).cast("double")) for c in cols}
    aggs = [F.try_divide(F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")),
                         sd[a] * sd[b]).alias(f"{a}|{b}") for a, b in pairs]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                              F.col(f"`{a}|{b}`").alias("correlation")) for a, b in pairs])
    return wide.select(F.inline(rows)).withColumn(
        "correlation",
        F.when(F.isnan("correlation"), None).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                                                                   F.col("correlation")))))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: type name, null count and non-null count, plus the row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}")
                                                  for i, c in enumerate(df.columns)]
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_n{i}").alias("null_count"),
                              (F.col("_rows") - F.col(f"_n{i}")).alias("non_null_count"),
                              F.col("_rows").alias("row_count"))
                     for i, f in enumerate(df.schema.fields)])
    return df.agg(*aggs).select(F.inline(rows))
