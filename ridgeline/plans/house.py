"""House price index jobs.

The raw input is the monthly regional house price index as read from a CSV
file with a header: every column is text.  ``typed_house_rows`` turns it into
the typed catalog layout; every other job starts from that projection, so
Catalyst prunes the scan down to the handful of columns each job uses.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.parsing import parse_day_first_date, parse_number
from ridgeline.operators.relational import join_small_side, multiset_difference
from ridgeline.session import fresh_path, read_table
from ridgeline.sources import warehouse

log = logging.getLogger(__name__)

# Property and buyer groups of the index, in the order of the published layout.
HOUSE_GROUPS = ("Detached", "SemiDetached", "Terraced", "Flat", "Cash", "Mortgage",
                "FTB", "FOO", "New", "Old")
# Groups that also publish a sales volume column.
VOLUME_GROUPS = ("Cash", "Mortgage", "New", "Old")

_GROUP_WORDS = {"Detached": "detached homes", "SemiDetached": "semi-detached homes",
                "Terraced": "terraced homes", "Flat": "flats", "Cash": "cash purchases",
                "Mortgage": "mortgage purchases", "FTB": "first-time buyers",
                "FOO": "former owner-occupiers", "New": "new builds", "Old": "existing homes"}


def house_layout(with_volumes: bool = False) -> list[tuple[str, str, str]]:
    """(output column, input column, comment) for the typed table.

    Without volumes this is the 50-column catalog table; with them, the
    54-column table that also holds the four group sales volumes.
    """
    cols = [
        ("Datetaken", "Date", "First day of the month the figures describe"),
        ("RegionName", "RegionName", "Region name as published"),
        ("AreaCode", "AreaCode", "Statistical area code of the region"),
        ("AveragePrice", "AveragePrice", "Average price of all homes"),
        ("Index", "Index", "Price index, January 2015 = 100"),
        ("IndexSA", "IndexSA", "Seasonally adjusted price index"),
        ("oneMonthPercentChange", "Change1m", "Percent change of the average price over one month"),
        ("twelveMonthPercentChange", "Change12m", "Percent change of the average price over twelve months"),
        ("AveragePriceSA", "AveragePriceSA", "Seasonally adjusted average price"),
        ("SalesVolume", "SalesVolume", "Number of sales"),
    ]
    for g in HOUSE_GROUPS:
        words = _GROUP_WORDS[g]
        cols += [
            (f"{g}Price", f"{g}Price", f"Average price, {words}"),
            (f"{g}Index", f"{g}Index", f"Price index, {words}"),
            (f"{g}1mPercentChange", f"{g}Change1m", f"One-month percent change, {words}"),
            (f"{g}12mPercentChange", f"{g}Change12m", f"Twelve-month percent change, {words}"),
        ]
        if with_volumes and g in VOLUME_GROUPS:
            cols.append((f"{g}SalesVolume", f"{g}SalesVolume", f"Number of sales, {words}"))
    return cols


RAW_HOUSE_COLUMNS = [src for _, src, _ in house_layout(with_volumes=True)]
TEXT_COLUMNS = ("RegionName", "AreaCode")


def typed_house_rows(raw: DataFrame, with_volumes: bool = False,
                     with_comments: bool = False) -> DataFrame:
    """One select that types every column by rule: a date, two texts, doubles."""
    out = []
    for name, src, comment in house_layout(with_volumes):
        if name == "Datetaken":
            c = parse_day_first_date(src)
        elif name in TEXT_COLUMNS:
            c = F.col(src)
        else:
            c = parse_number(src)
        out.append(c.alias(name, metadata={"comment": comment}) if with_comments else c.alias(name))
    return raw.select(*out)


# ---------------------------------------------------------------- loads

def load_typed_table(raw: DataFrame, target: str, with_volumes: bool = False,
                     fmt: str = "parquet", compression: str = "snappy",
                     errors_target: str | None = None) -> tuple[DataFrame, int]:
    """Type the raw rows and overwrite ``target``; refuse an empty input.

    Column comments travel as column metadata in the written schema.  With
    ``errors_target`` the values that failed to parse are written there too.
    Returns the table read back and its row count.
    """
    if raw.isEmpty():
        raise ValueError("house price input is empty; nothing was written")
    typed = typed_house_rows(raw, with_volumes=with_volumes, with_comments=True)
    typed.write.mode("overwrite").format(fmt).option("compression", compression).save(target)
    if errors_target:
        parse_failures(raw).write.mode("overwrite").format(fmt).save(errors_target)
    stored = raw.sparkSession.read.format(fmt).load(target)
    rows = stored.count()
    log.info("loaded %d house price rows into %s", rows, target)
    return stored, rows


def read_positional_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless, quoted CSV of the 54-column layout, read by field position."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType())
                           for i in range(len(RAW_HOUSE_COLUMNS))])
    raw = (spark.read.schema(schema)
           .option("header", "false").option("quote", '"').option("escape", "\\")
           .option("lineSep", "\n").option("mode", "PERMISSIVE")
           .csv(path))
    return raw.toDF(*RAW_HOUSE_COLUMNS)


def load_positional_table(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load the headerless CSV into the 54-column table, replacing it."""
    stored, _ = load_typed_table(read_positional_csv(spark, path), target, with_volumes=True)
    return stored


# ---------------------------------------------------------------- yearly figures

AVERAGED = (("AVGPricePerYear", "AveragePrice"), ("AVGFlatPricePerYear", "FlatPrice"),
            ("AVGTerracedPricePerYear", "TerracedPrice"),
            ("AVGSemiDetachedPricePerYear", "SemiDetachedPrice"),
            ("AVGDetachedPricePerYear", "DetachedPrice"))


def yearly_region_averages(typed: DataFrame) -> DataFrame:
    """Per (year, region) the unweighted means of five prices, rounded half-up.

    A plain grouped aggregate: Spark pre-aggregates on the map side, so each
    (year, region) shuffles one partial row per task whatever its size.
    """
    return (typed
            .groupBy(F.year("Datetaken").alias("year"), F.col("RegionName").alias("regionname"))
            .agg(*[F.round(F.avg(src), 0).alias(name) for name, src in AVERAGED]))


def rows_with_year_average(typed: DataFrame) -> DataFrame:
    """Every row beside the unrounded mean price of its (year, region).

    The means are a pre-aggregated table with one row per (year, region),
    joined back NULL-safely (NULL keys form their own group).  It is
    broadcast after a size check, so the rows themselves are never shuffled
    and a region holding most of the data never lands in one task.
    """
    rows = typed.select("Datetaken", "RegionName", "AveragePrice",
                        F.year("Datetaken").alias("year"))
    means = rows.groupBy(F.col("year").alias("_y"), F.col("RegionName").alias("_r")).agg(
        F.avg("AveragePrice").alias("year_region_avg"))
    on = F.col("year").eqNullSafe(F.col("_y")) & F.col("RegionName").eqNullSafe(F.col("_r"))
    joined = join_small_side(rows, means, on, how="left", derived=True)
    return joined.select("Datetaken", "RegionName", "AveragePrice", "year", "year_region_avg")


def year_on_year_change(yearly: DataFrame) -> DataFrame:
    """Percent change of each region's yearly average against the year before.

    Years are not bridged: with the previous year missing the change is NULL.
    """
    w = Window.partitionBy("regionname").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.lag("AVGPricePerYear").over(w)
    pct = F.when((prev_year == F.col("year") - 1) & (prev != 0),
                 F.lit(100.0) * (F.col("AVGPricePerYear") - prev) / prev)
    return (yearly.where(F.col("year").isNotNull() & F.col("regionname").isNotNull())
            .select("year", "regionname", "AVGPricePerYear", pct.alias("pct_change")))


def yearly_volumes(typed: DataFrame) -> DataFrame:
    """Yearly sales volume per region with its change on the year before.

    Months with no stated volume are skipped; ``months`` counts those that
    have one, so partial years are visible.
    """
    yearly = (typed.where(F.col("Datetaken").isNotNull() & F.col("RegionName").isNotNull())
              .groupBy(F.year("Datetaken").alias("year"), F.col("RegionName").alias("regionname"))
              .agg(F.sum("SalesVolume").alias("sales"), F.count("SalesVolume").alias("months")))
    w = Window.partitionBy("regionname").orderBy("year")
    prev_year, prev = F.lag("year").over(w), F.lag("sales").over(w)
    pct = F.when((prev_year == F.col("year") - 1) & (prev != 0),
                 F.lit(100.0) * (F.col("sales") - prev) / prev)
    return yearly.select("year", "regionname", "sales", "months", pct.alias("pct_change"))


def yearly_group_volumes(typed54: DataFrame) -> DataFrame:
    """Yearly sales volume per region and buyer or property group, with the yearly change.

    The four groups that publish volumes are stacked into one column in a
    single projection, then summed per (year, region, group).
    """
    stacked = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grp"), F.col(f"{g}SalesVolume").alias("vol"))
        for g in VOLUME_GROUPS]))
    rows = (typed54.where(F.col("Datetaken").isNotNull() & F.col("RegionName").isNotNull())
            .select(F.year("Datetaken").alias("year"), F.col("RegionName").alias("regionname"),
                    stacked.alias("_s"))
            .select("year", "regionname", F.col("_s.grp").alias("group"),
                    F.col("_s.vol").alias("vol")))
    yearly = rows.groupBy("year", "regionname", "group").agg(
        F.sum("vol").alias("sales"), F.count("vol").alias("months"))
    w = Window.partitionBy("regionname", "group").orderBy("year")
    prev_year, prev = F.lag("year").over(w), F.lag("sales").over(w)
    pct = F.when((prev_year == F.col("year") - 1) & (prev != 0),
                 F.lit(100.0) * (F.col("sales") - prev) / prev)
    return yearly.select("year", "regionname", "group", "sales", "months", pct.alias("pct_change"))


def top_regions(yearly: DataFrame, k: int = 10) -> DataFrame:
    """The k regions with the highest yearly average price in each year.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so only k rows per year and task move.
    """
    w = Window.partitionBy("year").orderBy(F.desc("AVGPricePerYear"), F.asc("regionname"))
    ranked = (yearly.where(F.col("year").isNotNull() & F.col("regionname").isNotNull()
                           & F.col("AVGPricePerYear").isNotNull())
              .withColumn("rank", F.row_number().over(w)))
    return ranked.where(F.col("rank") <= k).select("year", "rank", "regionname", "AVGPricePerYear")


def region_quota(typed_with_raw: DataFrame, region_a: str, region_b: str,
                 total: int = 200) -> DataFrame:
    """The first ``total // 2`` rows of each of two regions in date order."""
    quota = total // 2
    w = Window.partitionBy("RegionName").orderBy(
        F.asc_nulls_last("Datetaken"), F.asc_nulls_last("Date"),
        F.asc_nulls_last("AveragePriceText"), F.asc_nulls_last("AreaCode"))
    picked = (typed_with_raw.where(F.col("RegionName").isin(region_a, region_b))
              .withColumn("rank", F.row_number().over(w)))
    return picked.where(F.col("rank") <= quota).select(
        "Datetaken", "RegionName", "AreaCode", "AveragePrice", "rank")


SUMMARY_COLUMNS = (["Datetaken", "RegionName", "AreaCode", "AveragePrice", "Index", "SalesVolume"]
                   + [c for g in HOUSE_GROUPS for c in (f"{g}Price", f"{g}Index")
                      if c != "NewPrice"])


def region_summary(typed: DataFrame, region: str) -> DataFrame:
    """The 25 summary columns of one region's rows; NULL values are kept."""
    return typed.where(F.col("RegionName") == F.lit(region)).select(*SUMMARY_COLUMNS)


# ---------------------------------------------------------------- consistency checks

def single_row_months(raw: DataFrame) -> DataFrame:
    """Distinct typed rows, keeping only months held by exactly one distinct row."""
    typed = typed_house_rows(raw.distinct())
    counts = Window.partitionBy("AreaCode", "Datetaken")
    return (typed.where(F.col("Datetaken").isNotNull())
            .withColumn("_n", F.count(F.lit(1)).over(counts))
            .where(F.col("_n") == 1).drop("_n"))


def stated_change_mismatches(raw: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Stated 1- and 12-month changes that differ from the prices they refer to.

    Each month asks for two earlier prices (one and twelve months back); the
    two lookups are exploded into rows and answered by a single equi-join.
    """
    months = single_row_months(raw).select("AreaCode", "Datetaken", "AveragePrice",
                                           "oneMonthPercentChange", "twelveMonthPercentChange")
    prices = months.select(F.col("AreaCode").alias("_a"), F.col("Datetaken").alias("_d"),
                           F.col("AveragePrice").alias("_p"))
    lookups = months.select(
        "AreaCode", "Datetaken", "AveragePrice",
        F.explode(F.array(
            F.struct(F.lit("1m").alias("which"), F.add_months("Datetaken", -1).alias("back"),
                     F.col("oneMonthPercentChange").alias("stated")),
            F.struct(F.lit("12m").alias("which"), F.add_months("Datetaken", -12).alias("back"),
                     F.col("twelveMonthPercentChange").alias("stated")))).alias("_l"))
    lookups = lookups.select("AreaCode", "Datetaken", "AveragePrice", "_l.*").where(
        F.col("stated").isNotNull())
    joined = lookups.join(prices, (F.col("AreaCode") == F.col("_a")) & (F.col("back") == F.col("_d")))
    computed = F.when(F.col("_p") != 0,
                      F.lit(100.0) * (F.col("AveragePrice") - F.col("_p")) / F.col("_p"))
    out = joined.select("AreaCode", "Datetaken", "which", "stated", computed.alias("computed"))
    return out.where(F.col("computed").isNotNull()
                     & (F.abs(F.col("stated") - F.col("computed")) > tolerance))


def chained_index(raw: DataFrame) -> DataFrame:
    """Each region's index rebuilt by chaining its stated monthly changes.

    A chain restarts at a month's published index after a missing month, a
    missing change, or a month whose chained value is NULL.  Within one
    unbroken run the chained value of a month is the run's first non-NULL
    index times the product of the later months' factors, multiplied in date
    order exactly as the recurrence does.  Runs are bounded by the calendar,
    so the ordered factor list per row stays small.
    """
    months = single_row_months(raw).select(
        "AreaCode", "Datetaken", "Index", F.col("oneMonthPercentChange").alias("c"))
    by_area = Window.partitionBy("AreaCode").orderBy("Datetaken")
    prev = F.lag("Datetaken").over(by_area)
    brk = (prev.isNull() | (prev != F.add_months(F.col("Datetaken"), -1)) | F.col("c").isNull())
    runs = (months.withColumn("_brk", brk.cast("int"))
            .withColumn("_run", F.sum("_brk").over(by_area.rowsBetween(Window.unboundedPreceding, 0))))
    in_run = Window.partitionBy("AreaCode", "_run").orderBy("Datetaken")
    first_indexed = F.min(F.when(F.col("Index").isNotNull(), F.col("Datetaken"))).over(
        Window.partitionBy("AreaCode", "_run"))
    start_index = F.first(F.when(F.col("Datetaken") == F.col("_f"), F.col("Index")),
                          ignorenulls=True).over(Window.partitionBy("AreaCode", "_run"))
    factor = F.when(F.col("Datetaken") > F.col("_f"), F.lit(1.0) + F.col("c") / F.lit(100.0))
    staged = (runs.withColumn("_f", first_indexed)
              .withColumn("_start", start_index)
              .withColumn("_factors", F.collect_list(factor).over(
                  in_run.rowsBetween(Window.unboundedPreceding, 0))))
    chained = F.when(F.col("Datetaken") >= F.col("_f"),
                     F.aggregate("_factors", F.col("_start"), lambda acc, x: acc * x))
    return staged.select("AreaCode", "Datetaken", "Index", chained.alias("chained"))


def price_trend_fit(raw: DataFrame, min_rows: int = 24) -> DataFrame:
    """Least-squares growth rate of each region's log average price.

    The fit is a handful of algebraic aggregates (Spark's ``regr_*``), so it
    combines partial results across tasks without gathering a region's rows.
    """
    typed = typed_house_rows(raw.distinct())
    t = ((F.year("Datetaken") - 1995) * 12 + F.month("Datetaken") - 1).cast("double")
    y = F.log(F.col("AveragePrice"))
    pts = (typed.where(F.col("Datetaken").isNotNull() & F.col("RegionName").isNotNull()
                       & (F.col("AveragePrice") > 0))
           .select("RegionName", t.alias("t"), y.alias("y")))
    fit = pts.groupBy("RegionName").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("y", "t").alias("_b"),
        F.regr_r2("y", "t").alias("_r2"), F.min("y").alias("_lo"), F.max("y").alias("_hi"))
    return (fit.where(F.col("n") >= min_rows)
            .select("RegionName", "n", (F.exp(F.col("_b") * 12) - 1).alias("annual_growth"),
                    F.when(F.col("_lo") != F.col("_hi"), F.col("_r2")).alias("r2")))


def parse_failures(raw: DataFrame) -> DataFrame:
    """One row per (row, column) whose non-blank text does not parse.

    The failing cells are filtered inside an array before exploding, so rows
    without errors never fan out.
    """
    cells = []
    for _, src, _ in house_layout(with_volumes=True):
        if src in TEXT_COLUMNS:
            continue
        parsed = parse_day_first_date(src) if src == "Date" else parse_number(src)
        bad = F.col(src).isNotNull() & (F.trim(F.col(src)) != "") & parsed.isNull()
        cells.append(F.struct(F.lit(src).alias("column"), F.col(src).alias("value"),
                              bad.alias("bad")))
    failing = F.filter(F.array(*cells), lambda s: s.getField("bad"))
    return (raw.select("AreaCode", "Date", F.explode(failing).alias("_e"))
            .select("AreaCode", "Date", "_e.column", "_e.value"))


# ---------------------------------------------------------------- clustering

def region_profiles(yearly: DataFrame) -> DataFrame:
    """Per region: mean log price level, trend slope per year and volatility."""
    w = Window.partitionBy("regionname").orderBy("year")
    growth = F.log(F.col("AVGPricePerYear")) - F.log(F.lag("AVGPricePerYear").over(w))
    steps = (yearly.where(F.col("regionname").isNotNull() & F.col("year").isNotNull()
                          & (F.col("AVGPricePerYear") > 0))
             .withColumn("_g", F.when(F.lag("year").over(w) == F.col("year") - 1, growth)))
    return steps.groupBy("regionname").agg(
        F.avg(F.log("AVGPricePerYear")).alias("level"),
        F.coalesce(F.regr_slope(F.log("AVGPricePerYear"), F.col("year").cast("double")),
                   F.lit(0.0)).alias("trend"),
        F.coalesce(F.stddev_samp("_g"), F.lit(0.0)).alias("volatility"),
        F.count(F.lit(1)).alias("years"))


def cluster_regions(yearly: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of regions by their standardised yearly price profile."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    profiles = region_profiles(yearly)
    n = profiles.count()
    if n == 0:
        return profiles.select("regionname", F.lit(0).alias("cluster"), "level", "trend",
                               "volatility", "years").limit(0)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["level", "trend", "volatility"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="_features", predictionCol="cluster"),
    ])
    model = pipe.fit(profiles)
    return model.transform(profiles).select("regionname", "cluster", "level", "trend",
                                            "volatility", "years")


# ================================================================ jobs over a table folder

def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "house_index_csv")


def yearly_region_avg(spark: SparkSession, base: str) -> DataFrame:
    """Yearly unweighted mean prices per region (overall, flat, terraced, semi, detached)."""
    return yearly_region_averages(typed_house_rows(_raw(spark, base)))


YEARLY_SPARK_SQL = """
SELECT year(Datetaken) AS year, RegionName AS regionname,
       round(avg(AveragePrice), 0) AS AVGPricePerYear,
       round(avg(FlatPrice), 0) AS AVGFlatPricePerYear,
       round(avg(TerracedPrice), 0) AS AVGTerracedPricePerYear,
       round(avg(SemiDetachedPrice), 0) AS AVGSemiDetachedPricePerYear,
       round(avg(DetachedPrice), 0) AS AVGDetachedPricePerYear
FROM {prices}
GROUP BY year(Datetaken), RegionName
"""


def yearly_region_avg_sql(spark: SparkSession, base: str) -> DataFrame:
    """The yearly averages written in Spark SQL over the typed rows as a named view."""
    return spark.sql(YEARLY_SPARK_SQL, prices=typed_house_rows(_raw(spark, base)))


def yearly_region_avg_publish(spark: SparkSession, base: str, target: str | None = None,
                              fmt: str = "parquet") -> DataFrame:
    """Compute the yearly averages, overwrite the warehouse table, verify, return it."""
    started = time.strftime("%d/%m/%Y %H:%M:%S", time.gmtime())
    log.info("yearly average publish started at %s", started)
    computed = yearly_region_avg(spark, base)
    target = target or fresh_path(spark, "yearly_region_avg")
    warehouse.write(computed, target, mode="overwrite", fmt=fmt)
    stored = warehouse.read(spark, target, fmt=fmt)
    diff = multiset_difference(computed, stored)
    bad = diff.where(F.col("expected") != F.col("stored")).limit(1).collect()
    if bad:
        raise RuntimeError(f"stored yearly averages differ from the computed rows: {bad[0]}")
    log.info("yearly average publish ended at %s",
             time.strftime("%d/%m/%Y %H:%M:%S", time.gmtime()))
    return stored


def yearly_pct_change(spark: SparkSession, base: str) -> DataFrame:
    """Year-on-year percent change of each region's yearly average price."""
    return year_on_year_change(yearly_region_avg(spark, base))


def top_regions_per_year(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most expensive regions of each year."""
    return top_regions(yearly_region_avg(spark, base), k)


def region_volume_trend(spark: SparkSession, base: str) -> DataFrame:
    """Yearly sales volume per region and its year-on-year change."""
    return yearly_volumes(typed_house_rows(_raw(spark, base)))


def region_group_volume_trend(spark: SparkSession, base: str) -> DataFrame:
    """Yearly cash, mortgage, new-build and existing-home sales per region, with change."""
    return yearly_group_volumes(typed_house_rows(_raw(spark, base), with_volumes=True))


def partition_avg(spark: SparkSession, base: str) -> DataFrame:
    """Every monthly row with the mean average price of its year and region."""
    return rows_with_year_average(typed_house_rows(_raw(spark, base)))


def _two_regions(raw: DataFrame) -> list[str]:
    names = (raw.where(F.col("RegionName").isNotNull()).select("RegionName").distinct()
             .orderBy("RegionName").limit(2).collect())
    return [r[0] for r in names] + [None] * (2 - len(names))


def quota_sample(spark: SparkSession, base: str, region_a: str | None = None,
                 region_b: str | None = None, total: int = 200) -> DataFrame:
    """A fixed quota of rows from each of two regions (by default the first two by name)."""
    raw = _raw(spark, base)
    if region_a is None or region_b is None:
        region_a, region_b = _two_regions(raw)
    rows = raw.select(parse_day_first_date("Date").alias("Datetaken"), "Date", "RegionName",
                      "AreaCode", parse_number("AveragePrice").alias("AveragePrice"),
                      F.col("AveragePrice").alias("AveragePriceText"))
    return region_quota(rows, region_a, region_b, total)


def _first_region(raw: DataFrame) -> str | None:
    return _two_regions(raw)[0]


def region_summary_table(spark: SparkSession, base: str, region: str | None = None,
                         target: str | None = None) -> DataFrame:
    """Write the 25-column summary of one region as its own table, replacing it."""
    raw = _raw(spark, base)
    region = region if region is not None else _first_region(raw)
    summary = region_summary(typed_house_rows(raw), region)
    target = target or fresh_path(spark, "region_summary")
    summary.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def house_change_check(spark: SparkSession, base: str) -> DataFrame:
    """Stated monthly and yearly changes that disagree with the prices."""
    return stated_change_mismatches(_raw(spark, base))


def house_index_chain(spark: SparkSession, base: str) -> DataFrame:
    """Each region's price index rebuilt from its stated monthly changes."""
    return chained_index(_raw(spark, base))


def house_price_trend_fit(spark: SparkSession, base: str) -> DataFrame:
    """Long-run annual growth of each region's average price, with the fit's r2."""
    return price_trend_fit(_raw(spark, base))


def house_parse_errors(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the typed table at ``target`` and write the report of unparsable values beside it.

    An empty input loads nothing and gives an empty report.
    """
    target = target or fresh_path(spark, "house_prices")
    raw, errors = _raw(spark, base), f"{target}_parse_errors"
    if raw.isEmpty():
        parse_failures(raw).write.mode("overwrite").parquet(errors)
    else:
        load_typed_table(raw, target, errors_target=errors)
    return spark.read.parquet(errors)


def house_csv_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the text rows into the typed 50-column table, replacing it."""
    target = target or fresh_path(spark, "house_prices")
    stored, _ = load_typed_table(_raw(spark, base), target)
    return stored


def region_price_clusters(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Clusters of regions with similar yearly price histories."""
    return cluster_regions(yearly_region_avg(spark, base), k=k)


# ================================================================ expected results as DuckDB SQL

def _num_sql(c: str) -> str:
    return f'TRY_CAST(TRIM("{c}") AS DOUBLE)'


_DATE_SQL = "TRY_STRPTIME(TRIM(\"Date\"), '%d/%m/%Y')::DATE"

YEARLY_REGION_AVG_SQL = f"""
SELECT CAST(year({_DATE_SQL}) AS INTEGER) AS year, RegionName AS regionname,
       ROUND(AVG({_num_sql('AveragePrice')})) AS AVGPricePerYear,
       ROUND(AVG({_num_sql('FlatPrice')})) AS AVGFlatPricePerYear,
       ROUND(AVG({_num_sql('TerracedPrice')})) AS AVGTerracedPricePerYear,
       ROUND(AVG({_num_sql('SemiDetachedPrice')})) AS AVGSemiDetachedPricePerYear,
       ROUND(AVG({_num_sql('DetachedPrice')})) AS AVGDetachedPricePerYear
FROM house_index_csv
GROUP BY 1, 2
"""

YEARLY_PCT_CHANGE_SQL = f"""
WITH y AS ({YEARLY_REGION_AVG_SQL})
SELECT a.year, a.regionname, a.AVGPricePerYear,
       CASE WHEN b.AVGPricePerYear <> 0
            THEN 100.0 * (a.AVGPricePerYear - b.AVGPricePerYear) / b.AVGPricePerYear END AS pct_change
FROM y a LEFT JOIN y b ON b.regionname = a.regionname AND b.year = a.year - 1
WHERE a.year IS NOT NULL AND a.regionname IS NOT NULL
"""

TOP_REGIONS_PER_YEAR_SQL = f"""
WITH y AS ({YEARLY_REGION_AVG_SQL}),
r AS (SELECT year, regionname, AVGPricePerYear,
             ROW_NUMBER() OVER (PARTITION BY year ORDER BY AVGPricePerYear DESC, regionname ASC) AS rank
      FROM y WHERE year IS NOT NULL AND regionname IS NOT NULL AND AVGPricePerYear IS NOT NULL)
SELECT year, CAST(rank AS INTEGER) AS rank, regionname, AVGPricePerYear FROM r WHERE rank <= 10
"""

PARTITION_AVG_SQL = f"""
SELECT {_DATE_SQL} AS Datetaken, RegionName, {_num_sql('AveragePrice')} AS AveragePrice,
       CAST(year({_DATE_SQL}) AS INTEGER) AS year,
       AVG({_num_sql('AveragePrice')}) OVER (PARTITION BY year({_DATE_SQL}), RegionName) AS year_region_avg
FROM house_index_csv
"""

_TYPED_SQL = ", ".join(
    [f"{_DATE_SQL} AS Datetaken", "RegionName", "AreaCode"]
    + [f"{_num_sql(src)} AS \"{name}\"" for name, src, _ in house_layout(True)[3:]])

HOUSE_CSV_LOAD_SQL = "SELECT " + ", ".join(
    [f"{_DATE_SQL} AS Datetaken", "RegionName", "AreaCode"]
    + [f"{_num_sql(src)} AS \"{name}\"" for name, src, _ in house_layout(False)[3:]]) \
    + " FROM house_index_csv"

REGION_SUMMARY_TABLE_SQL = (
    "WITH t AS (SELECT " + _TYPED_SQL + " FROM house_index_csv) SELECT "
    + ", ".join(f'"{c}"' for c in SUMMARY_COLUMNS)
    + " FROM t WHERE RegionName = (SELECT MIN(RegionName) FROM house_index_csv)")

QUOTA_SAMPLE_SQL = f"""
WITH two AS (SELECT DISTINCT RegionName FROM house_index_csv WHERE RegionName IS NOT NULL
             ORDER BY RegionName LIMIT 2),
r AS (SELECT {_DATE_SQL} AS Datetaken, RegionName, AreaCode, {_num_sql('AveragePrice')} AS AveragePrice,
             ROW_NUMBER() OVER (PARTITION BY RegionName ORDER BY {_DATE_SQL} ASC NULLS LAST,
                                "Date" ASC NULLS LAST, AveragePrice ASC NULLS LAST,
                                AreaCode ASC NULLS LAST) AS rank
      FROM house_index_csv WHERE RegionName IN (SELECT RegionName FROM two))
SELECT Datetaken, RegionName, AreaCode, AveragePrice, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 100
"""

_SINGLE_MONTHS_SQL = f"""
d AS (SELECT DISTINCT * FROM house_index_csv),
t AS (SELECT {_DATE_SQL} AS Datetaken, AreaCode, {_num_sql('AveragePrice')} AS p,
             {_num_sql('Index')} AS idx, {_num_sql('Change1m')} AS c1, {_num_sql('Change12m')} AS c12
      FROM d),
m AS (SELECT * FROM t WHERE Datetaken IS NOT NULL
      QUALIFY COUNT(*) OVER (PARTITION BY AreaCode, Datetaken) = 1)
"""

HOUSE_CHANGE_CHECK_SQL = f"""
WITH {_SINGLE_MONTHS_SQL},
cmp AS (
  SELECT a.AreaCode, a.Datetaken, '1m' AS which, a.c1 AS stated,
         CASE WHEN b.p <> 0 THEN 100.0 * (a.p - b.p) / b.p END AS computed
  FROM m a JOIN m b ON b.AreaCode = a.AreaCode AND b.Datetaken = a.Datetaken - INTERVAL 1 MONTH
  UNION ALL
  SELECT a.AreaCode, a.Datetaken, '12m', a.c12,
         CASE WHEN b.p <> 0 THEN 100.0 * (a.p - b.p) / b.p END
  FROM m a JOIN m b ON b.AreaCode = a.AreaCode AND b.Datetaken = a.Datetaken - INTERVAL 12 MONTH)
SELECT AreaCode, CAST(Datetaken AS DATE) AS Datetaken, which, stated, computed FROM cmp
WHERE stated IS NOT NULL AND computed IS NOT NULL AND ABS(stated - computed) > 0.01
"""

HOUSE_INDEX_CHAIN_SQL = f"""
WITH RECURSIVE {_SINGLE_MONTHS_SQL},
o AS (SELECT AreaCode, Datetaken, idx, c1,
             ROW_NUMBER() OVER (PARTITION BY AreaCode ORDER BY Datetaken) AS rn FROM m),
ch AS (
  SELECT AreaCode, Datetaken, idx, rn, idx AS chained FROM o WHERE rn = 1
  UNION ALL
  SELECT o.AreaCode, o.Datetaken, o.idx, o.rn,
         CASE WHEN o.Datetaken = ch.Datetaken + INTERVAL 1 MONTH AND o.c1 IS NOT NULL
                   AND ch.chained IS NOT NULL
              THEN ch.chained * (1 + o.c1 / 100.0) ELSE o.idx END
  FROM ch JOIN o ON o.AreaCode = ch.AreaCode AND o.rn = ch.rn + 1)
SELECT AreaCode, CAST(Datetaken AS DATE) AS Datetaken, idx AS "Index", chained FROM ch
"""

HOUSE_PRICE_TREND_FIT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM house_index_csv),
p AS (SELECT RegionName,
             CAST((year({_DATE_SQL}) - 1995) * 12 + month({_DATE_SQL}) - 1 AS DOUBLE) AS t,
             LN({_num_sql('AveragePrice')}) AS y
      FROM d WHERE {_DATE_SQL} IS NOT NULL AND RegionName IS NOT NULL
        AND {_num_sql('AveragePrice')} > 0)
SELECT RegionName, COUNT(*) AS n, EXP(12 * REGR_SLOPE(y, t)) - 1 AS annual_growth,
       CASE WHEN MIN(y) <> MAX(y) THEN REGR_R2(y, t) END AS r2
FROM p GROUP BY RegionName HAVING COUNT(*) >= 24
"""

HOUSE_PARSE_ERRORS_SQL = "SELECT AreaCode, \"Date\", \"column\", value FROM (" + " UNION ALL ".join(
    f"SELECT AreaCode, \"Date\", '{src}' AS \"column\", \"{src}\" AS value FROM house_index_csv "
    f"WHERE \"{src}\" IS NOT NULL AND TRIM(\"{src}\") <> '' AND "
    + (f"{_DATE_SQL} IS NULL" if src == "Date" else f"{_num_sql(src)} IS NULL")
    for _, src, _ in house_layout(True) if src not in TEXT_COLUMNS) + ")"

REGION_VOLUME_TREND_SQL = f"""
WITH y AS (SELECT CAST(year({_DATE_SQL}) AS INTEGER) AS year, RegionName AS regionname,
                  SUM({_num_sql('SalesVolume')}) AS sales, COUNT({_num_sql('SalesVolume')}) AS months
           FROM house_index_csv WHERE {_DATE_SQL} IS NOT NULL AND RegionName IS NOT NULL GROUP BY 1, 2)
SELECT a.year, a.regionname, a.sales, a.months,
       CASE WHEN b.sales <> 0 THEN 100.0 * (a.sales - b.sales) / b.sales END AS pct_change
FROM y a LEFT JOIN y b ON b.regionname = a.regionname AND b.year = a.year - 1
"""

REGION_GROUP_VOLUME_TREND_SQL = "WITH s AS (" + " UNION ALL ".join(
    f"SELECT CAST(year({_DATE_SQL}) AS INTEGER) AS year, RegionName AS regionname, "
    f"'{g}' AS \"group\", {_num_sql(g + 'SalesVolume')} AS vol FROM house_index_csv "
    f"WHERE {_DATE_SQL} IS NOT NULL AND RegionName IS NOT NULL" for g in VOLUME_GROUPS) + """),
y AS (SELECT year, regionname, "group", SUM(vol) AS sales, COUNT(vol) AS months
      FROM s GROUP BY 1, 2, 3)
SELECT a.year, a.regionname, a."group", a.sales, a.months,
       CASE WHEN b.sales <> 0 THEN 100.0 * (a.sales - b.sales) / b.sales END AS pct_change
FROM y a LEFT JOIN y b ON b.regionname = a.regionname AND b."group" = a."group"
                       AND b.year = a.year - 1
"""
