"""Jobs on settled area-months of the house price index: release merge and price forecast.

An area-month is settled when its date parses and all of its rows in the release agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.parsing import parse_day_first_date
from ridgeline.plans.house import typed_house_rows
from ridgeline.session import fresh_path, materialize, read_table

KEY = ("AreaCode", "Datetaken")
#: Months that a forecast looks ahead, and months of prices that an area needs for one.
AHEAD, LEAST_MONTHS = 12, 24


def _by_month(raw: DataFrame) -> DataFrame:
    """Rows of the release by area and date: one of them as ``row``, and whether all are equal."""
    whole = F.xxhash64(F.to_json(F.struct(*raw.columns)))
    return (raw.withColumn("_date", parse_day_first_date("Date")).groupBy("AreaCode", "_date")
            .agg((F.min(whole) == F.max(whole)).alias("agree"), F.first(F.struct(*raw.columns)).alias("row")))


def settled_months(raw: DataFrame) -> DataFrame:
    """One row, as received, for each area and date whose rows are all the same; undated ones are left out."""
    return _by_month(raw).where("_date IS NOT NULL AND agree").select("row.*")


def unsettled_rows(raw: DataFrame) -> DataFrame:
    """The distinct rows that ``settled_months`` leaves out, with the reason."""
    date = parse_day_first_date("Date")
    conflicts = _by_month(raw).where("_date IS NOT NULL AND NOT agree").select("AreaCode", F.col("_date"), F.lit("conflicting rows").alias("reason"))
    dated = raw.withColumn("_date", date)
    return (dated.where("_date IS NULL").withColumn("reason", F.lit("no date"))
            .unionByName(dated.join(conflicts, ["AreaCode", "_date"])).drop("_date").distinct())


# ---------------------------------------------------------------- merging a release

def merge_release(raw: DataFrame, stored: DataFrame, target: str, set_aside: str) -> DataFrame:
    """Merge a release into the stored table; returns the area-months that are new or revised.

    ``stored`` has the typed 54 columns and each area-month once.  The merged table is
    written to ``target``, a new folder, and becomes the stored table of the next merge;
    area-months that the release lacks stay as they are.  Rows of the release without a
    date or at odds with each other are written to ``set_aside``.  ``revised_columns``
    counts the columns whose values differ, NULL being equal to NULL.
    """
    release = typed_house_rows(settled_months(raw), with_volumes=True)
    values = [c for c in release.columns if c not in KEY]
    new = release.select(*KEY, F.struct(*values).alias("_new"))
    old = stored.select(*KEY, F.struct(*values).alias("_old"))
    both = materialize(old.join(new, list(KEY), "full"), "merged_release")
    both.select(*KEY, F.coalesce("_new", "_old").alias("_row")).select(*KEY, "_row.*").select(*release.columns).write.parquet(target)
    unsettled_rows(raw).write.parquet(set_aside)
    differing = sum(((~F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}"))).cast("int") for c in values), F.lit(0))
    change = F.when(F.col("_old").isNull(), "new").when(differing > 0, "revised")
    return (both.where("_new IS NOT NULL").select(*KEY, change.alias("change"), F.when(F.col("_old").isNotNull(), differing).alias("revised_columns"))
            .where("change IS NOT NULL"))


# ---------------------------------------------------------------- forecasting prices

def _month(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def monthly_prices(raw: DataFrame) -> DataFrame:
    """``AreaCode``, ``Datetaken``, ``month`` (a running number) and ``price`` of settled area-months with a positive price."""
    typed = typed_house_rows(settled_months(raw)).where((F.col("AveragePrice") > 0) & (F.col("AveragePrice") < float("inf")))
    return typed.select(*KEY, _month("Datetaken").alias("month"), F.col("AveragePrice").alias("price"))


def forecasts(prices: DataFrame, cuts: DataFrame) -> DataFrame:
    """Prices for the twelve months from each area's ``cut`` month on, from rows before it alone.

    The logarithm of a price moves from the area's last one with the common drift, and back
    towards its average of the last three months.  How strongly it does either is fitted by
    least squares over all areas, separately for each cut: every calendar month adds up
    the products that the fit needs, and a cut takes the sums of all months before it.
    """
    own = Window.partitionBy("AreaCode").orderBy("month")
    log = F.ln("price")
    rows = prices.select("AreaCode", "month", log.alias("log"), (F.avg(log).over(own.rangeBetween(-2, 0)) - log).alias("pull"),
                         F.collect_list(F.struct("month", log.alias("log"))).over(own.rangeBetween(1, AHEAD)).alias("later"))
    rows = materialize(rows, "monthly_prices")
    pairs = rows.select("month", "log", "pull", F.explode("later").alias("to"))
    drift, pull, moved = (F.col("to.month") - F.col("month")) / 12, F.col("pull"), F.col("to.log") - F.col("log")
    products = {"dd": drift * drift, "dp": drift * pull, "pp": pull * pull, "dm": drift * moved, "pm": pull * moved}
    sums = pairs.groupBy(F.col("to.month").alias("month")).agg(*(F.sum(p).alias(name) for name, p in products.items()))
    marks = cuts.select((F.col("cut") - 1).alias("month")).distinct()
    before = Window.orderBy("month")  # a few hundred calendar months
    sums = (sums.unionByName(marks, allowMissingColumns=True).groupBy("month").agg(*(F.sum(p).alias(p) for p in products))
            .select((F.col("month") + 1).alias("cut"), *(F.coalesce(F.sum(p).over(before), F.lit(0.0)).alias(p) for p in products)))
    dd, pp = F.col("dd") + 0.01, F.col("pp") + 0.01  # keeps the fit defined when there is little to learn from
    det = dd * pp - F.col("dp") * F.col("dp")
    fitted = sums.select("cut", ((pp * F.col("dm") - F.col("dp") * F.col("pm")) / det).alias("drift"),
                         ((dd * F.col("pm") - F.col("dp") * F.col("dm")) / det).alias("back"))
    last = (rows.join(cuts, "AreaCode").where("month < cut").groupBy("AreaCode", "cut")
            .agg(F.count(F.lit(1)).alias("months"), F.max(F.struct("month", "log", "pull")).alias("last")).where(F.col("months") >= LEAST_MONTHS))
    ahead = last.join(fitted, "cut").withColumn("month", F.explode(F.sequence("cut", F.col("cut") + AHEAD - 1)))
    level = F.col("last.log") + F.col("drift") * (F.col("month") - F.col("last.month")) / 12 + F.col("back") * F.col("last.pull")
    return ahead.select("AreaCode", "month", F.exp(level).alias("forecast"))


def house_price_forecast(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Forecasts of each area's last twelve months beside the actual prices; those of the next twelve are written to ``target``."""
    prices = materialize(monthly_prices(read_table(spark, base, "house_index_csv")), "settled_prices")
    latest = prices.groupBy("AreaCode").agg(F.max("month").alias("latest"))
    coming = forecasts(prices, latest.select("AreaCode", (F.col("latest") + 1).alias("cut")))
    date = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    coming.select("AreaCode", date.alias("Datetaken"), "forecast").write.parquet(target or fresh_path(spark, "price_forecasts"))
    tested = forecasts(prices, latest.select("AreaCode", (F.col("latest") - AHEAD + 1).alias("cut")))
    return prices.join(tested, ["AreaCode", "month"]).select(*KEY, F.col("price").alias("actual"), "forecast")
