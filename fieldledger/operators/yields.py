"""County yield history: offers joined to trend yields, averaged and reconciled.

Plan: distinct offers -> equi-join on (release year, trend id) -> mean per
(pool, release, yield year) -> keep the newest release per (pool, yield
year) -> mean. The window and the last aggregate are keyed by (pool, yield
year), so they share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.numbers import parse_double, parse_int
from fieldledger.schemas import POOL_KEYS

YIELDS = ("yield_amount", "trended_yield_amount", "detrended_yield_amount")


def trend_id() -> F.Column:
    """The trend id exactly as written; an empty one is null."""
    written = F.col("historical_yield_trend_id")
    return F.when(written != "", written).alias("historical_yield_trend_id")


def typed_offers(offers: DataFrame) -> DataFrame:
    """Offer rows with numeric codes and years and a null for an empty trend id."""
    cols = [parse_int(F.col(c)).alias(c) for c in ("commodity_year",) + POOL_KEYS]
    return offers.select(*cols, trend_id())


def typed_trends(trends: DataFrame) -> DataFrame:
    """Trend rows with numeric years and yields (null if empty)."""
    present = [y for y in YIELDS if y in trends.columns]
    return trends.select(
        parse_int(F.col("commodity_year")).alias("commodity_year"),
        trend_id(),
        parse_int(F.col("yield_year")).alias("yield_year"),
        *[parse_double(F.col(y)).alias(y) for y in present],
    )


def join_offer_trends(offers: DataFrame, trends: DataFrame) -> DataFrame:
    """Trend yield rows attached to every pool whose offer names the trend, per release.

    Offers reduce to distinct (release, pool, trend id) first, which changes
    the means (an offer repeated under several plans counts once). Keys are
    null-safe, so the join stays within a release.
    """
    o = (
        typed_offers(offers)
        .filter(F.col("historical_yield_trend_id").isNotNull())
        .select("commodity_year", *POOL_KEYS, "historical_yield_trend_id")
        .distinct()
    )
    t = typed_trends(trends)
    cond = [o["commodity_year"].eqNullSafe(t["commodity_year"]), o["historical_yield_trend_id"] == t["historical_yield_trend_id"]]
    present = [y for y in YIELDS if y in t.columns]
    return o.join(t, cond, "inner").select(
        o["commodity_year"], *[o[k] for k in POOL_KEYS], o["historical_yield_trend_id"], t["yield_year"], *[t[y] for y in present]
    )


def pool_yield_means(joined: DataFrame) -> DataFrame:
    """Null-skipping mean of each yield per pool, release and yield year."""
    present = [y for y in YIELDS if y in joined.columns]
    return joined.groupBy(*POOL_KEYS, "commodity_year", "yield_year").agg(*[F.avg(y).alias(y) for y in present])


def min_age_rows(means: DataFrame, keys=POOL_KEYS) -> DataFrame:
    """Rows of the newest release per (pool, yield year), with ``age`` and ``age_min``.

    ``age = yield_year - commodity_year``; every row at the minimum is kept
    (ties too); rows with a null age drop. The input holds one row per pool,
    release and yield year, so a window group has at most one row per
    release and no pool's rows are gathered beyond that.
    """
    w = Window.partitionBy(*keys, "yield_year")
    aged = means.withColumn("age", (F.col("yield_year") - F.col("commodity_year")).cast("int")).filter(F.col("age").isNotNull())
    return aged.withColumn("age_min", F.min("age").over(w)).filter(F.col("age") == F.col("age_min"))


def reconcile_yields(kept: DataFrame, keys=POOL_KEYS) -> DataFrame:
    """Mean of the kept release yields per pool and yield year, named ``commodity_year``."""
    present = [y for y in YIELDS if y in kept.columns]
    out = kept.groupBy(*keys, "yield_year").agg(*[F.avg(y).alias(y) for y in present])
    return out.select(*keys, F.col("yield_year").alias("commodity_year"), *present)


def county_yield_history(offers: DataFrame, trends: DataFrame) -> DataFrame:
    """One reconciled row per pool and yield year from the newest release reporting it."""
    return reconcile_yields(min_age_rows(pool_yield_means(join_offer_trends(offers, trends))))
