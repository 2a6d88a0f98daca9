"""Jobs over landed actuarial archives: stored tables, offer terms, dairy prices, refresh plan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.numbers import parse_double, parse_int
from fieldledger.plans.actuarial import ingest_actuarial, matching_tables
from fieldledger.session import new_output_dir
from fieldledger.sources.archives import archive_inventory, archive_rows, dataset_names, member_date, named_field, warn_archives_without_text
from fieldledger.sources.tables import read_table

OFFER_CODES = ("state_code", "county_code", "commodity_code", "insurance_plan_code", "type_code", "practice_code")
RATES = ("reference_amount", "reference_rate", "exponent_value", "fixed_rate")
PRICES = ("projected_price", "harvest_price")


def archive_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_lines")


def load_archives(lines: DataFrame, out_root: str, datasets: Iterable[str] | None = None, overwrite: bool = False) -> dict[str, str]:
    """Store one typed table per dataset, split by the files' year (column archive_year).

    The lines are split once into a staging table with a folder per dataset;
    each dataset is then typed from its own folder. Columns that a file lacks
    are null. Years already stored are skipped unless ``overwrite``. Tables
    can be found by the names their files give them. Returns the folder of
    each table, to be read with ``read_version``.
    """
    spark = lines.sparkSession
    warn_archives_without_text(lines)
    staged = new_output_dir(spark, "archive_rows")
    rows = archive_rows(lines, datasets).withColumnRenamed("year", "archive_year")
    rows.write.partitionBy("dataset_code").parquet(staged)
    found = archive_inventory(lines, datasets).where("row_count > 0")
    columns = found.select("dataset_code", F.explode("column_names").alias("name")).distinct().orderBy("dataset_code", "name").collect()
    tables: dict[str, DataFrame] = {}
    for code in dict.fromkeys(r.dataset_code for r in columns):
        own = spark.read.schema(rows.drop("dataset_code").schema).parquet(f"{staged}/dataset_code={code}")
        names = [r.name for r in columns if r.dataset_code == code]
        tables[code] = own.select(F.col("archive_year").cast("string"), *[named_field(n).alias(n) for n in names if n != "archive_year"])
    return ingest_actuarial(tables, out_root, overwrite=overwrite, year_col="archive_year", names=dataset_names(lines, datasets))


def load_archives_report(spark: SparkSession, root: str) -> DataFrame:
    """Store every dataset of the landed archives and return what they hold."""
    lines = archive_lines(spark, root)
    load_archives(lines, new_output_dir(spark, "archives"))
    return archive_inventory(lines)


#: Table names as users write them.
TABLE_REQUESTS = ("base_RaTe", "a01010", "Price", "drp_daily_price", "LGM", "yield", "drp", "no_such_table")


def find_tables(lines: DataFrame, requests: Iterable[str]) -> DataFrame:
    """Which dataset each requested name or code means, with its years and rows.

    ``candidates`` are the matching datasets, or all of them if none matches;
    only a single match is described. The inventory has one row per dataset
    and year, so names are compared on the driver.
    """
    spark, held = lines.sparkSession, archive_inventory(lines).groupBy("dataset_code").agg(F.array_sort(F.collect_set("year")).alias("years"), F.sum("row_count").alias("rows"))
    tables = {r.dataset_code: (r.years, r.rows) for r in held.orderBy("dataset_code").collect()}
    names = dataset_names(lines)
    choices = {code: [code, *names.get(code, [])] for code in tables}
    rows = []
    for request in requests:
        hits = matching_tables(request, choices)
        one = hits[0] if len(hits) == 1 else None
        rows.append((request, one, *(tables[one] if one else (None, None)), sorted(hits or tables)))
    return spark.createDataFrame(rows, "request string, dataset_code string, years array<int>, row_count bigint, candidates array<string>")


def find_tables_report(spark: SparkSession, root: str) -> DataFrame:
    return find_tables(archive_lines(spark, root), TABLE_REQUESTS)


def offer_terms(lines: DataFrame) -> DataFrame:
    """Base rate and prices of every insurance offer.

    Offers, rates and prices repeated within a year count once; offers
    without a rate or price stay.
    """
    offer = named_field("adm_insurance_offer_id").alias("adm_insurance_offer_id")

    def table(code: str, *columns: Column) -> DataFrame:
        return archive_rows(lines, [code]).select("year", offer, *columns).distinct()

    offers = table("A00030", *[parse_int(named_field(c)).alias(c) for c in ("commodity_year", *OFFER_CODES)])
    rates = table("A01010", *[parse_double(named_field(c)).alias(c) for c in RATES])
    prices = table("A00810", *[parse_double(named_field(c)).alias(c) for c in PRICES])
    key = ["year", "adm_insurance_offer_id"]
    return offers.join(rates, key, "left").join(prices, key, "left").select("commodity_year", "adm_insurance_offer_id", *OFFER_CODES, *RATES, *PRICES)


def offer_terms_report(spark: SparkSession, root: str) -> DataFrame:
    return offer_terms(archive_lines(spark, root))


def newest_milk_prices(lines: DataFrame, code: str, kind: str) -> DataFrame:
    """Mean price per quarter and milk class in the newest file that quotes one: quoted_on, price."""
    quotes = archive_rows(lines, [code]).select(
        parse_int(named_field("commodity_year")).alias("commodity_year"),
        parse_int(named_field("practice_code")).alias("practice_code"),
        member_date(F.col("member")).alias("quoted_on"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("milk_class"), parse_double(named_field(f"{kind}_class_{c.lower()}_price")).alias("price"))
            for c in ("III", "IV")
        ])).alias("quote"),
    ).select("commodity_year", "practice_code", "quoted_on", "quote.*").dropna()
    quarter = ["commodity_year", "practice_code", "milk_class"]
    daily = quotes.groupBy(*quarter, "quoted_on").agg(F.avg("price").alias("price"))
    return daily.groupBy(*quarter).agg(F.max(F.struct("quoted_on", "price")).alias("last")).select(*quarter, "last.*")


def dairy_price_gap(lines: DataFrame) -> DataFrame:
    """How far settled milk prices ended from the last expected ones, per insured quarter and milk class."""
    quarter = ["commodity_year", "practice_code", "milk_class"]
    expected = newest_milk_prices(lines, "A00833", "expected").withColumnRenamed("price", "expected_price")
    actual = newest_milk_prices(lines, "A00834", "actual").select(*quarter, F.col("price").alias("actual_price"))
    change = F.try_divide("actual_price", "expected_price") - 1
    return expected.join(actual, quarter, "full").select(*quarter, "quoted_on", "expected_price", "actual_price", change.alias("price_change"))


def dairy_price_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return dairy_price_gap(archive_lines(spark, root))


LISTED = r'([0-9]{2})/([0-9]{2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{2})\s*([AP]M)?[^<\n]*<a href="\./([^"]+)"'


def refresh_plan(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Per year, the published archive and layout, and whether the landed copy is missing or outdated.

    Listings are pages of a year's folder. Of several archives, the latest
    listed one counts. Printed times carry no zone.
    """
    year = F.regexp_extract("url", r"/([0-9]{4})/$", 1)
    listed = pages.where(year != "").select("url", year.cast("int").alias("year"), F.explode(F.regexp_extract_all("html", F.lit(LISTED), F.lit(0))).alias("entry"))
    part = lambda k: F.regexp_extract("entry", LISTED, k)
    hour = F.when(part(6) == "", part(4).cast("int")).otherwise(part(4).cast("int") % 12 + F.when(part(6) == "PM", 12).otherwise(0))
    printed = F.concat(part(3), F.lit("-"), part(1), F.lit("-"), part(2), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), part(5), F.lit(":00"))
    files = listed.select("year", "url", part(7).alias("name"), printed.try_cast("timestamp_ntz").alias("at"))

    def latest(word: str) -> Column:
        return F.max(F.when(F.lower("name").contains(word), F.struct("at", "name", F.concat("url", "name").alias("url"))))

    landed = lines.groupBy(F.regexp_extract("archive", r"^adm_ytd_([0-9]{4})", 1).try_cast("int").alias("year")).agg(F.max("landed_date").alias("landed_date"))
    found = files.groupBy("year").agg(latest("ytd").alias("data"), latest("layout").alias("layout")).where("data is not null")
    action = F.when(F.col("landed_date").isNull(), "load").when(F.col("data.at").cast("date") > F.col("landed_date"), "reload").otherwise("skip")
    return found.join(landed, "year", "left").select(
        "year", F.col("data.url").alias("data_url"), F.col("layout.url").alias("layout_url"), F.col("data.at").alias("updated_at"), "landed_date", action.alias("action")
    )


def refresh_plan_report(spark: SparkSession, root: str) -> DataFrame:
    return refresh_plan(read_table(spark, root, "release_pages"), archive_lines(spark, root))
