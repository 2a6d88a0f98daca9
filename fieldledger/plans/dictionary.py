"""What the landed columns hold: a data dictionary per year, and the form of code columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.functions.codes import us_states
from fieldledger.functions.dates import parse_yyyymmdd
from fieldledger.functions.numbers import PLAIN_DIGITS, ZERO_PADDED
from fieldledger.functions.text import blank_to_null, trim_edges
from fieldledger.operators.sizing import small_side
from fieldledger.operators.typing import is_iso_date, is_logical, iso_time
from fieldledger.sources.archives import archive_inventory, archive_rows
from fieldledger.sources.tables import read_table

COLUMN = ["dataset_code", "year", "column_name"]


def column_types(lines: DataFrame) -> DataFrame:
    """The type that all values of a column agree on, per dataset and year: dataset_code, year, column_name, column_type.

    Every value narrows its column down in one aggregate, which is combined
    inside each task first. A column without values has no type.
    """
    listed = archive_inventory(lines).select("dataset_code", "year", F.explode("column_names").alias("column_name"))
    cells = archive_rows(lines).select("dataset_code", "year", F.explode(F.arrays_zip("names", "fields")).alias("cell"))
    v, name = F.col("v"), F.col("column_name")
    values = cells.select("dataset_code", "year", F.col("cell.names").alias("column_name"), blank_to_null(F.col("cell.fields"), ("NA",)).alias("v")).where("v is not null and column_name != ''")
    every = lambda is_kind: F.bool_and(F.coalesce(is_kind, F.lit(False)))
    compact = name.contains("date") & parse_yyyymmdd(v).isNotNull()
    kind = (
        F.when(name.rlike("_(code|id)$") | F.bool_or(v.rlike(ZERO_PADDED)), "text")
        .when(every(is_logical(v)), "logical")
        .when(every(is_iso_date(v) | compact), "date")
        .when(every(iso_time(v).isNotNull()), "timestamp")
        .when(every(v.rlike(r"^-?[0-9]+(\.[0-9]+)?$")), "number")
        .otherwise("text")
    )
    return listed.join(values.groupBy(*COLUMN).agg(kind.alias("column_type")), COLUMN, "left")


def schema_drift(lines: DataFrame) -> DataFrame:
    """Data dictionary of the landed datasets, with what changed since the dataset's previous year.

    ``change`` is 'added', 'retyped', 'same' or, in a row without type,
    'dropped'; null in a dataset's first year.
    """
    types = column_types(lines).checkpoint()
    years = types.select("dataset_code", "year").distinct()
    years = years.withColumn("last_year", F.lag("year").over(Window.partitionBy("dataset_code").orderBy("year")))
    now = types.withColumn("here", F.lit(True))
    before = types.select("dataset_code", F.col("year").alias("last_year"), "column_name", F.col("column_type").alias("had")).join(years, ["dataset_code", "last_year"])
    both = now.join(before.select(*COLUMN, "had", F.lit(True).alias("there")), COLUMN, "full").join(years, ["dataset_code", "year"])
    change = (
        F.when(F.col("last_year").isNull(), None)
        .when(F.col("here").isNull(), "dropped")
        .when(F.col("there").isNull(), "added")
        .when(F.col("column_type") != F.col("had"), "retyped")
        .otherwise("same")
    )
    return both.select(*COLUMN, "column_type", change.alias("change"))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return schema_drift(read_table(spark, root, "archive_lines"))


#: Columns that hold crops or states, by table.
CROP_COLUMNS = {"sob_units": ("commodity_code", "commodity_name"), "lrp_sales": ("commodity_code", "commodity_name"), "lrp_rate_rows": ("commodity_code",), "yield_offers": ("commodity_code",)}
STATE_COLUMNS = {
    "sob_units": ("state_code", "state_name", "state_abbreviation"),
    "lrp_sales": ("location_state_code", "location_state_abbreviation"),
    "lrp_rate_rows": ("state_abbreviation",),
    "yield_offers": ("state_code",),
}
FORMS = ("name", "abbreviation", "code")


def compared(value: Column) -> Column:
    """A value as it is compared: case ignored, digits as numbers."""
    return F.when(value.rlike(PLAIN_DIGITS), F.regexp_replace(value, "^0+(?=.)", "")).otherwise(F.lower(value))


def column_forms(df: DataFrame, columns: tuple[str, ...], known: DataFrame) -> DataFrame:
    """Which form the values of each column have throughout, and the values known in no form.

    ``known`` lists (form, value). Each column's values are made distinct
    before they meet the known ones.
    """
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), trim_edges(F.col(c).cast("string")).alias("value")) for c in columns])).alias("c")).select("c.*")
    values = cells.where("value != ''").distinct().withColumn("key", compared(F.col("value")))
    forms = known.select(compared(trim_edges(F.col("value").cast("string"))).alias("key"), "form").groupBy("key").agg(F.collect_set("form").alias("forms"))
    found = values.join(small_side(forms), "key", "left").withColumn("forms", F.coalesce("forms", F.array().cast("array<string>")))
    throughout = [F.when(F.bool_and(F.array_contains("forms", f)), f) for f in FORMS]
    told = found.groupBy("column_name").agg(F.coalesce(*throughout).alias("form"), F.array_sort(F.collect_set(F.when(F.size("forms") == 0, F.col("value")))).alias("unknown_values"))
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(told, "column_name", "left").select("column_name", "form", F.coalesce("unknown_values", F.array().cast("array<string>")).alias("unknown_values"))


def code_columns_report(spark: SparkSession, root: str) -> DataFrame:
    """The form of every crop and state column of the landed tables."""
    codes = read_table(spark, root, "commodity_codes")
    crops = codes.select(F.lit("name").alias("form"), F.col("commodity_name").alias("value")).union(codes.select(F.lit("code"), F.col("commodity_code").cast("string")))
    states = spark.createDataFrame([(form, value) for state in us_states() for form, value in zip(FORMS, state, strict=True)], "form string, value string")
    checked = None
    for tables, known in ((CROP_COLUMNS, crops), (STATE_COLUMNS, states)):
        for table, columns in tables.items():
            part = column_forms(read_table(spark, root, table), columns, known).select(F.lit(table).alias("table_name"), "column_name", "form", "unknown_values")
            checked = part if checked is None else checked.union(part)
    return checked
