"""Weather summaries and the address-book merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import write_table as write_table_as
from tessera.sources.tables import read_table


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Create the table at ``path`` if needed, else replace its contents (truncate then write)."""
    write_table_as(df, path, create="if_needed", write="truncate", fmt=fmt)


# ---------------------------------------------------------------- weather
def weather_tornado_counts(weather: DataFrame) -> DataFrame:
    return weather.where(F.col("tornado")).groupBy("month").agg(F.count("*").alias("tornado_count"))


def weather_tornado_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return weather_tornado_counts(read_table(spark, folder, "weather_obs"))


WEATHER_TORNADO_COUNTS_SQL = "SELECT month, count(*) AS tornado_count FROM weather_obs WHERE tornado GROUP BY month"


def weather_max_mean_temp_per_month(weather: DataFrame) -> DataFrame:
    return (
        weather.where(F.col("mean_temp").isNotNull())
        .groupBy("month")
        .agg(F.max("mean_temp").alias("max_mean_temp"))
    )


def weather_max_mean_temp_per_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return weather_max_mean_temp_per_month(read_table(spark, folder, "weather_obs"))


WEATHER_MAX_MEAN_TEMP_PER_MONTH_SQL = """
SELECT month, max(mean_temp) AS max_mean_temp FROM weather_obs WHERE mean_temp IS NOT NULL GROUP BY month
"""


def weather_cold_days_below_mean(weather: DataFrame, month: int = 7) -> DataFrame:
    """Rows of ``month`` colder than the mean of all observations (a scalar side input)."""
    global_mean = weather.agg(F.avg("mean_temp")).scalar()
    return weather.where((F.col("month") == month) & (F.col("mean_temp") < global_mean)).select(
        "year", "month", "day", "mean_temp"
    )


def weather_cold_days_below_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return weather_cold_days_below_mean(read_table(spark, folder, "weather_obs"))


WEATHER_COLD_DAYS_BELOW_MEAN_SQL = """
SELECT year, month, day, mean_temp FROM weather_obs
WHERE month = 7 AND mean_temp < (SELECT avg(mean_temp) FROM weather_obs)
"""


# ---------------------------------------------------------------- contacts
def contact_entries(contact_lines: DataFrame) -> DataFrame:
    """(source, name, value) from address-book lines.

    Backslashes are doubled and double quotes backslash-escaped first; the
    line then splits at its first run of tabs.  Lines without a tab are skipped.
    """
    esc = F.replace(F.replace(F.col("line"), F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    pattern = r"(?s)^([^\t]*)\t+(.*)$"
    e = contact_lines.select("source", esc.alias("e")).where(F.col("e").contains("\t"))
    return e.select(
        "source",
        F.regexp_extract("e", pattern, 1).alias("name"),
        F.regexp_extract("e", pattern, 2).alias("value"),
    )


def merge_contacts(contact_lines: DataFrame) -> DataFrame:
    """One record per name: every email and phone (sorted, repeats kept) and one address."""
    e = contact_entries(contact_lines)
    src = F.col("source")
    return e.groupBy("name").agg(
        F.array_sort(F.collect_list(F.when(src == "email", F.col("value")))).alias("emails"),
        F.array_sort(F.collect_list(F.when(src == "phone", F.col("value")))).alias("phones"),
        F.min(F.when(src == "snailmail", F.col("value"))).alias("snailmail"),
    )


def merged_contacts_as_tsv(merged: DataFrame) -> DataFrame:
    """Tab-separated text lines with quoted fields, as the merge's text output."""
    def q(c):
        return F.concat(F.lit('"'), c, F.lit('"'))

    return merged.select(
        F.concat_ws(
            "\t", q(F.col("name")), q(F.array_join("emails", ",")), q(F.array_join("phones", ",")),
            q(F.coalesce(F.col("snailmail"), F.lit(""))),
        ).alias("value")
    )


def merge_contacts_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge_contacts(read_table(spark, folder, "contact_lines"))


_CONTACT_CTE = r"""
e AS (SELECT source, replace(replace(line, '\', '\\'), '"', '\"') AS e FROM contact_lines),
kv AS (SELECT source, regexp_extract(e, '^([^\t]*)\t+(.*)$', 1) AS name,
              regexp_extract(e, '^([^\t]*)\t+(.*)$', 2) AS value
       FROM e WHERE contains(e, chr(9))),
merged AS (
  SELECT name,
    coalesce(list_sort(list(value) FILTER (WHERE source = 'email')), []::VARCHAR[]) AS emails,
    coalesce(list_sort(list(value) FILTER (WHERE source = 'phone')), []::VARCHAR[]) AS phones,
    min(value) FILTER (WHERE source = 'snailmail') AS snailmail
  FROM kv GROUP BY name)
"""

MERGE_CONTACTS_SQL = f"WITH {_CONTACT_CTE} SELECT name, emails, phones, snailmail FROM merged"


def contact_gap_counts(contact_lines: DataFrame) -> DataFrame:
    m = merge_contacts(contact_lines)
    return m.agg(
        F.count("*").alias("names"),
        F.count(F.when(F.size("emails") == 0, 1)).alias("without_email"),
        F.count(F.when(F.size("phones") == 0, 1)).alias("without_phone"),
        F.count(F.when(F.col("snailmail").isNull(), 1)).alias("without_address"),
    )


def contact_gap_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return contact_gap_counts(read_table(spark, folder, "contact_lines"))


CONTACT_GAP_COUNTS_SQL = f"""WITH {_CONTACT_CTE}
SELECT count(*) AS names, count(*) FILTER (WHERE len(emails) = 0) AS without_email,
       count(*) FILTER (WHERE len(phones) = 0) AS without_phone,
       count(*) FILTER (WHERE snailmail IS NULL) AS without_address
FROM merged
"""
