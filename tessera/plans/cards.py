"""How many people's card numbers are sound, by state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.cards import PASSES_CHECK_DIGIT
from tessera.sources.tables import read_table
from tessera.sql import sql_transform

AUDIT = """
SELECT upper(trim(state)) AS state, count(*) AS people, count_if(creditCard IS NULL) AS without_card,
       count_if(passes_check_digit(creditCard)) AS passed, count_if(NOT passes_check_digit(creditCard)) AS failed
FROM people GROUP BY upper(trim(state))
"""


def card_number_audit(people: DataFrame) -> DataFrame:
    """One row per state; white space in card numbers does not matter, and an empty one fails."""
    return sql_transform(people.sparkSession, AUDIT, {"people": people}, functions=(PASSES_CHECK_DIGIT,))


def card_number_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return card_number_audit(read_table(spark, folder, "people"))


CARD_NUMBER_AUDIT_SQL = """
WITH n AS (SELECT upper(trim(state)) AS state, creditCard, regexp_replace(creditCard, '\\s', '', 'g') AS card FROM people),
p AS (SELECT *, regexp_full_match(card, '[0-9]{12,19}') AND
        list_sum([((CASE WHEN k % 2 = 0 THEN 2 ELSE 1 END) * ascii(card[-k]) - 48 * (CASE WHEN k % 2 = 0 THEN 2 ELSE 1 END))
                  - (CASE WHEN k % 2 = 0 AND ascii(card[-k]) > 52 THEN 9 ELSE 0 END) for k in range(1, length(card) + 1)]) % 10 = 0 AS sound FROM n)
SELECT state, count(*) AS people, count(*) FILTER (creditCard IS NULL) AS without_card,
       count(*) FILTER (creditCard IS NOT NULL AND sound) AS passed, count(*) FILTER (creditCard IS NOT NULL AND NOT coalesce(sound, false)) AS failed
FROM p GROUP BY state
"""
