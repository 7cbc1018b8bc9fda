"""Seed data for a new lake's country aliases, which are then maintained as a regular table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import COUNTRY_ALIASES

# ISO 3166-1 codes with their English and French names and known typos, in upper case.
SPELLINGS = {
    "BE": ["BELGIQUE", "BELGIUM"],
    "CH": ["SUISSE", "SWITZERLAND"],
    "DE": ["ALLEMAGNE", "GERMANY"],
    "ES": ["ESPAGNE", "SPAIN"],
    "FR": ["FRANCE", "FRANCEE", "FRNACE"],
    "GB": ["U.K.", "UNITED KINGDOM"],
    "IT": ["ITALIE", "ITALY"],
    "NL": ["NETHERLANDS", "PAYS-BAS"],
    "PT": ["PORTUGAL"],
    "US": ["U.S.A", "UNITED STATES"],
}


def default_aliases(spark: SparkSession) -> DataFrame:
    """Build the default country alias lookup table from ``SPELLINGS``."""
    aliases = [
        (spelling, code)
        for code, spellings in SPELLINGS.items()
        for spelling in spellings
    ]
    return spark.createDataFrame(aliases, COUNTRY_ALIASES.schema).coalesce(1)
