"""Expressions that normalize country codes across sources and map countries to regions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.config import REST_OF_WORLD, UNKNOWN_REGION, StudyConfig


def recode(column: str, mapping: Mapping[str, str]) -> Column:
    """Replace codes using ``mapping``, leaving unmapped values unchanged."""
    code = F.col(column)
    return F.coalesce(*(F.when(code == old, new) for old, new in mapping.items()), code)


def bucket_region(
    column: str, regions: Mapping[str, Sequence[str]], unknown_codes: Sequence[str] = ()
) -> Column:
    """Map a country to its region, defaulting to rest of world. Nulls and ``unknown_codes`` map to unknown."""
    country = F.col(column)
    region = F.when(country.isNull() | country.isin(*unknown_codes), UNKNOWN_REGION)
    for name, countries in regions.items():
        region = region.when(country.isin(*countries), name)
    return region.otherwise(REST_OF_WORLD)


def target_region(column: str, config: StudyConfig) -> Column:
    """Return the target company's region. Only a null country maps to unknown."""
    return bucket_region(column, config.regions)


def investor_region(column: str, config: StudyConfig) -> Column:
    """Return the investor's region. The vendors' placeholder code for unnamed investors maps to unknown."""
    return bucket_region(column, config.regions, config.unknown_investor_codes)


def resolve_target_country(config: StudyConfig) -> Column:
    """Return the target country of a source A deal, preferring source B's value because it is more reliable."""
    return F.coalesce(
        recode("b_country", config.b_country_codes), F.col("country_code")
    )
