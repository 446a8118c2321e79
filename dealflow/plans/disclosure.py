"""Re-identification risk for masked companies, assuming an attacker has source A's data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.measures import count_distinct_if
from dealflow.operators.joins import join_required
from dealflow.operators.rows import conform
from dealflow.plans.fact import deal_id
from dealflow.sources.scratch import materialize

# Columns that remain visible after masking, without and with the deal amount.
_BASE_QUASI_IDENTIFIERS = (
    "deal_year",
    "deal_kind",
    "investment_type",
    "target_country",
    "province",
)
_QUASI_IDENTIFIER_SETS = {
    "place": _BASE_QUASI_IDENTIFIERS,
    "amount": (*_BASE_QUASI_IDENTIFIERS, "disclosed_value"),
}


def reidentification_risk(
    released_deals: DataFrame, known_deals: DataFrame
) -> DataFrame:
    """For each target in the attributed ``released_deals``, compute the minimum number of matching targets in
    ``known_deals`` per quasi-identifier set (k-anonymity), and count the deals that uniquely identify it.
    """
    quasi_identifiers = {
        name: F.struct(*columns) for name, columns in _QUASI_IDENTIFIER_SETS.items()
    }
    population = materialize(
        conform(known_deals, "org_uuid", **quasi_identifiers).distinct()
    )
    deals = conform(
        released_deals, target_id="org_uuid", deal_id=deal_id(), **quasi_identifiers
    ).distinct()
    for key in quasi_identifiers:
        candidate_counts = population.groupBy(key).agg(
            F.count_distinct("org_uuid").alias(f"{key}_candidates")
        )
        deals = join_required(deals, candidate_counts, key)
    return deals.groupBy("target_id").agg(
        F.count_distinct("deal_id").alias("deals"),
        *(
            F.min(f"{key}_candidates").alias(f"{key}_candidates")
            for key in quasi_identifiers
        ),
        count_distinct_if(F.col("amount_candidates") == 1, "deal_id").alias(
            "revealing_deals"
        ),
    )
