"""Replace identifiers with dense integer tokens, preserving joins and distinct counts.

This is pseudonymisation: amounts, locations and years stay visible.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.operators.joins import enrich, anti_join, is_broadcastable
from dealflow.operators.ranking import positions_in_blocks
from dealflow.operators.rows import conform, union_tables
from dealflow.operators.salting import aggregate_groups, join_groups, materialize_salted
from dealflow.operators.skew import group_limit
from dealflow.session import shuffle_partitions
from dealflow.sources.scratch import materialize

Domains = Mapping[str, Sequence[str]]

# Use several blocks per shuffle partition to balance partition sizes.
_BLOCKS_PER_PARTITION = 4


def extract_domain_values(df: DataFrame, domains: Domains) -> DataFrame:
    """Unpivot each domain's columns into rows of ``domain_name`` and ``original`` in a single scan."""
    entries = [
        F.struct(F.lit(domain).alias("domain_name"), F.col(column).alias("original"))
        for domain, columns in domains.items()
        for column in columns
    ]
    return df.select(F.inline(F.array(*entries)))


def build_tokens(values: DataFrame, secret: str) -> DataFrame:
    """Assign each domain's n distinct non-null values a ``token`` from 0 to n - 1.

    Tokens are ordered by a hash of the secret and the value, so they do not reveal the values' sort order.
    The same set of values gets the same tokens regardless of input order, duplicates or partitioning.
    """
    digest = F.sha2(F.concat_ws("\x1f", F.lit(secret), "domain_name", "original"), 256)
    hashed = values.dropna().distinct().withColumn("digest", F.substring(digest, 1, 16))
    # Bucket by digest prefix to get evenly sized blocks. The number of blocks does not affect the tokens.
    prefix_length = ceil(
        log(_BLOCKS_PER_PARTITION * shuffle_partitions(values.sparkSession), 16)
    )
    blocks = hashed.withColumn("block", F.substring("digest", 1, prefix_length))
    ranked = positions_in_blocks(
        blocks, ["domain_name"], [F.col("digest"), F.col("original")], F.lit(1)
    )
    return conform(ranked, "domain_name", "original", token="preceding")


def extend_tokens(known: DataFrame, values: DataFrame, secret: str) -> DataFrame:
    """Extend the stored ``known`` tokens with new ``values``, continuing each domain's numbering in hash order."""
    new_tokens = build_tokens(
        anti_join(values.dropna().distinct(), known, "domain_name", "original"), secret
    )
    offsets = known.groupBy("domain_name").agg((F.max("token") + 1).alias("taken"))
    token = F.col("token") + F.coalesce("taken", F.lit(0))
    with_offsets = new_tokens.join(F.broadcast(offsets), "domain_name", "left")
    return union_tables(
        known, conform(with_offsets, "domain_name", "original", token=token)
    )


def dictionary(tokens: DataFrame, domain: str) -> DataFrame:
    """Return one domain's mapping from ``original`` to ``token``, including any additional columns."""
    return tokens.filter(F.col("domain_name") == domain).drop("domain_name")


def mask_ids(
    df: DataFrame,
    domains: Domains,
    tokens: DataFrame,
    entities: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Replace the values in the domains' columns with their stored ``tokens``, preserving nulls and row count.

    A small token table is broadcast. Otherwise ``df`` is salted and shuffled once for each of the ``entities``:
    groups of related columns, such as a company's URL, key and name. Any other masked column is its own entity.
    A table from ``materialize_salted`` is not materialized again.
    """
    output_columns = df.drop("_salt").columns
    domain_map = {
        column: domain for domain, columns in domains.items() for column in columns
    }
    if is_broadcastable(tokens, group_limit(df.sparkSession)):
        return _look_up(df, domain_map, F.broadcast(tokens)).select(*output_columns)
    masked = salted = df if "_salt" in df.columns else materialize_salted(df)
    for columns in (
        *entities,
        *(
            [name]
            for name in domain_map
            if not any(name in group for group in entities)
        ),
    ):
        entity_key = F.struct(*columns)
        distinct = aggregate_groups(
            salted.withColumn("_identity", entity_key), "_identity"
        ).select("*", "_identity.*")
        replacements = _look_up(
            distinct, {name: domain_map[name] for name in columns}, tokens, "_identity"
        )
        keyed = masked.withColumns(
            {"_identity": entity_key, "_next_salt": F.col("_salt")}
        ).drop(*columns)
        masked = join_groups(keyed, replacements, "_identity").withColumnRenamed(
            "_next_salt", "_salt"
        )
    return masked.select(*output_columns)


def unmask_ids(masked: DataFrame, domains: Domains, tokens: DataFrame) -> DataFrame:
    """Reverse ``mask_ids``. An unknown token raises an error, since a null would hide an incorrect dictionary."""
    columns = [column for names in domains.values() for column in names]
    non_null_count = sum(F.isnotnull(column).cast("int") for column in columns)
    reverse_lookup = materialize(
        conform(tokens, "domain_name", original="token", token="original")
    )
    restored = mask_ids(
        masked.withColumn("_filled", non_null_count), domains, reverse_lookup
    )
    assertion = F.assert_true(
        non_null_count == F.col("_filled"),
        "the dictionaries lack a token of this release",
    )
    return restored.filter(assertion.isNull()).drop("_filled")


def release_checksum(masked: DataFrame) -> DataFrame:
    """Return one row with the ``row_count``, a ``checksum`` of the non-string columns and a null ``domain_name``.

    String columns are excluded because CSV does not distinguish an empty string from null.
    """
    non_string_columns = sorted(
        name for name, dtype in masked.dtypes if dtype != "string"
    )
    return masked.select(
        F.lit(None).cast("string").alias("domain_name"), *_checksum(non_string_columns)
    )


def dictionary_checksums(tokens: DataFrame) -> DataFrame:
    """Return the ``row_count`` and ``checksum`` of the entries for each ``domain_name``."""
    return tokens.groupBy("domain_name").agg(*_checksum(["original", "token"]))


def _checksum(columns: Sequence[str]) -> list[Column]:
    """Count rows and sum their hashes. The sum ignores order and partitioning, and duplicates do not cancel out."""
    return [
        F.count("*").alias("row_count"),
        F.sum(F.xxhash64(*columns).cast("decimal(28, 0)")).alias("checksum"),
    ]


def _look_up(
    df: DataFrame,
    domain_map: Mapping[str, str],
    tokens: DataFrame,
    salt_by: str | None = None,
) -> DataFrame:
    for column, domain in domain_map.items():
        df = enrich(
            df,
            dictionary(tokens, domain).toDF(column, "_token"),
            column,
            salt_nulls_by=salt_by,
        )
        df = df.drop(column).withColumnRenamed("_token", column)
    return df
