"""Record linkage from source B companies to source A organizations, trained on the manually curated crosswalk.

Candidate pairs come from blocking keys: the exact name, the name with one typo, its first word or the web host. A
logistic regression, trained on the closest candidates of the linked companies, scores them. Each company is matched to
the highest-scoring organization that shares a blocking key with it. In large blocks, upper bounds derived from the
model weights prune the pairs that cannot be the best match.
"""

from __future__ import annotations

from math import inf
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.flags import flag
from dealflow.functions.text import fold_case, web_host
from dealflow.learning.blocking import Blocks, all_candidates, candidates
from dealflow.learning.descriptions import words
from dealflow.learning.holdout import TEST, is_test, number_held_out
from dealflow.learning.pruning import likely_pairs
from dealflow.operators.joins import (
    enrich,
    anti_join,
    join_required,
    keep_members,
    flag_matches,
)
from dealflow.operators.ranking import greatest_per_key
from dealflow.operators.rows import conform, union_tables
from dealflow.session import overridden
from dealflow.sources.scratch import materialize, materialize_all

# Legal-form suffixes, which the vendors include inconsistently.
LEGAL_FORMS = (
    "ag",
    "bv",
    "co",
    "corp",
    "gmbh",
    "inc",
    "llc",
    "ltd",
    "plc",
    "pte",
    "sa",
    "sas",
)

# Number of segments per name for fuzzy blocking. A single typo affects one segment and leaves the others unchanged.
NAME_SEGMENTS = 4

MIN_LINK_SCORE = 0.5
RIDGE_PENALTY = 0.01
MAX_ITERATIONS = 20

# All record columns used to compute a candidate pair's features.
_SCORING_INPUTS = ("names", "host", "country", "words")

# Blocks larger than this are pruned by score bounds instead of paired exhaustively. This never changes the result.
CROWDED_ABOVE = 16

# Round scores so that floating-point error cannot break ties between candidates.
_SCORE_DIGITS = 6

# Spark estimates a join input's size from its compressed files, even after each record is exploded into dozens of
# blocking keys or attributes. Broadcasting such an input would collect it on the driver, so force shuffle joins.
_DISABLE_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


class LinkFeatures[T](NamedTuple):
    """The features of a candidate pair, each between 0 and 1, or the corresponding model weights."""

    by_name: T
    by_host: T
    same_country: T
    other_country: T
    similar_name: T
    other_host: T
    nested_host: T
    common_words: T


class LinkModel(NamedTuple):
    intercept: float
    weights: LinkFeatures[float]

    def score(self, pairs: DataFrame) -> DataFrame:
        """Compute the match probability of each candidate pair."""
        terms = (
            F.col("evidence")[index] * weight
            for index, weight in enumerate(self.weights)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        return conform(
            pairs, "company_id", "org_uuid", score=F.round(probability, _SCORE_DIGITS)
        )


def suggest_links(
    organizations: DataFrame, b_companies: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return the best-matching organization and its ``score`` for each unlinked or held-out company, or nulls."""
    with overridden(organizations.sparkSession, _DISABLE_BROADCAST_CONF):
        return materialize(_find_best_links(organizations, b_companies, crosswalk))


def _find_best_links(
    organizations: DataFrame, b_companies: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    valid_links = keep_members(crosswalk, organizations, "profile_url")
    training_links = materialize(_get_training_links(valid_links, b_companies))
    country_mapping = _infer_country_mapping(training_links, organizations, b_companies)
    a_records, b_records = materialize_all(
        _normalize_a_records(organizations),
        _normalize_b_records(b_companies, country_mapping),
    )

    companies = flag_matches(
        b_companies.select("company_id"), valid_links, "company_id", name="linked"
    )
    companies_to_match = conform(
        companies.filter(~F.col("linked") | number_held_out("company_id")),
        "company_id",
        split_name=F.when(F.col("linked"), TEST).otherwise("unlinked"),
    )
    model = _fit(_build_training_examples(a_records, b_records, training_links))
    scores = _score_candidates(
        a_records, keep_members(b_records, companies_to_match, "company_id"), model
    )
    best_matches = greatest_per_key(scores, ["company_id"], ["score"])
    return companies_to_match.join(
        best_matches.filter(F.col("score") >= MIN_LINK_SCORE), "company_id", "left"
    )


def evaluate_link_suggestions(
    suggestions: DataFrame, organizations: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return one row with the precision and recall of the suggestions for held-out companies."""
    test_df = enrich(
        suggestions.filter(is_test()),
        organizations.select("org_uuid", "profile_url"),
        "org_uuid",
    )
    true_positives = F.count_if("right")
    return flag_matches(
        test_df, crosswalk, "company_id", "profile_url", name="right"
    ).agg(
        F.count("*").alias("test_rows"),
        F.try_divide(true_positives, F.count("org_uuid")).alias("precision"),
        F.try_divide(true_positives, F.count("*")).alias("recall"),
    )


def _get_training_links(crosswalk: DataFrame, b_companies: DataFrame) -> DataFrame:
    """Exclude links that reference a held-out company by either ``company_id`` or ``registry_id``."""
    is_held_out = number_held_out("company_id")
    return anti_join(
        crosswalk.filter(~is_held_out), b_companies.filter(is_held_out), "registry_id"
    )


def _infer_country_mapping(
    links: DataFrame, organizations: DataFrame, b_companies: DataFrame
) -> DataFrame:
    """Map each source B ``nation`` code to the most frequent source A ``country`` among its linked companies."""
    nations = conform(b_companies, "company_id", nation=F.upper("nation_code"))
    nations_by_url = join_required(
        links.select("company_id", "profile_url").distinct(), nations, "company_id"
    )
    countries = conform(
        organizations, "profile_url", country=F.upper("country_code")
    ).distinct()
    cooccurrences = join_required(
        nations_by_url.groupBy("profile_url", "nation").count(),
        countries,
        "profile_url",
    ).dropna()
    link_counts = cooccurrences.groupBy("nation", "country").agg(
        F.sum("count").alias("links")
    )
    return greatest_per_key(link_counts, ["nation"], ["links"]).drop("links")


def _normalize_a_records(organizations: DataFrame) -> DataFrame:
    return conform(
        organizations,
        "org_uuid",
        "profile_url",
        names=_normalize_names("org_name"),
        host=fold_case(web_host("homepage_url")),
        country=F.upper("country_code"),
        slogan=F.xxhash64(fold_case(F.trim("short_description"))),
        words=words("short_description", "long_description"),
    )


def _normalize_b_records(
    b_companies: DataFrame, country_mapping: DataFrame
) -> DataFrame:
    return conform(
        enrich(
            b_companies.withColumn("nation", F.upper("nation_code")),
            country_mapping,
            "nation",
        ),
        "company_id",
        names=_normalize_names("company_name", "alias_name", "legal_name"),
        host=fold_case(web_host("website")),
        country="country",
        slogan=F.xxhash64(fold_case(F.trim("busdesc_short"))),
        words=words("busdesc_short", "business_desc"),
    )


def _normalize_names(*columns: str) -> Column:
    return F.array_distinct(F.array_compact(F.array(*map(_normalize_name, columns))))


def _normalize_name(column: str) -> Column:
    """Lowercase a name and strip punctuation and legal-form suffixes. Return null if the result is empty."""
    cleaned = F.trim(F.regexp_replace(fold_case(column), r"[^\p{L}\p{N}]+", " "))
    return F.nullif(
        F.regexp_replace(cleaned, rf"(?: (?:{'|'.join(LEGAL_FORMS)})\b)++$", ""),
        F.lit(""),
    )


def _build_training_examples(
    a_records: DataFrame, b_records: DataFrame, links: DataFrame
) -> DataFrame:
    """Label the linked companies' closest candidates, adding all other candidates if either class is missing."""
    linked = keep_members(b_records, links, "company_id")
    join_sides = _prepare_join_sides(a_records, linked)
    closest_pairs = materialize(
        _label_candidates(
            _build_candidate_pairs(candidates(*join_sides), a_records, linked), links
        )
    )
    if closest_pairs.select("label").distinct().count() > 1:
        return closest_pairs
    all_pairs = _label_candidates(
        _build_candidate_pairs(all_candidates(*join_sides), a_records, linked), links
    )
    return materialize(
        union_tables(
            closest_pairs, anti_join(all_pairs, closest_pairs, "company_id", "org_uuid")
        )
    )


def _score_candidates(
    a_records: DataFrame, b_records: DataFrame, model: LinkModel
) -> DataFrame:
    """Score all pairs in small blocks, and the pairs in large blocks that could be the best match."""
    blocks = Blocks.of(*_prepare_join_sides(a_records, b_records))
    is_large_block = F.col("sharers") > CROWDED_ABOVE

    def score_pairs(pairs: DataFrame) -> DataFrame:
        return model.score(
            _build_candidate_pairs(blocks.shared_by(pairs), a_records, b_records)
        )

    small_block_scores = materialize(
        score_pairs(
            blocks._replace(searches=blocks.searches.filter(~is_large_block)).pairs()
        )
    )
    large_block_searches = blocks.searches.filter(is_large_block)
    if large_block_searches.isEmpty():
        return small_block_scores
    queries = b_records.withColumnRenamed("company_id", "asker")
    members = a_records.withColumnRenamed("org_uuid", "member")
    best_scores = small_block_scores.groupBy(F.col("company_id").alias("asker")).agg(
        F.max("score").alias("best")
    )
    bounds = _add_country_blocks(
        enrich(large_block_searches, best_scores, "asker"), queries, "asker"
    ).withColumn("needed", _required_similarity(model))
    max_contributions = max(model.weights.similar_name, 0.0), max(
        model.weights.common_words, 0.0
    )
    feasible_searches = materialize(
        bounds.filter(F.col("needed") <= sum(max_contributions)).select(
            "asker", "block", "needed"
        )
    )
    block_index = _add_country_blocks(blocks.placed, members, "member").select(
        "member", "block"
    )
    return union_tables(
        small_block_scores,
        score_pairs(
            likely_pairs(
                feasible_searches, block_index, queries, members, max_contributions
            )
        ),
    )


def _add_country_blocks(
    block_rows: DataFrame, records: DataFrame, role: str
) -> DataFrame:
    """Emit each row for its block and its country sub-block (``at_home``), where the similarity threshold is lower."""
    expanded = join_required(block_rows, records.select(role, "country"), role)
    expanded = expanded.withColumn("at_home", F.explode(F.lit([False, True]))).filter(
        "NOT at_home OR country IS NOT NULL"
    )
    return expanded.withColumn(
        "block", F.xxhash64("block", F.when(F.col("at_home"), F.col("country")))
    )


def _required_similarity(model: LinkModel) -> Column:
    """Compute the minimum logit contribution required from name and word similarity.

    Below it, a pair that shares only large blocks cannot reach both ``MIN_LINK_SCORE`` and the current ``best`` score.
    """
    weights = model.weights
    max_contributions = LinkFeatures(*(max(weight, 0.0) for weight in model.weights))

    def compute_key_bound(kind: str, max_contribution: float) -> Column:
        inverse_block_size = F.when(
            F.col("kind") == kind, 1 / F.col("sharers")
        ).otherwise(0)
        return max_contribution * F.max(inverse_block_size).over(
            Window.partitionBy("asker")
        )

    country_bound = F.when(F.col("at_home"), weights.same_country).otherwise(
        max_contributions.other_country
    )
    host_bound = F.when(F.col("kind") == "host", weights.nested_host).otherwise(
        max_contributions.other_host + max_contributions.nested_host
    )
    max_base_logit = (
        model.intercept
        + compute_key_bound("name", max_contributions.by_name)
        + compute_key_bound("host", max_contributions.by_host)
        + country_bound
        + host_bound
    )
    threshold = F.greatest("best", F.lit(MIN_LINK_SCORE)) - 10.0**-_SCORE_DIGITS
    return F.ln(threshold / (1 - threshold)) - max_base_logit


def _prepare_join_sides(
    a_records: DataFrame, b_records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the companies as the query side (``asker``) and the organizations as the index side (``member``)."""
    return _to_search_records(
        b_records, "company_id", length_slips=(-1, 0, 1)
    ), _to_search_records(a_records, "org_uuid", (0,))


def _build_candidate_pairs(
    block_matches: DataFrame, a_records: DataFrame, b_records: DataFrame
) -> DataFrame:
    """Compute features for each pair in ``block_matches``. ``by_name`` and ``by_host`` are inverse block sizes."""
    inverse_block_sizes = {
        kind: F.max(F.when(F.col("kind") == kind, 1 / F.col("sharers")))
        for kind in ("name", "host")
    }
    pairs = block_matches.groupBy(
        F.col("asker").alias("company_id"), F.col("member").alias("org_uuid")
    )
    return _compute_pair_features(
        pairs.agg(
            *(value.alias(f"by_{kind}") for kind, value in inverse_block_sizes.items())
        ),
        a_records,
        b_records,
    )


def _to_search_records(
    records: DataFrame, key: str, length_slips: tuple[int, ...]
) -> DataFrame:
    """Convert records to the input schema of ``candidates``, with blocking keys and hashed attributes."""

    def build_blocking_key(kind: str, *parts: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.xxhash64(F.lit(kind), *parts).alias("block")
        )

    def build_name_keys(name: Column) -> Column:
        # The other spelling may be one character longer or shorter. Omitted segments overlap by one for transpositions.
        def build_fuzzy_key(variant: Column) -> Column:
            length = F.length(name) + variant["slip"]
            segment = variant["segment"]
            start, end = (
                F.floor(length * boundary / NAME_SEGMENTS).cast("int")
                for boundary in (segment, segment + 1)
            )
            return build_blocking_key(
                "slip",
                length,
                segment,
                F.left(name, start),
                F.right(name, length - end - 1),
            )

        variants = F.expr(f"array({', '.join(variant_exprs)})")
        exact_keys = F.array(
            build_blocking_key("name", name),
            build_blocking_key("lead", F.substring_index(name, " ", 1)),
        )
        return F.concat(exact_keys, F.transform(variants, build_fuzzy_key))

    def hash_attributes(kind: str, values: Column | str) -> Column:
        return F.transform(
            F.array_compact(values), lambda value: F.xxhash64(F.lit(kind), value)
        )

    variant_exprs = [
        f"struct({length_delta} AS slip, {index} AS segment)"
        for length_delta in length_slips
        for index in range(NAME_SEGMENTS)
    ]
    host_keys = F.transform(
        F.array_compact(F.array("host")), lambda host: build_blocking_key("host", host)
    )
    scalar_hashes = (
        hash_attributes(name, F.array(name)) for name in ("host", "country", "slogan")
    )
    return conform(
        records,
        key=key,
        clues=F.array_union(
            F.flatten(F.transform("names", build_name_keys)), host_keys
        ),
        details=F.concat(
            *scalar_hashes,
            hash_attributes("name", "names"),
            hash_attributes("word", "words"),
        ),
        inputs=F.struct(*_SCORING_INPUTS),
    )


def _compute_pair_features(
    candidate_pairs: DataFrame, a_records: DataFrame, b_records: DataFrame
) -> DataFrame:
    """Build the ``evidence`` feature array for each candidate pair, with every value between 0 and 1."""
    scoring_inputs = F.struct(*_SCORING_INPUTS)
    a_side = conform(a_records, "org_uuid", "profile_url", a=scoring_inputs)
    b_side = conform(b_records, "company_id", b=scoring_inputs)
    pairs = join_required(
        join_required(candidate_pairs, a_side, "org_uuid"), b_side, "company_id"
    )
    num_common_words = F.size(F.array_intersect("a.words", "b.words"))
    features = LinkFeatures(
        by_name=F.col("by_name"),
        by_host=F.col("by_host"),
        same_country=flag(F.col("a.country") == F.col("b.country")),
        other_country=flag(F.col("a.country") != F.col("b.country")),
        similar_name=F.array_max(
            F.transform(
                "b.names",
                lambda name: _levenshtein_similarity(name, F.get("a.names", 0)),
            )
        ),
        other_host=1 - _levenshtein_similarity(F.col("a.host"), F.col("b.host")),
        nested_host=flag(
            F.contains("a.host", "b.host") | F.contains("b.host", "a.host")
        ),
        common_words=F.try_divide(
            num_common_words, F.size("a.words") + F.size("b.words") - num_common_words
        ),
    )
    filled_features = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    ]
    return conform(
        pairs,
        "company_id",
        "org_uuid",
        "profile_url",
        evidence=F.array(*filled_features),
    )


def _levenshtein_similarity(first: Column, second: Column) -> Column:
    return 1 - F.levenshtein(first, second) / F.greatest(
        F.length(first), F.length(second)
    )


def _label_candidates(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the pair is a known link, 0 if the company is linked only to other organizations."""
    flagged = flag_matches(pairs, links, "company_id", "profile_url", name="right")
    return conform(flagged, *pairs.columns, label=F.col("right").cast("double"))


def _fit(train_df: DataFrame) -> LinkModel:
    """Fit a logistic regression on ``train_df``. Return a constant-score model if either class is missing."""
    (positive_rate,) = train_df.agg(F.avg("label")).first()
    if positive_rate in (None, 0, 1):
        return LinkModel(
            inf if positive_rate else -inf,
            LinkFeatures(*[0.0] * len(LinkFeatures._fields)),
        )
    estimator = LogisticRegression(regParam=RIDGE_PENALTY, maxIter=MAX_ITERATIONS)
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.col("evidence")))
    )
    return LinkModel(
        model.intercept, LinkFeatures(*map(float, model.coefficients.toArray()))
    )
