"""Greedy one-to-one matching of two tables by closest amount, without enumerating every candidate pair.

Rows with the same side, owner, period and amount share their candidates, so they form one ``queue``, ordered by id.
Each queue is compared only with the nearest queue above and below it on each of its links. Queues with the same
nearest neighbours are merged by id into a ``party``. No other pair can take priority over two parties that are mutual
best matches, so each iteration matches all such parties at once.

Rows compete only within their ``market``: one connected component of linked owners in one period. Iteration is needed
only while a market is too large for a single task; one that fits is matched completely in that task. After each
iteration, larger markets are partitioned into amount ranges that do fit, and each task matches the pairs that rows
outside its range cannot affect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.operators.graphs import connected_components
from dealflow.operators.joins import anti_join, join_required, keep_members
from dealflow.operators.markets import match_market, match_amount_range
from dealflow.operators.ranking import top_per_group, with_positions
from dealflow.operators.rows import conform, union_tables
from dealflow.operators.skew import group_limit
from dealflow.sources.scratch import materialize


def match_closest(rows: DataFrame, links: DataFrame, tolerance: float) -> DataFrame:
    """Return the pairs (``left_id``, ``right_id``) found by repeatedly taking the best pair of unmatched rows.

    ``rows`` has ``is_left``, a unique ``id``, ``owner``, ``period`` and ``amount``. A left and a right row are
    candidates if ``links`` (``left_owner``, ``right_owner``) joins their owners, their periods are equal, and their
    amounts differ by at most ``tolerance`` or one is null. Smaller differences come first and unknown ones last;
    ties are broken by left id, then right id. A null owner or period never matches.

    No task holds much more than ``group_limit`` rows of a market, each counted once per link. A larger market takes
    a few iterations, with cost proportional to its unmatched rows. A chain of amounts in which each pair depends on
    the previous one advances by about ``group_limit`` rows per iteration.
    """
    endpoints = materialize(_explode_link_endpoints(links))
    rows = rows.select("is_left", "id", "owner", "period", "amount").dropna(
        subset=["period"]
    )
    rows = materialize(
        join_required(rows, _cluster_owners(endpoints), "is_left", "owner")
    )
    amount_matches = _match_known_amounts(
        rows.dropna(subset=["amount"]), endpoints, tolerance
    )
    # Assign placeholder amounts in the order known left, null right, null left, known right, so that the adjacent
    # categories are exactly those that can still match.
    is_left = F.col("is_left")
    has_amount = F.isnotnull("amount")
    placeholder = (
        F.when(is_left & has_amount, 0.0)
        .when(~is_left & ~has_amount, 1.0)
        .when(is_left, 2.0)
        .otherwise(3.0)
    )
    unmatched = materialize(
        _filter_unmatched(rows, amount_matches).withColumn("amount", placeholder)
    )
    return union_tables(
        amount_matches, _match_known_amounts(unmatched, endpoints, tolerance=1.0)
    )


def _explode_link_endpoints(links: DataFrame) -> DataFrame:
    """Return two rows per distinct ``link``, one for each of its owners."""
    links = links.select("left_owner", "right_owner").dropna().distinct()
    link = F.struct("left_owner", "right_owner")
    return union_tables(
        conform(links, is_left=F.lit(True), owner="left_owner", link=link),
        conform(links, is_left=F.lit(False), owner="right_owner", link=link),
    )


def _cluster_owners(endpoints: DataFrame) -> DataFrame:
    """Return each owner's degree as ``links`` and its connected component as ``cluster``."""

    def node(is_left: bool, owner: str) -> Column:
        return F.struct(F.lit(is_left).alias("is_left"), F.col(owner).alias("owner"))

    edges = conform(
        endpoints.filter("is_left"),
        node=node(True, "owner"),
        neighbour=node(False, "link.right_owner"),
    )
    clusters = connected_components(edges).select(
        "node.*", F.col("component").alias("cluster")
    )
    degrees = endpoints.groupBy("is_left", "owner").agg(F.count("*").alias("links"))
    return join_required(degrees, clusters, "is_left", "owner")


def _match_known_amounts(
    rows: DataFrame, endpoints: DataFrame, tolerance: float
) -> DataFrame:
    """Match rows with non-null amounts. Each iteration matches at least the best remaining pair in each market."""
    queue = F.struct("is_left", "owner", "period", "amount")
    market = F.struct("cluster", "period")
    waiting = conform(rows, "id", "links", queue=queue, market=market)
    pairs = []
    while True:
        market_sizes = waiting.groupBy("market").agg(F.sum("links").alias("size"))
        oversized = materialize(
            market_sizes.filter(F.col("size") > group_limit(rows.sparkSession))
        )
        pairs.append(
            materialize(
                _match_by_market(
                    anti_join(waiting, oversized, "market"), endpoints, tolerance
                )
            )
        )
        if oversized.isEmpty():
            return union_tables(*pairs)
        waiting = materialize(keep_members(waiting, oversized, "market"))
        nearest = materialize(
            _filter_nearest(_find_candidates(waiting, endpoints, tolerance))
        )
        parties = materialize(_parties(nearest))
        choices = materialize(_select_best_candidates(nearest, parties))
        pairs.append(
            materialize(_settle(join_required(waiting, parties, "queue"), choices))
        )
        waiting = materialize(
            _filter_unmatched(keep_members(waiting, parties, "queue"), pairs[-1])
        )
        pairs.append(materialize(_match_by_range(waiting, endpoints, tolerance)))
        waiting = materialize(_filter_unmatched(waiting, pairs[-1]))


def _match_by_market(
    waiting: DataFrame, endpoints: DataFrame, tolerance: float
) -> DataFrame:
    """Match each market in a single task. Most have at most two rows and need only an aggregation, not the UDF."""
    market_window = Window.partitionBy("market")
    is_left = F.col("is_left")
    rows = conform(
        _join_partners(waiting.select("id", "market", "queue.*"), endpoints),
        *("market", "link", "id", "is_left", "owner", "amount", "partner"),
        rank=F.rank().over(market_window.orderBy("id")),
        is_contested=F.count("*").over(market_window) > 2,
    )
    gap = (F.max("amount") - F.min("amount")).alias("gap")
    candidates = (
        rows.filter("NOT is_contested")
        .groupBy("market", "link")
        .agg(*_left_right_ids(is_left), gap)
    )
    simple_pairs = (
        candidates.filter(F.col("gap") <= tolerance)
        .select("left_id", "right_id")
        .dropna()
    )
    contested = rows.filter("is_contested").drop("link").groupBy("market")
    return simple_pairs.union(
        contested.applyInArrow(
            lambda table: match_market(table, tolerance), simple_pairs.schema
        )
    )


def _match_by_range(
    waiting: DataFrame, endpoints: DataFrame, tolerance: float
) -> DataFrame:
    """Split markets into amount ranges of ``group_limit`` rows and return the pairs each range determines alone."""
    offset = F.col("preceding")
    link_count = F.col("links")
    bucketed = conform(
        with_positions(
            waiting, ["market"], [F.col("queue.amount"), F.col("id")], link_count
        ),
        *("id", "market", "queue.*"),
        stretch=F.call_function(
            "div", offset, F.lit(group_limit(waiting.sparkSession))
        ),
        is_lowest=offset == 0,
        is_highest=offset + link_count == F.col("group_weight"),
    )
    rank = F.rank().over(Window.partitionBy("market", "stretch").orderBy("id"))
    ranges = (
        _join_partners(bucketed, endpoints)
        .drop("link")
        .withColumn("rank", rank)
        .groupBy("market", "stretch")
    )
    schema = waiting.select(*_left_right_ids(F.col("queue.is_left"))).schema
    return ranges.applyInArrow(
        lambda table: match_amount_range(table, tolerance), schema
    )


def _join_partners(rows: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return each row once per ``link`` of its owner, with the link's other owner as ``partner``."""
    partner = F.when(F.col("is_left"), F.col("link.right_owner")).otherwise(
        F.col("link.left_owner")
    )
    return join_required(rows, endpoints, "is_left", "owner").withColumn(
        "partner", partner
    )


def _find_candidates(
    waiting: DataFrame, endpoints: DataFrame, tolerance: float
) -> DataFrame:
    """Return each ``queue``'s nearest opposite-side queues (``choice``), their first id (``head``) and the ``gap``."""
    heads = (
        waiting.groupBy("queue").agg(F.min("id").alias("head")).select("*", "queue.*")
    )
    ranked = join_required(heads, endpoints, "is_left", "owner")
    is_left = F.col("is_left")
    for name, is_on_side in (("lefts_below", is_left), ("rights_below", ~is_left)):
        counted = with_positions(
            ranked,
            ["link", "period"],
            [F.col("amount"), is_left],
            is_on_side.cast("long"),
        )
        ranked = counted.withColumnRenamed("preceding", name).drop("group_weight")
    own_rank = F.when(is_left, F.col("lefts_below")).otherwise(F.col("rights_below"))
    next_rank = F.col("lefts_below") + F.col("rights_below") - own_rank
    probes = conform(
        ranked,
        "link",
        "period",
        "queue",
        side=~is_left,
        rank=F.explode(F.array(next_rank - 1, next_rank)),
    )
    targets = conform(
        ranked, "link", "period", "head", choice="queue", side=is_left, rank=own_rank
    )
    candidates = probes.join(targets, ["link", "period", "side", "rank"])
    gap = F.abs(F.col("queue.amount") - F.col("choice.amount"))
    return conform(
        candidates.filter(gap <= tolerance), "queue", "choice", "head", gap=gap
    )


def _filter_nearest(candidates: DataFrame) -> DataFrame:
    """Keep each queue's candidates with the smallest gap, including ties."""
    rank = F.rank().over(Window.partitionBy("queue").orderBy("gap"))
    return candidates.withColumn("place", rank).filter("place = 1").drop("place")


def _parties(nearest: DataFrame) -> DataFrame:
    """Assign each ``queue`` a ``party`` key: its gap and a 128-bit hash of the set of queues at that distance."""
    digests = (F.bit_xor(F.xxhash64(F.lit(seed), "choice")) for seed in range(2))
    return nearest.groupBy("queue").agg(F.struct(F.min("gap"), *digests).alias("party"))


def _select_best_candidates(nearest: DataFrame, parties: DataFrame) -> DataFrame:
    """Select each ``party``'s best ``choice``, valid for ids below ``rival``, an equally close runner-up's first id."""
    candidates = join_required(
        join_required(nearest, parties, "queue"),
        parties.toDF("choice", "chosen"),
        "choice",
    )
    heads = candidates.groupBy("party", "chosen").agg(F.min("head").alias("head"))
    top_two = top_per_group(heads, ["party"], [F.col("head")], 2).groupBy("party")
    is_best = F.col("place") == 1
    best_party = F.max(F.when(is_best, F.col("chosen")))
    runner_up_id = F.max(F.when(~is_best, F.col("head")))
    return top_two.agg(best_party.alias("choice"), runner_up_id.alias("rival"))


def _settle(waiting: DataFrame, choices: DataFrame) -> DataFrame:
    """Match the rows of mutually best parties in id order, until either runs out or reaches the ``rival`` id."""
    reversed_choices = conform(choices, "rival", party="choice", choice="party")
    mutual = reversed_choices.join(
        choices.drop("rival"), ["party", "choice"], "left_semi"
    )
    eligible = join_required(waiting, mutual, "party").filter(
        F.isnull("rival") | (F.col("id") < F.col("rival"))
    )
    ranks = with_positions(eligible, ["party"], [F.col("id")], F.lit(1)).groupBy(
        F.least("party", "choice"), "preceding"
    )
    return (
        ranks.agg(*_left_right_ids(F.col("queue.is_left")))
        .select("left_id", "right_id")
        .dropna()
    )


def _left_right_ids(is_left: Column) -> tuple[Column, Column]:
    """Build the ``left_id`` and ``right_id`` aggregates for a group with at most one row per side."""
    return F.max(F.when(is_left, F.col("id"))).alias("left_id"), F.max(
        F.when(~is_left, F.col("id"))
    ).alias("right_id")


def _filter_unmatched(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    return anti_join(
        rows, pairs.select(F.explode(F.array("left_id", "right_id")).alias("id")), "id"
    )
