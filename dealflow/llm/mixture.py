"""Deficit round-robin scheduling (Shreedhar and Varghese, 1995) of any number of token queues, using DataFrames.

Each round credits every queue with its share of one quantum. Once a queue has enough credit, it emits one quantum (a
turn) and carries the remainder forward as its deficit. Credit is cumulative, so a turn's round can be computed from its
token offset in the queue, regardless of partitioning. Sorting turns by round gives the output token stream.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.operators.ranking import positions_in_blocks
from dealflow.session import shuffle_partitions

Weights = Mapping[str | None, float]

_BLOCKS_PER_PARTITION = 4
_OVERDRAFT_STEPS = 1 << 20


def with_shares(runs: DataFrame, weights: Weights | None) -> DataFrame:
    """Add the source's mixture ``share`` and its ``waits`` flag to each stored run of ``held`` tokens.

    Sources not listed in ``weights`` split the ``None`` key's weight in proportion to their ``queue_tokens``. A
    zero-weight source is deferred (``waits``) until the others are exhausted; its share is its fraction of all tokens.
    """
    weights = weights or {None: 1.0}
    listed = {
        source: weight for source, weight in weights.items() if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(listed)).cast("array<string>"),
        F.lit(list(map(float, listed.values()))),
    )
    explicit_weight = F.try_element_at(weight_map, F.col("source")).cast("double")
    total_tokens, unlisted_tokens = runs.agg(
        F.sum("held"), F.sum(F.when(explicit_weight.isNull(), F.col("held")))
    ).first()
    weight = F.coalesce(
        explicit_weight,
        F.col("queue_tokens") / (unlisted_tokens or 1) * weights.get(None, 0.0),
    )
    share = F.when(weight > 0, weight / (sum(weights.values()) or 1)).otherwise(
        F.col("queue_tokens") / (total_tokens or 1)
    )
    return runs.withColumns({"share": share, "waits": weight == 0})


def overdraft(queue: Column) -> Column:
    """Return the fraction of a turn that a queue may emit before it has the credit. Without this deterministic jitter,
    all small queues of the same size would be scheduled in the same round and crowd out the others.
    """
    return F.pmod(F.xxhash64(queue), F.lit(_OVERDRAFT_STEPS)) / _OVERDRAFT_STEPS


def schedule_documents(queued_docs: DataFrame, quantum: int) -> DataFrame:
    """Split documents at turn boundaries and return each part's ``row``, ``start`` offset and stream ``position``.

    ``queued_docs`` has one record per document: ``row``, ``doc_tokens``, ``queue``, ``ahead`` (its token offset in the
    queue), and the queue's ``queue_tokens``, ``share`` and ``waits``. ``start`` is relative to the document.
    """
    doc_start = F.col("ahead")
    doc_end = F.col("ahead") + F.col("doc_tokens")
    turn = F.col("turn")
    turns = queued_docs.withColumn(
        "turn",
        F.explode(
            F.sequence(doc_start - doc_start % quantum, doc_end - 1, F.lit(quantum))
        ),
    )
    required_credit = turn + F.least(F.col("queue_tokens") - turn, F.lit(quantum)) * (
        1 - overdraft(F.col("queue"))
    )
    parts = turns.select(
        "row",
        "waits",
        "queue",
        "ahead",
        F.ceil(required_credit / (F.col("share") * quantum)).alias("round"),
        (F.greatest(turn, doc_start) - doc_start).alias("start"),
        (F.least(turn + quantum, doc_end) - F.greatest(turn, doc_start)).alias(
            "length"
        ),
    )
    # Rounds emit fewer tokens as queues drain, so bucket them on a log scale to bound the tokens sorted per block.
    bucket = F.floor(
        F.log1p("round")
        * _BLOCKS_PER_PARTITION
        * shuffle_partitions(queued_docs.sparkSession)
    )
    blocks = parts.withColumn(
        "block", bucket + F.shiftleft(F.col("waits").cast("long"), 40)
    )
    positioned = positions_in_blocks(
        blocks,
        [],
        list(map(F.col, ("round", "queue", "ahead", "start"))),
        F.col("length"),
    )
    return positioned.select("row", "start", F.col("preceding").alias("position"))
