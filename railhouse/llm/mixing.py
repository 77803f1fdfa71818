"""Upsample and downsample documents so that each source reaches its target word count."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.llm.texts import WORD_PATTERN
from railhouse.operators.columns import unique_column_name
from railhouse.operators.ordered import OrderedGroups
from railhouse.operators.skew import lookup_join, measured
from railhouse.scratch import materialize_as_table, checkpoint

# Expected copies are accumulated as decimals so that rounding error cannot add an extra copy.
_DECIMALS = 12


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    ranked = (
        OrderedGroups.of(sources, [], ["unnamed", "source"])
        .with_row_number("rank")
        .rows
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def _allocate_targets(
    sources: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Allocate target word counts by weight, redistributing the excess from capped sources."""
    weight = F.col("weight")
    capacity = F.col("source_size") * max_copies
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = weight * words_per_weight < capacity
        remaining_budget = F.sum("source_size") * fraction - F.sum(
            F.when(is_uncapped, 0).otherwise(capacity)
        )
        rate_expr = F.try_divide(remaining_budget, F.sum(F.when(is_uncapped, weight)))
        new_rate, num_uncapped = sources.agg(rate_expr, F.count_if(is_uncapped)).first()
        if new_rate is None or num_uncapped == prev_num_uncapped:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, capacity)
            )
        words_per_weight = max(new_rate, words_per_weight)
        prev_num_uncapped = num_uncapped


def _boundaries_crossed(rank: Column, seed: int) -> Column:
    """Count the integers that the source's running sum of expected copies crosses at this document."""
    rate = F.zeroifnull(F.try_divide("target", "source_size")).cast(
        f"decimal(18,{_DECIMALS})"
    )
    source_hash = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(10**_DECIMALS))
    offset = source_hash.cast(f"decimal({_DECIMALS},0)") * F.lit(
        Decimal(1).scaleb(-_DECIMALS)
    )
    running_sum = rank.cast("decimal(16,0)") * rate + offset
    return (F.floor(running_sum) - F.floor(running_sum - rate)).cast("int")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with doc_id, source, size, source_size, target and copies per document.

    Sizes and per-source targets are word counts. The total budget is ``fraction`` of all words,
    split across sources by ``weights``, a table of ``source`` and ``weight``. Each target is capped
    at ``max_copies`` times the source's size.

    Copies are drawn by systematic sampling: each source keeps a running sum of expected copies,
    starting at a random offset, and a document is sampled once for each integer the sum crosses.
    Its copy count is therefore the expected value rounded up or down. Documents are sorted by size,
    so a source misses its target by at most the size of its largest document. The sum is computed
    over equal-sized ranges, so a large source is spread across many tasks.

    Null and blank texts have size 0. Null is a valid source and a valid id. Sources with no words
    or no positive weight get no copies, and duplicate weight entries are summed. Ties on size are
    broken by a seeded hash of the id. Rows with the same source and id count as one document, with
    their sizes summed. Empty input produces an empty result, and other columns are ignored.
    """
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
    row_sizes = docs.select("doc_id", "source", word_count.alias("words"))
    doc_sizes = materialize_as_table(
        row_sizes.groupBy("doc_id", "source").agg(F.sum("words").alias("size"))
    )

    total_weight = F.sum(F.col("weight").cast("double")).alias("weight")
    sources = lookup_join(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.where(F.col("weight") > 0).groupBy("source").agg(total_weight),
        ["source"],
        "left",
    )
    targets = _allocate_targets(
        checkpoint(sources.fillna({"weight": 0.0})), fraction, max_copies
    )

    hashed = doc_sizes.withColumn("lot", F.xxhash64("doc_id", F.lit(seed)))
    ordered = OrderedGroups.of(hashed, ["source"], ["size", "lot", "doc_id"])
    ranked = lookup_join(
        ordered.with_row_number("rank").rows, measured(targets), ["source"]
    )
    copies = _boundaries_crossed(F.col("rank"), seed).alias("copies")
    return ranked.select("doc_id", "source", "size", "source_size", "target", copies)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from :func:`plan_mix`, keeping all columns."""
    aliases = {
        name: unique_column_name(docs, name) for name in ("doc_id", "source", "copies")
    }
    sampled = (
        plan.where(F.col("copies") > 0).select(*aliases).withColumnsRenamed(aliases)
    )
    join_conditions = [
        F.col(key).eqNullSafe(F.col(aliases[key])) for key in ("doc_id", "source")
    ]
    copy_number = F.explode(F.sequence(F.lit(1), F.col(aliases["copies"])))
    replicated = docs.join(measured(sampled), join_conditions).withColumn(
        aliases["copies"], copy_number
    )
    return replicated.drop(*aliases.values())
