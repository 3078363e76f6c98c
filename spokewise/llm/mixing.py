"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
queue's cumulative word count, including that document, divided by the source's target. Ordering by
finish time keeps every prefix of the mix at the target proportions, within one document per source.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.errors import InputError
from spokewise.functions import ColumnOrName, alias_columns
from spokewise.llm.documents import KEY, WORD, doc_id, pack_documents, text_or_empty
from spokewise.scaling.joins import broadcast_if_small, join_salted
from spokewise.scaling.scratch import ScratchDirectory, materialize_and_clean_shuffles
from spokewise.scaling.small import create_local_df
from spokewise.session import get_shuffle_partitions

# Weights keyed by source name, or a sequence cycled over the sources sorted by name (nulls last).
Weights = Mapping[str | None, float] | Sequence[float]

MIN_TASK_WORDS = 200_000


@dataclass(frozen=True)
class Mix:
    docs: DataFrame
    _sized: DataFrame
    _draws: DataFrame

    def schedule(self) -> DataFrame:
        """Return doc_id, source, size, epoch, finish time and start offset (in words) per sample."""
        return self._draws.select(
            "doc_id", "source", "size", "epoch", "finish", "start"
        )

    def usage(self) -> DataFrame:
        """Return each document's size, source size, source target and words sampled (``taken``)."""
        sampled_words = self._draws.groupBy(*KEY).agg(F.sum("size").alias("taken"))
        doc_usage = self._sized.join(sampled_words, KEY, "left").fillna(0, "taken")
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the input rows in mix order, once for each time they are sampled.

        Sample offsets are known, so rows are assigned directly to partitions balanced by word count.
        ``orderBy`` would run the join twice, the first time only to sample its range boundaries.
        """
        word_span = (self._draws.agg(F.max("start")).first()[0] or 0) + 1
        num_partitions = min(
            get_shuffle_partitions(self.docs.sparkSession),
            math.ceil(word_span / MIN_TASK_WORDS),
        )
        partition_id = F.expr(
            f"start DIV {math.ceil(word_span / num_partitions)}"
        ).cast("int")
        unique_docs = pack_documents(self.docs, "source").dropDuplicates(KEY)
        sampled = unique_docs.join(self._draws.select(*KEY, "start"), KEY)
        return (
            sampled.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("start")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Sample whole documents by ``source``, up to ``budget`` times the corpus word count.

    The budget is allocated to sources by weight. Each source is capped at ``max_epochs`` times its
    word count; any shortfall is redistributed to the others, and the mix is smaller if they are
    also exhausted. The result is deterministic for a given seed, regardless of input partitioning.

    A null source is treated as a separate source, and sources missing from ``weights`` get weight
    0. Null texts and texts without words are never sampled. Rows with the same id, text and source
    count as one document; a null id is treated like any other id. Ties in finish time are broken by
    source order. Other columns do not affect sampling, and an empty corpus produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or max_epochs < 1
        or not all(0 <= value < math.inf for value in [*weight_values, budget])
    ):
        raise InputError(
            "expected weights and a budget of 0 or more, and at least one epoch"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    doc_sizes = pack_documents(
        docs, "source", doc_id=doc_id(), source="source", size=word_count
    ).drop("row")

    with ScratchDirectory(docs.sparkSession) as scratch:
        doc_sizes = scratch.table(doc_sizes.distinct())
        sources = scratch.table(_weighted_sources(doc_sizes, weights, scratch))
        word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
        sources = sources.withColumn(
            "target", _target_word_count(sources, word_budget, max_epochs)
        )
        # Wrap the join key in a struct to make the join null-safe.
        doc_sizes, sources = (
            df.withColumn("name", F.struct("source")) for df in (doc_sizes, sources)
        )
        doc_stats = join_salted(
            doc_sizes, broadcast_if_small(sources.drop("source")), ["name"], KEY
        )
        doc_stats = materialize_and_clean_shuffles(
            doc_stats.drop("name", "weight", "count")
        )

        queued = doc_stats.filter("size > 0 AND target > 0").drop("source_size")
        queued = queued.withColumn(
            "epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
        )
        queued = queued.withColumn("lot", F.xxhash64(F.lit(seed), "epoch", *KEY))
        queued = _with_running_total(
            queued, F.col("size"), ["queue"], ["epoch", "lot", *KEY], scratch
        )
        finish_times = queued.withColumn(
            "finish", F.col("total") / F.col("target")
        ).drop("total", "lot")
        scheduled = _with_running_total(
            finish_times, F.col("size"), [], ["finish", "queue"], scratch
        )
        samples = scheduled.filter(F.col("total") <= word_budget).withColumn(
            "start", F.expr("total - size")
        )
        return Mix(
            docs,
            doc_stats,
            materialize_and_clean_shuffles(samples.drop("total", "queue", "target")),
        )


def _weighted_sources(
    doc_sizes: DataFrame, weights: Weights, scratch: ScratchDirectory
) -> DataFrame:
    """Return each source's ``source_size``, ``weight`` and 1-based ``queue`` index."""
    sources = doc_sizes.groupBy("source").agg(
        *alias_columns(source_size=F.sum("size"), count=F.count("*"))
    )
    sources = _with_running_total(
        sources, F.lit(1), [], [F.asc_nulls_last("source")], scratch
    )
    sources = sources.withColumnRenamed("total", "queue")
    if not isinstance(weights, Mapping):
        weight_cycle = F.lit([float(weight) for weight in weights])
        return sources.withColumn(
            "weight", weight_cycle[(F.col("queue") - 1) % len(weights)]
        )
    source_weights = ((name, float(weight)) for name, weight in weights.items())
    source_weights = create_local_df(
        doc_sizes.sparkSession, source_weights, "name string, weight double"
    )
    joined = sources.join(
        source_weights, F.col("source").eqNullSafe(F.col("name")), "left"
    )
    return joined.drop("name").fillna(0.0, "weight")


def _target_word_count(
    sources: DataFrame, word_budget: float, max_epochs: int
) -> Column:
    """Compute each source's target word count by weighted water-filling.

    Words per unit of weight increase until the budget is allocated or no source has capacity left.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = capacity <= level * weight
        agg_exprs = F.sum(F.when(is_capped, capacity)), F.sum(
            F.when(~is_capped, weight)
        )
        capped_words, uncapped_weight = sources.agg(*agg_exprs).first()
        next_level = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return F.least(capacity.cast("double"), level * weight)
        level = next_level


def _with_running_total(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    scratch: ScratchDirectory,
) -> DataFrame:
    """Add ``total``, the running sum of ``value``, without sorting an entire group in one task.

    Rows are range-partitioned, and each partition's running sum is offset by the group's total in
    the preceding partitions.
    """
    repartitioned = df.repartitionByRange(*group_cols, *order_cols)
    with_partition_id = scratch.table(
        repartitioned.withColumn("slice", F.spark_partition_id())
    )
    offset_window = Window.partitionBy(*group_cols).orderBy("slice")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    subtotals = with_partition_id.groupBy("slice", *group_cols).agg(
        F.sum(value).alias("sum")
    )
    # Only one group can span a partition boundary, so there is at most one offset row per partition.
    offsets = subtotals.select(
        "slice", *group_cols, F.sum("sum").over(offset_window).alias("carried")
    ).dropna()
    running_window = Window.partitionBy("slice", *group_cols).orderBy(*order_cols)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum(value).over(running_window) + F.coalesce("carried", F.lit(0))
    with_offsets = with_partition_id.join(
        F.broadcast(offsets), ["slice", *group_cols], "left"
    )
    return with_offsets.select(*df.columns, total.alias("total"))
