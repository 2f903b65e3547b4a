"""Mix data sources to target weights using weighted fair queueing.

Each source queues its documents in random order, once per epoch. An entry's virtual finish time
is its source's cumulative word count, including that entry, divided by the source's weight.
All entries are sorted by finish time and truncated at the word budget. Every prefix of this
schedule samples the sources in proportion to their weights. When a source is exhausted, its share
is redistributed to the remaining sources by weight.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.llm.documents import document_key, word_count
from curbstone.llm.ordering import with_prefix_sum
from curbstone.operators.lookup import Lookup

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`, available as a schedule, an allocation or sampled rows."""

    _documents: DataFrame
    _served: DataFrame
    _sources: Lookup
    _max_epochs: int
    _seed: int

    def schedule(self) -> DataFrame:
        """Return the training order: one row per document use, at word offset ``position``."""
        return self._served.select(
            "position", "doc_id", "queue.source", "ticket.epoch", "size", "finish"
        )

    def allocation(self) -> DataFrame:
        """Return each row's ``size``, sampled word count (``taken``) and source ``target``."""
        df = self._with_repeats(self._documents)
        sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
        return df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "queue.source",
            "weight",
            "repeats",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of the mix's input `docs` once for every time it was sampled.

        The sample is a prefix of each source's queue, so a row only needs its source's last sampled
        shuffle key. This avoids shuffling texts as long as the source lookup can be broadcast.
        """
        df = self._with_repeats(
            docs.select(F.struct("*").alias("row"), *_queue_columns())
        )
        return df.select(F.inline(F.array_repeat("row", "repeats")))

    def _with_repeats(self, df: DataFrame) -> DataFrame:
        shuffle_keys = _epoch_shuffle_keys(self._max_epochs, self._seed)
        repeat_count = F.size(
            F.filter(shuffle_keys, lambda key: key <= F.col("last_ticket"))
        )
        joined_df = self._sources.join_to(
            df, ["queue"], "inner", keys_from=self._documents
        )
        return joined_df.withColumn(
            "repeats", F.when(F.col("size") > 0, repeat_count).otherwise(0)
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixResult:
    """Sample `budget` times the words in `docs`, using each document at most `max_epochs` times.

    `weights` maps each ``source`` to its weight (0 if missing). A sequence of weights is assigned
    round-robin to the sources sorted by name, nulls last. Documents are never split and the budget
    is never exceeded, so a source can miss its target by about one document. The result is
    deterministic for the same rows and `seed`.

    A null source is treated as a separate source, and a null ``doc_id`` as a regular id. Texts that
    are null or have no words are never sampled. Duplicate rows (same id, source and text) all count
    and are sampled together. Ties in finish time are broken by source. Other columns are ignored,
    and empty input returns an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_epochs < 1:
        raise ValueError(
            "give weights and a budget of at least 0, and at least one epoch"
        )
    keyed_df, metrics = runtime.materialize_with_metrics(
        docs.select("doc_id", *_queue_columns()), words=F.zeroifnull(F.sum("size"))
    )
    word_budget = budget * metrics["words"]
    source_sizes_df = keyed_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
    weight_lookup = Lookup.computed(_with_weight(source_sizes_df, weights))

    entries_df = (
        keyed_df.where(F.col("size") > 0)
        .groupBy("queue", "key", "doc_id")
        .agg(F.sum("size").alias("size"))
        .select(
            "queue",
            "doc_id",
            "size",
            F.explode(_epoch_shuffle_keys(max_epochs, seed)).alias("ticket"),
        )
    )
    queued_df = with_prefix_sum(entries_df, "ahead", "size", ["ticket"], by=["queue"])
    finish_time = ((F.col("ahead") + F.col("size")) / F.col("weight")).alias("finish")
    timed_df = weight_lookup.where("weight > 0").join_to(
        queued_df, ["queue"], "inner", keys_from=keyed_df
    )
    timed_df = runtime.checkpoint(timed_df.select(*entries_df.columns, finish_time))
    schedule_df = with_prefix_sum(
        timed_df, "position", "size", ["finish", "queue", "ticket"]
    )
    sampled_df = schedule_df.where(F.col("position") + F.col("size") <= word_budget)

    capacity = max_epochs * F.col("source_size")
    target = F.least(
        capacity,
        _solve_fair_share(weight_lookup.rows, capacity, word_budget) * F.col("weight"),
    )
    cutoffs_df = sampled_df.groupBy("queue").agg(F.max("ticket").alias("last_ticket"))
    sources_df = weight_lookup.rows.withColumn("target", target).join(
        cutoffs_df, "queue", "left"
    )
    return MixResult(
        keyed_df, sampled_df, Lookup.computed(sources_df), max_epochs, seed
    )


def _queue_columns() -> list[Column]:
    # Wrap the source in a struct to make the join key null-safe.
    return [
        F.struct("source").alias("queue"),
        document_key().alias("key"),
        word_count("text").alias("size"),
    ]


def _epoch_shuffle_keys(max_epochs: int, seed: int) -> Column:
    """Return a document's sort keys within its source queue, randomized separately per epoch."""

    def build_key(epoch: Column) -> Column:
        return F.struct(
            epoch.alias("epoch"), F.xxhash64(F.lit(seed), epoch, "key").alias("draw")
        )

    return F.array(*(build_key(F.lit(epoch)) for epoch in range(max_epochs)))


def _with_weight(sources_df: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("queue.source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return sources_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked_df = with_prefix_sum(sources_df, "rank", F.lit(1), [source.asc_nulls_last()])
    weight = F.lit(list(map(float, weights)))[F.col("rank") % len(weights)]
    return ranked_df.select(*sources_df.columns, weight.alias("weight"))


def _solve_fair_share(
    sources_df: DataFrame, capacity: Column, word_budget: float
) -> float:
    """Find the words per unit of weight at which sources with spare capacity fill the budget."""
    fair_share = 0.0
    while True:
        is_active = capacity > fair_share * F.col("weight")
        active_weight, exhausted_words = sources_df.agg(
            F.sum(F.when(is_active, F.col("weight"))),
            F.zeroifnull(F.sum(F.when(~is_active, capacity))),
        ).first()
        if (
            not active_weight
            or (word_budget - exhausted_words) / active_weight <= fair_share
        ):
            return fair_share
        fair_share = (word_budget - exhausted_words) / active_weight
