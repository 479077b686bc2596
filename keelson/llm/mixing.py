"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in pseudo-random order, repeated if it is too small for its target. A
document's virtual finish time is its queue's cumulative word count up to and including it, divided by the source's
target. Sorting all documents by that time interleaves the sources so that every prefix of the mix has the target
proportions. The mix is then truncated at the budget.

The schedule is computed on narrow rows using only built-in Spark functions. No step needs a whole source in one task
and nothing is collected to the driver, so the source column can be high-cardinality and skewed, e.g. web hosts.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.running import with_running_totals
from keelson.llm.tables import stored
from keelson.llm.text import count_words, null_to_empty, row_digest
from keelson.operators.joins import attach_summary, salted_join

# Takes one row per source, with `source`, `n_docs` and `source_size`, and adds `weight`.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Weights:
    """Assign weights by source name, defaulting to `others`. The key `None` matches a null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(others)))
    )


def cycling_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(
            sources, [F.asc_nulls_last("source")], {"place": F.lit(1)}
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        ).drop("place")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. `schedule` has one row per sampled copy of a document, with its `epoch` and 1-based `position`."""

    docs: DataFrame
    queues: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, source `target`, `copies` and `taken` per input row."""
        copy_counts = self.schedule.groupBy("row").agg(F.count("*").alias("copies"))
        with_copies = self.queues.join(copy_counts, "row", "left").fillna({"copies": 0})
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        return with_copies.select(
            "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
        )

    def documents(self, position: str | None = None) -> DataFrame:
        """Return the input rows in mix order, each repeated as many times as it was sampled.

        Spark does not preserve row order when reading files, so pass a `position` column name if the rows will be
        written out. An existing column with that name is overwritten; other columns are unchanged.
        """
        keyed = self.docs.select(
            row_digest().alias("digest"), F.struct("*").alias("document")
        )
        row_number = F.row_number().over(Window.partitionBy("digest").orderBy("digest"))
        deduplicated = keyed.withColumn("repeat", row_number).filter("repeat = 1")
        scheduled = deduplicated.join(
            self.schedule.select("digest", "position"), "digest"
        )
        if position:
            with_position = F.col("document").withField(
                f"`{position}`", F.col("position")
            )
            scheduled = scheduled.withColumn("document", with_position)
        return scheduled.orderBy("position").select("document.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> MixPlan:
    """Plan a mix of at most `budget_share` of the corpus's words, sampling each document at most `max_epochs` times.

    The budget is allocated by weight, and any source's shortfall is redistributed to the others, also by weight. Each
    source's word count in the mix differs from its target by less than its longest document. The mix is deterministic
    for the given rows and seed, regardless of row order or partitioning.

    Null is treated as a separate source, and a source without a positive weight has a target of 0. Documents without
    words (including null text) are never sampled. Ids may be null or duplicated, and duplicate rows count as separate
    documents. Ties in finish time are broken by row hash, and texts are never truncated. Empty input gives an empty
    mix. Other columns may have any name.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be at least 1"
        )
    doc_sizes = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            row_digest().alias("digest"),
            F.col(doc_id).alias("doc_id"),
            # Wrap the source in a struct to make the join key null-safe.
            F.struct(F.col(source).alias("source")).alias("queue"),
            count_words(null_to_empty(text)).alias("size"),
        )
    )
    sources = doc_sizes.groupBy("queue").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    targets = stored(
        _targets(
            weights(sources.withColumn("source", F.col("queue.source"))),
            budget_share,
            max_epochs,
        )
    )
    random_order = [F.xxhash64("digest", F.lit(seed)), "digest", "row"]
    cumulative_sizes = with_running_totals(
        doc_sizes, random_order, {"served": "size"}, keys=["queue"]
    )
    queues = stored(
        salted_join(cumulative_sizes, targets, ["queue"], "row", size="n_docs")
    )
    return MixPlan(docs, queues, _build_schedule(queues, max_epochs))


def _targets(sources: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Add `budget` and a water-filling `target`: the source's weight times a common level, capped at its capacity.

    Sources are exhausted in order of capacity per unit weight. Assuming that all sources before a given one are
    exhausted gives a lower bound on the level. One of these bounds is tight, so the level is their maximum.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    weighted = sources.withColumn(
        "weight", F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    )
    exhaustion_order = [F.try_divide(capacity, weight).asc_nulls_last(), "queue"]
    cumulative = with_running_totals(
        weighted, exhaustion_order, {"supply_so_far": capacity, "weight_so_far": weight}
    )
    budget = F.sum("source_size") * float(budget_share)
    totals = weighted.agg(budget.alias("budget"), F.sum(weight).alias("all_weight"))
    with_totals = attach_summary(cumulative, totals)
    remaining_budget = F.col("budget") - (F.col("supply_so_far") - capacity)
    remaining_weight = (
        F.greatest(F.col("all_weight") - F.col("weight_so_far"), F.lit(0.0)) + weight
    )
    level = with_totals.filter(weight > 0).agg(
        F.max(remaining_budget / remaining_weight).alias("level")
    )
    target = F.least(
        capacity.cast("double"), F.coalesce("level", F.lit(0.0)) * weight
    ).alias("target")
    return attach_summary(with_totals, level).select(
        "queue", "source", "n_docs", "source_size", "budget", target
    )


def _build_schedule(queues: DataFrame, max_epochs: int) -> DataFrame:
    """Take documents from each queue until its target is met, order them by finish time, and truncate at the budget."""
    cumulative_size = F.col("epoch") * F.col("source_size") + F.col("served")
    candidates = (
        queues.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .filter(
            (F.col("size") > 0) & (cumulative_size - F.col("size") < F.col("target"))
        )
        .withColumn("finish", cumulative_size / F.col("target"))
        .select(
            "row", "digest", "doc_id", "source", "size", "epoch", "budget", "finish"
        )
    )
    ordered = with_running_totals(
        candidates, ["finish", "digest"], {"mixed_size": "size", "position": F.lit(1)}
    )
    return ordered.filter(F.col("mixed_size") <= F.col("budget")).drop("budget")
