"""Resumable sharding of a shuffled record set across data-parallel trainers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.records.record_set import RecordSet, shuffle_sort_keys
from keelson.llm.running import with_running_totals
from keelson.llm.tables import stored, working_tables


class Epoch:
    """One pass over a record set in `RecordSet.shuffled` order.

    `turns` is the record index plus a `turn` column, each record's zero-based position in the epoch. The order depends
    only on the record set and the seed, so a training run only needs to checkpoint the number of records consumed and
    can resume with a different number of trainers.
    """

    def __init__(self, records: RecordSet, seed: int):
        self._records = records
        with working_tables(records.index.sparkSession) as store:
            numbered = with_running_totals(
                records.index, shuffle_sort_keys(seed), {"turn": F.lit(1)}, store=store
            )
            self.turns = stored(numbered.withColumn("turn", F.col("turn") - 1))

    def share(
        self, rank: int, n_trainers: int, n_used: int = 0, packed: bool = False
    ) -> DataFrame:
        """Return one trainer's shard in order, skipping the epoch's first `n_used` records.

        The shards cover each remaining record exactly once and differ in size by at most one. Only this shard's
        records are read. See `RecordSet.fetch` for the output schema.
        """
        if not 0 <= rank < n_trainers or n_used < 0:
            raise ValueError(
                "trainers count from 0 to n_trainers - 1, and n_used must not be negative"
            )
        relative_position = F.col("turn") - n_used
        shard_entries = self.turns.filter(
            (F.col("turn") >= n_used) & (relative_position % n_trainers == rank)
        )
        return self._records.fetch_sorted(
            shard_entries, [F.col("turn")], packed, fraction=1 / n_trainers
        )
