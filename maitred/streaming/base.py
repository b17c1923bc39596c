"""The foreachBatch machinery shared by the stateful streams."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from maitred.sources import TableStore, messages


def arrived(batch: DataFrame) -> DataFrame:
    """One row per message of a micro-batch.

    Messages are dealt by ``seq`` before copies are dropped.  They are nearly all
    different, so dropping copies where a file is read would keep a whole row group of
    messages in the memory of one task."""
    return messages(batch.repartition("seq"))


class MessageStream:
    """Applies a batch operator to a stream of ``seq``-numbered messages.

    Messages are told apart by ``seq`` alone, so a repeated micro-batch changes
    nothing, and a stream restarted with a new checkpoint (whose batch numbers
    start again) goes on from the same store.

    ``decide(new_messages, store, state)`` returns the tables to commit for
    messages that all come after those already decided; ``redo(all_messages)``
    returns the tables for the whole message log at once, used when a
    micro-batch brings older messages.  Both return ``(tables, appended,
    state)`` where ``state`` is a small JSON-able dict kept with the commit.
    """

    def __init__(self, spark: SparkSession, store_root: str,
                 decide: Callable[[DataFrame, TableStore, dict], tuple[dict, tuple, dict]],
                 redo: Callable[[DataFrame], tuple[dict, tuple, dict]],
                 initial_state: dict, compact_after: int = 64):
        self.spark = spark
        self.compact_after = compact_after
        self.store = TableStore(spark, store_root)
        self.decide = decide
        self.redo = redo
        self.initial_state = initial_state

    def state(self) -> dict:
        latest = self.store.latest("_messages")
        if latest is None or not latest[1]:
            return dict(self.initial_state, batch_id=-1, max_seq=None)
        return json.loads(latest[1])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state = self.state()
        new = arrived(batch).checkpoint()
        lo = new.agg(F.min("seq"), F.max("seq")).first()
        if None not in (lo[0], state["max_seq"]) and lo[0] <= state["max_seq"]:
            # Only then can the log hold copies of these messages.  The semi join against
            # the batch's seqs keeps the log from being shuffled whole.
            seen = (self.store.read("_messages").select("seq")
                    .join(new.select("seq"), "seq", "left_semi"))
            new = new.join(seen, "seq", "left_anti").checkpoint()
            lo = new.agg(F.min("seq"), F.max("seq")).first()
        if lo[0] is None and state["batch_id"] >= 0:
            return  # nothing new: a batch repeated after a restart, or only copies
        if lo[0] is None:
            tables, appended, extra = {}, (), {}
        elif state["max_seq"] is None or lo[0] > state["max_seq"]:
            tables, appended, extra = self.decide(new, self.store, state)
        else:
            log = self.store.read("_messages").unionByName(new)
            tables, appended, extra = self.redo(log)
        max_seq = state["max_seq"]
        if lo[1] is not None:
            max_seq = lo[1] if max_seq is None else max(lo[1], max_seq)
        label = json.dumps({**state, **extra, "batch_id": batch_id, "max_seq": max_seq})
        self.store.commit({**tables, "_messages": new}, label=label,
                          append=(*appended, "_messages"))
        # Tables grown by many appended parts are rewritten as one version.
        for name in (*appended, "_messages"):
            if self.store.parts(name) > self.compact_after:
                self.store.compact(name, label=label)

    def start(self, source: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process) \
            .option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
