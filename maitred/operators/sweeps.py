"""Per-group Python helpers run inside Spark tasks (grouped pandas UDFs).

This module holds the only Python that runs per row.  It is shipped to the
executors by value with the function that uses it, so the workers need no
installed copy of the package.
"""

from __future__ import annotations

import heapq
import sys

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sweep_sorted(batches):
    """Decide the requests of whole venue chunks, streamed in sorted order.

    The input partitions are sorted by (venue_kind, venue_id, chunk, s, seq),
    so the rows of one chunk arrive together; the heap of running accepted
    bookings is reset whenever the chunk changes.  Memory holds one batch and
    the heap, never a whole venue.

    Columns: venue_kind, venue_id, chunk, seq, s (start, micros), blocks
    (whether the row can block others), e (end, micros) and fixed (True for an
    accepted booking given from outside the chunk, which is never re-decided).  Yields
    seq and accepted for the rows that are not fixed.  A request is blocked
    when the running accepted booking with the lowest seq came before it.
    """
    heap: list[tuple[int, int]] = []
    current = None
    for pdf in batches:
        kinds = pdf["venue_kind"].to_numpy()
        vids = pdf["venue_id"].to_numpy()
        chunks = pdf["chunk"].to_numpy()
        seqs = pdf["seq"].to_numpy()
        starts = pdf["s"].to_numpy()
        can_block = pdf["blocks"].to_numpy(dtype=bool)
        ends = pdf["e"].to_numpy(dtype="int64")
        fixed = pdf["fixed"].to_numpy(dtype=bool)
        out_seq: list[int] = []
        out_acc: list[bool] = []
        for i in range(len(seqs)):
            key = (kinds[i], vids[i], chunks[i])
            if key != current:
                current = key
                heap = []
            start = starts[i]
            while heap and heap[0][1] < start:
                heapq.heappop(heap)
            seq = int(seqs[i])
            if fixed[i]:
                if can_block[i]:
                    heapq.heappush(heap, (seq, int(ends[i])))
                continue
            blocked = bool(heap) and heap[0][0] < seq
            out_seq.append(seq)
            out_acc.append(not blocked)
            if not blocked and can_block[i]:
                heapq.heappush(heap, (seq, int(ends[i])))
        yield pd.DataFrame({"seq": pd.Series(out_seq, dtype="int64"),
                            "accepted": pd.Series(out_acc, dtype=bool)})
