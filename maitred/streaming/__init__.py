"""Structured Streaming versions of the ingest and admission jobs.

Each stream reads messages in arrival order and applies the batch rules per
micro-batch through ``foreachBatch``, carrying the state the rules need in a
versioned ``TableStore``: accepted ids and lines, running tab totals, admitted
bookings, registered people.  Every micro-batch commits its decisions, its
state and its batch id together, so a batch that Spark replays after a stop
is recognised and skipped, and a restarted stream continues with the same
decisions.  Copies of a message that arrive in different micro-batches count
once.  Should a micro-batch bring messages older than ones already decided,
the affected decisions are recomputed from the stored message log, so the
final result never depends on how the stream was cut.
"""
