"""Messages of a stream: copies are dropped without holding whole files in memory."""

from maitred.streaming.base import MessageStream, arrived


def test_copies_are_dropped_after_messages_are_dealt(spark, tmp_path, capsys):
    rows = [(k, f"line {k}", k % 100) for k in range(100)]
    (spark.createDataFrame(rows + rows[:30], "seq long, product_id string, quantity long")
     .write.parquet(f"{tmp_path}/lines"))
    new = arrived(spark.read.parquet(f"{tmp_path}/lines"))
    assert sorted(map(tuple, new.collect())) == rows
    capsys.readouterr()
    new.explain()
    # The plan lists the last step first: whatever follows the exchange runs before it.
    _, exchange, reading = capsys.readouterr().out.rpartition("Exchange hashpartitioning(seq")
    assert exchange and "FileScan parquet" in reading
    assert "Aggregate" not in reading


def test_only_messages_that_may_be_copies_meet_the_log(spark, store_dir):
    def batch(*seqs):
        return spark.createDataFrame([(k, f"line {k}") for k in seqs], "seq long, text string")

    stream = MessageStream(spark, store_dir, lambda new, *_: ({}, (), {}),
                           lambda log: ({}, (), {}), {})
    read, tables = stream.store.read, []
    stream.store.read = lambda name: tables.append(name) or read(name)
    stream.process(batch(1, 2, 4, 4), 0)
    stream.process(batch(5, 6), 1)
    assert not tables
    stream.process(batch(4, 6, 7, None), 2)  # two copies, one new, one without a number
    stream.process(batch(3, 5), 3)
    stream.process(batch(1, 7), 4)
    assert tables
    assert sorted(r.seq or 0 for r in read("_messages").collect()) == [0, 1, 2, 3, 4, 5, 6, 7]
