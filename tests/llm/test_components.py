"""Connected components of links."""

from maitred.llm.components import components


def test_a_long_chain_settles_and_its_plan_stays_small(spark):
    # The 601 documents of the chain are in no order along it.
    links = spark.range(600).selectExpr("id * 37 % 601 AS a", "(id + 1) * 37 % 601 AS b")
    found = components(links.union(spark.createDataFrame([(1001, 1000)], "a bigint, b bigint")))
    assert {tuple(r) for r in found.collect()} == (
        {(k, 0) for k in range(601)} | {(1000, 1000), (1001, 1000)})
    size = found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(size) < 10 ** 6
