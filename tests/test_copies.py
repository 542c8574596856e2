"""Finding copies of policies."""

from tarifflow.operators.modelling import distinct_policies


def test_copies_are_looked_for_after_the_shuffle(spark):
    rows = spark.range(100).selectExpr("id % 50 AS IDpol", "'a' AS Area")
    plan = distinct_policies(rows)._jdf.queryExecution().sparkPlan().toString()
    assert distinct_policies(rows).count() == 50
    assert plan.index("Aggregate") < plan.rindex("Aggregate") < plan.index("RepartitionByExpression" if "Repartition" in plan else "Exchange")
