"""The id filter lets every member pass, hardly any other id, and loses no row."""

from __future__ import annotations

from flightlens.llm.membership import split_by_ids


def test_members_pass_and_no_row_is_lost(spark):
    rows = spark.range(50_000).selectExpr("IF(id % 1000 = 7, NULL, id - 100) AS key", "id AS row")
    members = spark.range(-100, 40_000, 10).union(spark.createDataFrame([(None,)], "id long"))
    among, rest = (part.toPandas() for part in split_by_ids(rows, "key", members))
    assert sorted([*among["row"], *rest["row"]]) == list(range(50_000))
    wanted = set(range(-100, 40_000, 10)) & set(rows.dropna().toPandas()["key"])
    assert wanted <= set(among["key"]) and len(among) < len(wanted) + 100
    assert rest["key"].isna().sum() == 50


def test_no_ids_let_no_row_pass(spark):
    among, rest = split_by_ids(spark.range(10), "id", spark.range(0))
    assert among.count() == 0 and rest.count() == 10
