"""White space around category subtypes."""

from panelcast.operators.dimensions import category_attributes


def test_subtypes_lose_white_space_of_every_kind(spark):
    rows = spark.createDataFrame([(1, "Игры - PC  "), (2, "\tКино\u00a0")], "item_category_id int, item_category_name string")
    assert {row.item_category_id: row.subtype for row in category_attributes(rows).collect()} == {1: "PC", 2: "Кино"}
