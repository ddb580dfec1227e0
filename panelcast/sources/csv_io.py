"""CSV sources with declared schemas.

Files are UTF-8 with a header line; fields holding a comma, quote or line
break are enclosed in double quotes with inner quotes doubled. Empty unquoted
fields read as NULL; leading and trailing spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.tables import TABLES

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
}


# Tables without names have no line breaks in fields, so several tasks can read one file.
NUMERIC_TABLES = ("sales", "requests")


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one of the raw tables ('sales', 'requests', 'items', 'shops', 'categories') from CSV."""
    _, schema = TABLES[table]
    one_line = {"multiLine": "false"} if table in NUMERIC_TABLES else {}
    return spark.read.schema(schema).options(**CSV_OPTIONS | one_line).csv(path)
