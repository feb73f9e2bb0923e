"""Ad-hoc SQL results as JSON-object rows or as label->text map rows, and a statement dispatcher.

Results stay DataFrames: nothing is collected to the driver; the caller
decides whether to collect, write or stream them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.operators.catalog import require_name


def _texts(df: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Columns renamed by position, and the text of the first column of each name beside that name.

    Any name works this way, also one with a dot or one that differs from
    another only in case.
    """
    places: dict[str, int] = {}
    for i, name in enumerate(df.columns):
        places.setdefault(name, i)
    return df.toDF(*[f"_c{i}" for i in range(len(df.columns))]), [(n, F.col(f"_c{i}").cast("string")) for n, i in places.items()]


def run_sql(spark: SparkSession, sql: str | None) -> DataFrame:
    require_name(sql, "SQL text")
    return spark.sql(sql)


def json_rows(result: DataFrame) -> DataFrame:
    """Each row as one JSON object of text values; NULLs omitted; a repeated name keeps its first value."""
    df, texts = _texts(result)
    row = F.struct(*[text.alias(name) for name, text in texts])
    return df.select(F.to_json(row, {"ignoreNullFields": "true"}).alias("json"))


def map_rows(result: DataFrame) -> DataFrame:
    """Each row as a map from column label to text; NULL values kept; a repeated label keeps its first column."""
    df, texts = _texts(result)
    return df.select(F.create_map(*[x for name, text in texts for x in (F.lit(name), text)]).alias("row"))


def run_statement(spark: SparkSession, kind: str, sql: str, table_name: str | None = None) -> DataFrame:
    """Dispatch a statement by kind.

    ``select``: run the query, return JSON rows.  ``create``: run the DDL only
    when ``table_name`` does not exist yet; returns one row
    ``(table_name, created)``.  Any other kind is refused.
    """
    k = (kind or "").strip().lower()
    if k == "select":
        return json_rows(run_sql(spark, sql))
    if k == "create":
        require_name(table_name)
        require_name(sql, "SQL text")
        created = not spark.catalog.tableExists(table_name)
        if created:
            spark.sql(sql)
        return spark.createDataFrame([(table_name, created)], "table_name string, created boolean")
    raise ValueError(f"unsupported statement kind: {kind!r}")
