"""Catalog maintenance as DataFrames: table discovery, schema inference and change
tracking, deprecation, and the choice of the table the published view points at.

The catalog itself is small (one row per table, one per column), so these are plain
joins; schema inference is the one step that reads data, and it is a single keyed
aggregation over the cells of the written tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.delimited import written_value


# Reference SQL (DuckDB, tables registered as views under their names) stating which table
# the view points at; the tests compare latest_table with it.
LATEST_TABLE_SQL = """
SELECT table_name, created_at FROM catalog_tables ORDER BY created_at DESC, table_name ASC LIMIT 1
"""


class EmptyCatalogError(LookupError):
    """There is no table to choose."""


def latest_table(catalog_tables: DataFrame, by: str = "created_at") -> DataFrame:
    """The table with the greatest ``by`` (ties: smallest name). An empty catalog raises."""
    top = catalog_tables.orderBy(F.col(by).desc(), F.col("table_name").asc()).limit(1)
    if top.count() == 0:
        raise EmptyCatalogError("the catalog has no table")
    return top.select("table_name", by)


# --------------------------------------------------------------------------- schema inference

_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_BOOL = r"^(?i)(true|false)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

TYPE_ORDER = ("bigint", "double", "boolean", "date", "timestamp", "string")


def _accepts(v: Column) -> dict[str, Column]:
    return {
        "bigint": v.rlike(_INT) & v.try_cast("bigint").isNotNull(),
        "double": v.rlike(_DEC) & v.try_cast("double").isNotNull(),
        "boolean": v.rlike(_BOOL),
        "date": v.rlike(_DATE) & v.try_cast("date").isNotNull(),
        "timestamp": v.rlike(_TS) & v.try_cast("timestamp").isNotNull(),
    }


def infer_column_types(cells: DataFrame, keys: list[str]) -> DataFrame:
    """The narrowest type accepting every non-null value, per ``keys`` group.

    ``cells`` has ``keys`` and ``value``. Integers are bigint, decimals double; true/false
    boolean; ISO dates and timestamps date and timestamp; anything else, or a column with no
    value, string.
    """
    v = F.col("value")
    acc = _accepts(v)
    aggs = [F.count(v).alias("_n")]
    aggs += [F.bool_and(F.when(v.isNotNull(), acc[t]).otherwise(F.lit(True))).alias(f"_{t}")
             for t in TYPE_ORDER[:-1]]
    g = cells.groupBy(*keys).agg(*aggs)
    choice = F.when(F.col("_n") == 0, F.lit("string"))
    for t in TYPE_ORDER[:-1]:
        choice = choice.when(F.col(f"_{t}"), F.lit(t))
    return g.select(*keys, choice.otherwise(F.lit("string")).alias("data_type"))


def infer_table_schema(tables: DataFrame) -> DataFrame:
    """Columns and types of each table from its rows as written.

    ``tables`` has table_name, columns and fields (one row per record; a table with no
    record still has one row with null fields). Values are taken as they read back.
    """
    heads = (tables.groupBy("table_name").agg(F.first("columns").alias("columns"))
             .select("table_name", F.posexplode("columns").alias("_i", "column_name"))
             .select("table_name", (F.col("_i") + 1).cast("int").alias("ordinal"), "column_name"))
    cells = (tables.where(F.col("fields").isNotNull())
             .select("table_name", F.posexplode("fields").alias("_i", "value"))
             .select("table_name", (F.col("_i") + 1).cast("int").alias("ordinal"),
                     written_value(F.col("value")).alias("value")))
    types = infer_column_types(cells, ["table_name", "ordinal"])
    return (heads.join(types, ["table_name", "ordinal"], "left")
            .select("table_name", "ordinal", "column_name",
                    F.coalesce("data_type", F.lit("string")).alias("data_type")))


def schema_changes(old_columns: DataFrame, new_columns: DataFrame) -> DataFrame:
    """Added, removed, retyped and moved columns of every table present on the new side."""
    old = (old_columns.dropDuplicates(["table_name", "ordinal"])
           .select("table_name", "column_name", F.col("ordinal").alias("old_ordinal"),
                   F.col("data_type").alias("old_type")))
    new = new_columns.select("table_name", "column_name", F.col("ordinal").alias("new_ordinal"),
                             F.col("data_type").alias("new_type"))
    new_tables = new.select("table_name").distinct()
    old = old.join(new_tables, "table_name", "left_semi")
    j = old.join(new, ["table_name", "column_name"], "full_outer")
    change = (F.when(F.col("old_ordinal").isNull(), F.lit("added"))
              .when(F.col("new_ordinal").isNull(), F.lit("removed"))
              .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
              .when(F.col("old_ordinal") != F.col("new_ordinal"), F.lit("moved")))
    return (j.select("table_name", "column_name", change.alias("change"),
                     F.col("old_ordinal").cast("int").alias("old_ordinal"),
                     F.col("new_ordinal").cast("int").alias("new_ordinal"), "old_type", "new_type")
            .where(F.col("change").isNotNull()))


def replaced_columns(old_columns: DataFrame, new_columns: DataFrame) -> DataFrame:
    """The catalogued columns after a crawl: those found, and the old ones of tables not crawled."""
    names = ["table_name", "ordinal", "column_name", "data_type"]
    rest = old_columns.join(new_columns.select("table_name").distinct(), "table_name", "left_anti")
    return rest.select(*names).unionByName(new_columns.select(*names))


def deprecate_missing(catalog_tables: DataFrame, directories: DataFrame) -> DataFrame:
    """Mark tables whose directory is gone; a table whose data returns is live again."""
    dirs = directories.select("table_name").distinct().withColumn("_has", F.lit(True))
    prior = catalog_tables.select("table_name", F.col("deprecated").alias("was_deprecated"))
    j = prior.join(dirs, "table_name", "full_outer")
    has = F.coalesce(F.col("_has"), F.lit(False))
    return j.select("table_name", has.alias("has_data"), (~has).alias("deprecated"), "was_deprecated")


def publish_state(catalog_tables: DataFrame, directories: DataFrame, published_at: Column,
                  output_root: str, created_at: Column | None = None) -> DataFrame:
    """The catalog after a publish at ``published_at``, with the view target marked.

    New tables get ``output_root/<name>`` and ``created_at`` (default ``published_at``); tables with
    data get ``updated_at = published_at``; ``deprecated`` follows :func:`deprecate_missing`.
    """
    dep = deprecate_missing(catalog_tables, directories)
    prior = catalog_tables.select("table_name", F.col("location").alias("_loc"),
                                  F.col("created_at").alias("_created"), F.col("updated_at").alias("_updated"))
    j = dep.join(prior, "table_name", "left")
    state = j.select(
        "table_name",
        F.coalesce("_loc", F.concat(F.lit(output_root.rstrip("/") + "/"), F.col("table_name"))).alias("location"),
        F.coalesce("_created", published_at if created_at is None else created_at).alias("created_at"),
        F.when(F.col("has_data"), published_at).otherwise(F.col("_updated")).alias("updated_at"),
        "deprecated")
    live = state.where(~F.col("deprecated"))
    target = (live.orderBy(F.col("created_at").desc(), F.col("table_name").asc()).limit(1)
              .select("table_name", F.lit(True).alias("_t")))
    return (state.join(target, "table_name", "left")
            .withColumn("view_target", F.coalesce("_t", F.lit(False))).drop("_t"))


def view_target_health(publishes: DataFrame, publish_tables: DataFrame) -> DataFrame:
    """After each publish, the table the view points at and whether it is listed, live and unchanged.

    ``publishes`` has one row per publish, few enough for one ordered pass.
    """
    order = [F.col("published_at"), F.col("publish_id")]
    target = F.last("view_table", ignorenulls=True).over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_table = Window.partitionBy("table_name").orderBy(*order)
    tables = (publish_tables.join(publishes.select("publish_id", "published_at"), "publish_id")
              .withColumn("_changed", (F.row_number().over(by_table) > 1)
                          & ~F.col("columns").eqNullSafe(F.lag("columns").over(by_table)))
              .select("publish_id", F.col("table_name").alias("view_table"), "deprecated",
                      (F.col("row_count") == 0).alias("empty"), F.col("_changed").alias("schema_changed"),
                      F.lit(True).alias("_listed")))
    return (publishes.select("publish_id", "published_at", target.alias("view_table"))
            .join(tables, ["publish_id", "view_table"], "left")
            .select("publish_id", "published_at", "view_table", F.coalesce("_listed", F.lit(False)).alias("listed"),
                    "deprecated", "empty", "schema_changed"))
