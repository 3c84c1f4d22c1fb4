"""Changed primary keys and removed rows, carried through the tables that refer to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.schemas import FOREIGN_KEYS


def accepted_keys(parent: DataFrame, key: str, proposed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``proposed`` (``old``, ``new``) into changes that keep keys unique, and the rest.

    A new key is refused when several rows would get it or any row has it already, also a
    row that is to give it up.
    """
    wanted = proposed.groupBy("new").agg(F.count("*").alias("_wanted"))
    taken = parent.select(F.col(key).alias("new")).distinct().withColumn("_taken", F.lit(True))
    judged = proposed.join(wanted, "new").join(taken, "new", "left")
    free = (F.col("_wanted") == 1) & F.col("_taken").isNull()
    return (judged.filter(free).select("old", "new"), judged.filter(~free).select("old", "new"))


def carry(table: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """``table`` with every ``old`` value of ``column`` replaced by its ``new`` one, or null."""
    changes = changes.select(F.col("old").alias("_old"), F.col("new").alias("_new"))
    changed = F.when(F.col("_old").isNotNull(), F.col("_new")).otherwise(F.col(column))
    return (table.join(changes, F.col(column) == F.col("_old"), "left")
            .withColumn(column, changed).select(*table.columns))


def carry_to_children(tables: dict[str, DataFrame], parent: str, key: str,
                      changes: DataFrame) -> dict[str, DataFrame]:
    """``tables`` with changed keys of ``parent`` in itself and wherever it is referred to."""
    places = [(parent, key)] + [(child, column) for child, column, table, of in FOREIGN_KEYS
                                if (table, of) == (parent, key)]
    out = dict(tables)
    for name, column in places:
        out[name] = carry(out[name], column, changes)
    return out


def count_rows(table: DataFrame, column: str, keys: DataFrame, key: str, how: str) -> DataFrame:
    """One row ``n``: rows whose value of ``column`` is (``left_semi``) or isn't (``left_anti``)
    among ``keys``; nulls are never counted."""
    values = table.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
    keys = keys.select(F.col(key).alias("_key"))
    return (values.join(keys, F.col(column) == F.col("_key"), how)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n")))
