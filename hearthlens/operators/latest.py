"""Latest version of each key in an append-only feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows from which on one key's are combined before they are dealt, so that no task gets them all.
FREQUENT_ROWS = 1_000_000

#: Rows that one task gets to sort, about, if the session's shuffle partitions would give it more.
TASK_ROWS = 1_000_000


def latest_per_key(df: DataFrame, key: str, version: str, frequent_rows: int | None = FREQUENT_ROWS) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, all columns unchanged.

    Rows sharing key and version must be identical copies. The pick is ``max_by`` on the version. Ties
    cannot change the result because tied rows are equal in every column.

    Whole rows are dealt by key before they are sorted by it. Combining them first would sort them
    twice, the first time all those of a large file at once, and most keys have one row. Only keys
    with over ``frequent_rows`` rows, which are looked up first, are combined before they are dealt.
    A large table is dealt to more tasks, so that what one of them sorts stays the same.
    None combines all first and looks nothing up, for small inputs that are costly to read twice.
    """
    if frequent_rows is None:
        return _latest(df, key, version)
    # Collecting leaves out a NULL key.
    frequent_key = F.when(F.col("count") > frequent_rows, F.col(key))
    rows, frequent = df.groupBy(key).count().agg(F.sum("count"), F.collect_list(frequent_key)).first()
    tasks = -(-(rows or 0) // TASK_ROWS)
    enough = tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(part: DataFrame) -> DataFrame:
        return part.repartition(key) if enough else part.repartition(tasks, key)

    if not frequent:
        return _latest(dealt(df), key, version)
    is_frequent = F.coalesce(F.col(key).isin(frequent), F.lit(False))
    return _latest(dealt(df.where(~is_frequent)), key, version).unionByName(_latest(df.where(is_frequent), key, version))


def _latest(df: DataFrame, key: str, version: str) -> DataFrame:
    others = [c for c in df.columns if c not in (key, version)]
    latest = df.groupBy(key).agg(
        F.max(version).alias("__v"),
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("__latest"),
    )
    return latest.select(
        *[
            F.col(key) if c == key else F.col("__v").alias(version) if c == version else F.col("__latest").getField(c).alias(c)
            for c in df.columns
        ]
    )
