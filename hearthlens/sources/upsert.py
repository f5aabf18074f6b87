"""A table keyed by one column, kept current by upserts where the newest version wins.

Each applied batch is reduced to its latest row per key and written to its own
``changes/epoch=<n>`` folder; writing an epoch again replaces that folder, so
replaying a batch after a failure changes nothing. Reading the table takes, for
every key, the row with the greatest version across all epochs (merge on read).
Because the newest version wins whatever the order of application, a late or
replayed delivery can never revert a newer row.

Changes are stored in buckets of the key. All rows of a key are in the same bucket in every
epoch, so one task reads and merges a bucket, and reading moves no rows between tasks.

:meth:`UpsertTable.compact` folds the change log into a base snapshot so that
reads stay proportional to the number of keys rather than to the history.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthlens.operators.latest import latest_per_key
from hearthlens.session import new_run_dir, stored

#: Files that a task writes at the same time, at most, when it stores a backlog by merge.
OPEN_FILES = 32


class UpsertTable:
    """Keyed table stored under ``root``; ``schema`` is the row schema without bookkeeping columns.

    A new table gets ``buckets`` buckets, or as many as the session has shuffle partitions, and keeps them.
    One task sorts the changes of a bucket, so about a million rows suit one.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, version: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.version = version
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def base_path(self) -> str:
        return f"{self.root}/base"

    @property
    def complete_path(self) -> str:
        """One row per base snapshot that was written to its end."""
        return f"{self.root}/complete"

    @property
    def buckets_path(self) -> str:
        """One row with the number of buckets, written before the first change."""
        return f"{self.changes_path}/_buckets"

    def merge(self, rows: DataFrame, epoch: int, frequent_rows: int | None = None) -> None:
        """Upsert ``rows`` as change epoch ``epoch``; idempotent for a given epoch.

        ``frequent_rows`` is that of :func:`latest_per_key`: None suits rows that are costly to read twice.
        """
        latest = latest_per_key(rows.select(*self.schema.fieldNames()), self.key, self.version, frequent_rows)
        if self._stored_buckets() is None:
            if not self._changes().isEmpty():
                # A table from before there were buckets goes on without them.
                latest.write.mode("overwrite").parquet(f"{self.changes_path}/epoch={epoch}")
                return
            self.spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.mode("overwrite").parquet(self.buckets_path)
        # A micro-batch has a session of its own, which alone knows its rows by name.
        latest.sparkSession.sql(f"INSERT OVERWRITE {self._changes_table()} PARTITION (epoch = {int(epoch)}) SELECT * FROM {{latest}}", latest=latest)

    def _stored_buckets(self) -> int | None:
        first = self._read_or_empty(self.buckets_path, StructType().add("buckets", "integer")).first()
        return first and first[0]

    def _changes_table(self) -> str:
        """The name under which the session's catalog knows the stored changes. Spark reads and writes buckets only by name."""
        buckets = self._stored_buckets()
        name = f"upsert_changes_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}_{buckets}"
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in self.schema)
        location = self.changes_path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, epoch BIGINT) USING parquet PARTITIONED BY (epoch) "
            f"CLUSTERED BY (`{self.key}`) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        # Epochs that another session has stored.
        self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return name

    @property
    def ledger_path(self) -> str:
        """One row per delivery that has been applied, with the epoch that holds its rows."""
        return f"{self.root}/ledger"

    def applied(self) -> DataFrame:
        """The ledger of :meth:`apply_deliveries`: delivery and epoch."""
        return self._read_or_empty(self.ledger_path, StructType().add("delivery", "string").add("epoch", "long"))

    def apply_deliveries(self, rows: DataFrame, delivery: str, at_once: int = 1, merges: int | None = None) -> None:
        """Upsert the deliveries of ``rows`` that the ledger doesn't list yet, in the order in which they arrived.

        ``delivery`` is the column that names a row's delivery; deliveries come in the order of their
        earliest version, ties by name. Each merge takes the next ``at_once`` of them and enters them in
        the ledger once their rows are stored, so a stopped run goes on with the first unapplied delivery, and
        what it had merged without an entry is written again. Since the newest version wins,
        ``at_once`` changes the number of jobs, but not the table. With ``merges``, a backlog that would need
        more merges than that is split into so many, because each has a fixed cost.

        A backlog of several merges is first stored by merge, so ``rows`` is looked through once and each merge
        reads only its own part.
        """
        version = F.col(self.version)
        arrived = stored(
            rows.groupBy(F.col(delivery).alias("delivery")).agg(F.min(version).alias("first"), F.max(version).alias("last")), "deliveries"
        )
        epoch = self.applied().agg(F.coalesce(F.max("epoch") + 1, F.lit(0))).first()[0]
        waiting = arrived.join(self.applied(), "delivery", "left_anti")
        count, *span = waiting.agg(F.count(F.lit(1)), F.min("first").cast("string"), F.max("last").cast("string")).first()
        if span[0] is None:
            return
        if merges is not None:
            at_once = max(at_once, -(-count // merges))
        planned = stored(_in_order(waiting).select("delivery", (epoch + F.floor(F.col("place") / at_once)).alias("__epoch")), "planned_merges")
        begin, end = (F.lit(bound).cast(self.schema[self.version].dataType) for bound in span)
        own = rows.where(version.between(begin, end)).join(planned, F.col(delivery) == F.col("delivery")).select(rows["*"], "__epoch")
        count = -(-count // at_once)
        if count > 1:
            own = self._by_epoch(own, count)
        for each in range(epoch, epoch + count):
            batch = own.where(F.col("__epoch") == each).drop("__epoch")
            # Stored rows are cheap to read twice, so they are dealt by key before they are sorted; merging then moves none.
            self.merge(latest_per_key(batch, self.key, self.version) if count > 1 else batch, each)
            planned.where(F.col("__epoch") == each).select("delivery").write.mode("overwrite").parquet(f"{self.ledger_path}/epoch={each}")

    def _by_epoch(self, rows: DataFrame, epochs: int) -> DataFrame:
        """``rows`` written with a folder for each ``__epoch``, and read back."""
        path = f"{new_run_dir(self.spark, 'waiting_rows')}/table"
        # With a writer for each folder, a task doesn't have to sort its rows by epoch.
        writers = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(writers)
        self.spark.conf.set(writers, min(epochs, OPEN_FILES))
        try:
            rows.write.partitionBy("__epoch").parquet(path)
        finally:
            self.spark.conf.set(writers, before)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _read_or_empty(self, path: str, schema: StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _changes(self) -> DataFrame:
        if self._stored_buckets() is None:
            return self._read_or_empty(self.changes_path, StructType([*self.schema.fields]).add("epoch", "long"))
        return self.spark.table(self._changes_table())

    def _base(self) -> tuple[DataFrame, int] | None:
        """The newest complete base snapshot and the last epoch it contains, if any.

        A snapshot counts only once its own marker, written after it, exists. What a stopped
        compaction leaves behind is never read, and the next compaction replaces it.
        """
        try:
            upto = self.spark.read.schema("upto long").parquet(self.complete_path).agg(F.max("upto")).first()[0]
        except AnalysisException:
            return None
        if upto is None:
            return None
        return self.spark.read.schema(self.schema).parquet(f"{self.base_path}/upto={upto}"), int(upto)

    def read(self) -> DataFrame:
        """The current table: one row per key, the newest version."""
        base = self._base()
        changes = self._changes()
        if base is not None:
            snapshot, upto = base
            rows = snapshot.unionByName(changes.where(F.col("epoch") > upto).drop("epoch"))
            return latest_per_key(rows, self.key, self.version)
        # An epoch has one row per key, so no key is frequent, and the buckets have dealt the rows already.
        return latest_per_key(changes.drop("epoch"), self.key, self.version, frequent_rows=None)

    def compact(self, upto_epoch: int) -> None:
        """Write the table as of ``upto_epoch`` as a new base snapshot; nothing to do if one reaches that far."""
        base = self._base()
        if base is not None and base[1] >= upto_epoch:
            return
        changes = self._changes().where(F.col("epoch") <= upto_epoch)
        if base is not None:
            snapshot, done = base
            rows = snapshot.unionByName(changes.where(F.col("epoch") > done).drop("epoch"))
        else:
            rows = changes.drop("epoch")
        latest_per_key(rows, self.key, self.version).write.mode("overwrite").parquet(
            f"{self.base_path}/upto={upto_epoch}"
        )
        marker = self.spark.range(1).select(F.lit(upto_epoch).cast("long").alias("upto"))
        marker.write.mode("append").parquet(self.complete_path)


def _in_order(deliveries: DataFrame) -> DataFrame:
    """``deliveries`` with their ``place``, from 0, in the order of ``first``, ties by name.

    They are sorted in ranges and numbered within each, so that no task gets them all.
    """
    order = ["first", "delivery"]
    ranges = stored(deliveries.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "deliveries_in_ranges")
    before = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    sizes = ranges.groupBy("range").count().select("range", before.alias("before"))
    return ranges.join(F.broadcast(sizes), "range").withColumn("place", F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1)
