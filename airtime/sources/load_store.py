"""Tables that grow by whole loads, each in parts that are replaced or added to alone.

A part is an event day or a range of key hashes. Each load writes files of its
own for each part that it touches; what earlier loads wrote stays as it is. A
load counts once the ledger names it. The ledger is a small table with one row
for each load and part, so readers never see half a load, and a stopped job can
simply run again: files that no ledger row names are never read.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtime.sources import sinks

BUCKETS = 64


class LoadStore:
    """``schema`` describes the stored rows, ``part`` the column by whose values they are kept apart,
    and ``notes`` what the ledger says of a load and part besides their names."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part: str, notes: str):
        self.spark, self.path = spark, path
        keys = [*T.StructType.fromDDL(part), T.StructField("load", T.StringType())]
        self.part = keys[0].name
        self.schema = T.StructType([*(f for f in schema if f.name != self.part), *keys])
        self.notes = T.StructType([*keys, *T.StructType.fromDDL(notes)])

    def ledger(self) -> DataFrame:
        return sinks.read_store(self.spark, f"{self.path}/ledger", self.notes)

    def latest(self, order: str, condition: str = "true") -> DataFrame:
        """Of the ledger rows that meet ``condition``, each part's one with the greatest ``order``."""
        newest = Window.partitionBy(self.part).orderBy(F.desc(order))
        return self.ledger().filter(condition).withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") == 1).drop("_rank")

    def write(self, rows: DataFrame, gathered: bool = False) -> DataFrame:
        """Store ``rows`` as a new load, which doesn't count yet, and return them as stored.

        ``gathered`` says that each task has rows of few parts already.
        """
        load = uuid4().hex
        sinks.write_parquet(rows, f"{self.path}/rows/load={load}", [self.part], gathered)
        return self._stored().filter(F.col("load") == load)

    def count_in(self, entries: DataFrame) -> None:
        """Add ledger rows, at once for all of a load."""
        entries.select(self.notes.names).coalesce(1).write.mode("append").parquet(f"{self.path}/ledger")

    def rows(self, entries: DataFrame | None = None) -> DataFrame:
        """The rows of all loads that count, or only of the ledger rows in ``entries``."""
        named = (self.ledger() if entries is None else entries).select(F.col("load").alias("_load"), F.col(self.part).alias("_part")).distinct()
        on = (F.col("load") == F.col("_load")) & F.col(self.part).eqNullSafe(F.col("_part"))
        return self._stored().join(named, on, "left_semi").drop("load")

    def _stored(self) -> DataFrame:
        return sinks.read_store(self.spark, f"{self.path}/rows", self.schema)


class KeyedStore:
    """A table with rows to be replaced by ``key``, in buckets of its hash.

    A merge reads and writes only the buckets that new rows fall in. ``mark``
    may note how far the source has been read. The number of buckets is set by
    the first merge.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = BUCKETS):
        self.key, self.columns = key, schema.names
        self.store = LoadStore(spark, path, schema, "bucket int", "version long, buckets int, mark timestamp_ntz")
        self.version, known, self.mark = self.store.ledger().agg(F.max("version"), F.max("buckets"), F.max("mark")).first()
        self.buckets = known or buckets

    def rows(self) -> DataFrame:
        return self.store.rows(self.store.latest("version")).select(self.columns)

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets that ``rows`` fall in, at most as many as there are."""
        return sorted(r.bucket for r in rows.select(self.bucket().alias("bucket")).distinct().collect())

    def differing(self, rows: DataFrame) -> list[int]:
        """Buckets that don't hold exactly ``rows``, by the number and hashes of both."""
        both = self.rows().withColumn("_sign", F.lit(1)).unionByName(rows.select(*self.columns, F.lit(-1).alias("_sign")))
        hashes = [F.xxhash64(F.lit(seed), *self.columns).cast("decimal(20,0)") * F.col("_sign") for seed in (1, 2)]
        sums = both.groupBy(self.bucket().alias("bucket")).agg(F.sum("_sign").alias("rows"), *[F.sum(h).alias(f"hash_{k}") for k, h in enumerate(hashes)])
        return sorted(r.bucket for r in sums.filter("rows <> 0 OR hash_0 <> 0 OR hash_1 <> 0").select("bucket").collect())

    def in_buckets(self, buckets: list[int]) -> DataFrame:
        """The stored rows of some buckets; no others are read."""
        return self.store.rows(self.store.latest("version").filter(F.col("bucket").isin(buckets))).filter(F.col("bucket").isin(buckets)).select(self.columns)

    def replace(self, buckets: list[int], rows: DataFrame, mark=None) -> None:
        """Let ``rows`` be all that ``buckets`` hold."""
        written = self.store.write(rows.select(*self.columns, self.bucket().alias("bucket")))
        load = written.select("load").first()
        self.version = (self.version or 0) + 1
        entries = [(b, load[0] if load else "", self.version, self.buckets, mark or self.mark) for b in buckets]
        self.store.count_in(self.store.spark.createDataFrame(entries, self.store.notes))
        self.mark = mark or self.mark

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace touched buckets by what ``combine`` makes of their rows and the new ones."""
        buckets = self.touched(rows)
        if buckets:
            self.replace(buckets, combine(self.in_buckets(buckets), rows))

    def bucket(self) -> Column:
        """The bucket that a row belongs to."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
