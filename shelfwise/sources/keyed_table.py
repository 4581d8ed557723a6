"""A stored table with one row per key, to which an upsert costs about as much as it brings.

Rows are dealt to buckets by a hash of their key. A version stores its rows of
the buckets that it changes, and then a list of all versions that hold rows of
each bucket. Reading merges them. A version takes in what earlier ones hold of a
bucket as long as that is no more than it has itself, so a bucket lies in few
versions, and a row is rewritten a few times only, however many upserts follow:

    <path>/version=7/key_bucket=12/...   rows
    <path>/buckets/version=7/...         where every bucket's rows are as of version 7, and how many

The list is written last. A version without one never happened, so a writer
that stopped halfway redoes it, and a reader always sees whole versions. Old
buckets stay, for readers that still use them; versions that no list names any
longer can be deleted at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.sources.storage import exists, list_dirs

BUCKET = "key_bucket"
Places = dict[int, list[tuple[int, int]]]  # of each bucket the versions with rows of it, oldest first, and their rows


class KeyedTable:
    """The table at ``path`` with these ``keys``.

    ``merge`` turns rows of any number of versions of a key into its one row,
    and must not depend on how they are grouped: merging merged rows with
    others gives the same as merging all at once. ``buckets`` is fixed with the
    first version; choose it so that a bucket is a file of a good size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        buckets: int = 64,
    ):
        self.spark, self.path, self.schema, self.keys, self.merge = spark, path, schema, list(keys), merge
        self.buckets = buckets
        self._last: tuple[int | None, Places] = (None, {})  # the version written or read last

    def version(self) -> int | None:
        """The last complete version; None before the first."""
        names = list_dirs(self.spark, f"{self.path}/buckets")
        found = sorted((int(n.removeprefix("version=")) for n in names if n.startswith("version=")), reverse=True)
        return next((v for v in found if exists(self.spark, f"{self.path}/buckets/version={v}/_SUCCESS")), None)

    def _places(self, version: int | None) -> Places:
        """Where the rows are as of a version; a few entries per bucket."""
        if version != self._last[0]:
            places: Places = {}
            listed = self.spark.read.schema("bucket int, version long, rows long").parquet(f"{self.path}/buckets/version={version}")
            for r in sorted(listed.collect()):
                places.setdefault(r.bucket, []).append((r.version, r.rows))
            self._last = version, places
        return self._last[1]

    def _rows(self, held: list[tuple[int, int]]) -> DataFrame:
        """The rows of these buckets in these versions."""
        if not held:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/version={v}/{BUCKET}={b}" for b, v in sorted(held)])

    def read(self) -> DataFrame:
        """The rows as of the last complete version."""
        places = self._places(self.version())
        rows = self._rows([(b, v) for b, held in places.items() for v, _ in held])
        return self.merge(rows) if any(len(held) > 1 for held in places.values()) else rows

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Merges ``rows`` into the table as ``version``; nothing happens if that or a later version is complete."""
        done = self.version()
        if done is not None and done >= version:
            return
        places = {b: list(held) for b, held in self._places(done).items()}
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        # Merged before it meets the stored rows, so that many rows of one key are no burden there.
        batch = self.merge(rows.select(*self.schema.fieldNames())).persist()
        taken = []
        changed = batch.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n")).collect()
        for b, n in changed:
            held = places.setdefault(b, [])
            while held and held[-1][1] <= n:
                earlier, more = held.pop()
                taken.append((b, earlier))
                n += more
            held.append((version, n))
        if changed:
            merged = self.merge(self._rows(taken).unionByName(batch)) if taken else batch
            merged.withColumn(BUCKET, bucket).repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.path}/version={version}")
        batch.unpersist()
        entries = [(b, v, n) for b, held in places.items() for v, n in held]
        listed = self.spark.createDataFrame(entries, "bucket int, version long, rows long")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/buckets/version={version}")
        self._last = version, places
