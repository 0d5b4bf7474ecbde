"""Transactional Parquet tables with incremental appends and upserts, for merge and streaming jobs.

Every write goes to a new folder. A small commit file, published last, lists the folders that make up each
table, so a run's changes become visible atomically and an interrupted run can safely be retried.
Nothing is deleted; a retention job can use `Store.live_folders` to find the folders still in use.

Keyed tables are partitioned into hash buckets. An upsert writes only the changed rows, a lookup reads only the
buckets containing its keys, and a bucket is compacted only after it accumulates many updates.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pillarcard import filesystem
from pillarcard.errors import InputError
from pillarcard.functions.columns import quote_identifier
from pillarcard.operators.joins import join_lookup
from pillarcard.runtime import MAX_OPEN_FILES

NUM_BUCKETS_KEY = "spark.pillarcard.storeBuckets"

# A bucket with more folders than this is compacted into one, which bounds read amplification.
FOLDERS_PER_BUCKET = 8
# Once a commit lists this many folders for an unkeyed table, later commits link to it instead of repeating them.
FOLDERS_PER_COMMIT = 100

_MIN_BUCKETS = 16


class _TableCatalog:
    """A catalog of named tables, plus `properties`: simple metadata values committed along with them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        version: int,
        tables: dict[str, dict],
        properties: dict,
    ):
        self.spark = spark
        self.folder = folder
        self.version = version
        self.properties = dict(properties)
        self._tables = dict(tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table. For keyed tables, these are the rows from each key's latest write."""
        table = self._table(name)
        rows = (
            self._current(table, table["buckets"])
            if table["keys"]
            else self._scan(table, self._folders(name))
        )
        return _drop_tombstones(rows)

    def look_up(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match `keys_df` on the table's bucketing columns."""
        table = self._table(name)
        keys_df = keys_df.select(*table["bucket_by"]).distinct()
        buckets = [
            str(bucket_id)
            for (bucket_id,) in keys_df.select(_bucket(table)).distinct().collect()
        ]
        return join_lookup(
            _drop_tombstones(self._current(table, buckets)),
            keys_df,
            table["bucket_by"],
            "left_semi",
        )

    def _table(self, name: str) -> dict:
        if not self.has(name):
            raise InputError(f"{self.folder} holds no table named {name}")
        return self._tables[name]

    def _folders(self, name: str) -> list[str]:
        table = self._tables[name]
        folders = [
            folder for chain in table["buckets"].values() for folder in chain
        ] + table["appended"]
        while table["continues"]:
            table = self._commit(table["continues"])["tables"][name]
            folders += table["appended"]
        return folders

    def _current(self, table: dict, buckets: Iterable[str]) -> DataFrame:
        delta_chains = [
            table["buckets"][bucket_id]
            for bucket_id in buckets
            if bucket_id in table["buckets"]
        ]
        base_only_df = self._scan(
            table, [chain[0] for chain in delta_chains if len(chain) == 1]
        )
        if not (updated_chains := [chain for chain in delta_chains if len(chain) > 1]):
            return base_only_df
        base_df = self._scan(table, [chain[0] for chain in updated_chains])
        updates_df = self._scan(
            table, [folder for chain in updated_chains for folder in chain[1:]]
        )
        latest_writes_df = updates_df.groupBy(*table["keys"]).agg(
            F.max("_write_no").alias("_newest")
        )
        joined_df = join_lookup(
            base_df.union(updates_df), latest_writes_df, table["keys"], "left"
        )
        return base_only_df.union(
            joined_df.filter("_newest IS NULL OR _write_no = _newest").drop("_newest")
        )

    def _scan(self, table: dict, folders: Iterable[str]) -> DataFrame:
        schema = (
            StructType.fromJson(table["schema"])
            .add("_removed", "boolean")
            .add("_write_no", "integer")
        )
        return self.spark.read.schema(schema).parquet(
            *(filesystem.escape_glob(f"{self.folder}/{folder}") for folder in folders)
        )

    def _commit(self, version: int) -> dict:
        return json.loads(filesystem.read_text(self.spark, self._commit_path(version)))

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/commits/{version:09d}.json"


class Transaction(_TableCatalog):
    """Staged changes that become visible on commit. Each write method returns the rows it wrote."""

    def __init__(self, store: "Store"):
        super().__init__(
            store.spark, store.folder, store.version, store._tables, store.properties
        )
        for name, table in store._tables.items():
            if len(table["appended"]) >= FOLDERS_PER_COMMIT:
                self._tables[name] = {
                    **table,
                    "appended": [],
                    "continues": store.version,
                }

    def start_afresh(self) -> None:
        """Clear all tables and properties from the catalog without deleting their data files."""
        self._tables, self.properties = {}, {}

    def replace(
        self, name: str, rows: DataFrame, keys: Sequence[str] = (), bulk: bool = False
    ) -> DataFrame:
        """Overwrite the table with `rows`. It then accepts upserts if `keys` is given, and appends otherwise."""
        self._tables.pop(name, None)
        return (
            self.upsert(name, rows, keys, bulk=bulk)
            if keys
            else self.append(name, rows)
        )

    def append(
        self, name: str, rows: DataFrame, folder: str | None = None
    ) -> DataFrame:
        """Append `rows` to an unkeyed table. Pass `folder` if they were already staged by `Store.write_ahead`."""
        table, rows = self._prepared(name, rows, [], [])
        if folder is None:
            folder = f"{name}/{uuid.uuid4().hex}"
            rows.write.parquet(f"{self.folder}/{folder}")
        self._tables[name] = {**table, "appended": [*table["appended"], folder]}
        return _drop_tombstones(self._scan(table, [folder]))

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        touched: DataFrame | None = None,
        bucket_by: Sequence[str] = (),
        bulk: bool = False,
    ) -> DataFrame:
        """Replace all stored rows for each key in `rows`, and delete keys that appear only in `touched`.

        A new table is bucketed by `bucket_by`, a subset of `keys` that defaults to all of them. Set `bulk` when each
        task has enough rows for a file per bucket; this skips the shuffle unless there are over `MAX_OPEN_FILES` buckets.
        """
        if touched is not None:
            tombstones_df = touched.select(*keys, F.lit(True).alias("_removed"))
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        table, rows = self._prepared(name, rows, list(keys), list(bucket_by or keys))
        new_folders = self._write_buckets(name, table, rows, bulk)
        buckets = table["buckets"] = dict(table["buckets"])
        buckets.update(
            {
                bucket_id: [*buckets.get(bucket_id, []), folder]
                for bucket_id, folder in new_folders.items()
            }
        )
        if buckets_to_compact := [
            bucket_id
            for bucket_id in new_folders
            if len(buckets[bucket_id]) > FOLDERS_PER_BUCKET
        ]:
            compacted = self._write_buckets(
                name, table, _drop_tombstones(self._current(table, buckets_to_compact))
            )
            buckets.update(
                {
                    bucket_id: [compacted[bucket_id]] if bucket_id in compacted else []
                    for bucket_id in buckets_to_compact
                }
            )
        self._tables[name] = table
        return _drop_tombstones(self._scan(table, new_folders.values()))

    def _prepared(
        self, name: str, rows: DataFrame, keys: list[str], bucket_by: list[str]
    ) -> tuple[dict, DataFrame]:
        """Return the table metadata for the next write, and `rows` aligned to the table's schema."""
        if table := self._tables.get(name):
            if table["keys"] != keys:
                raise InputError(
                    f"The keys of the stored table {name} are {table['keys']}, not {keys}"
                )
            rows = _align_to_schema(rows, StructType.fromJson(table["schema"]))
        else:
            default_n_buckets = max(
                _MIN_BUCKETS, self.spark.sparkContext.defaultParallelism
            )
            n_buckets = int(
                self.spark.conf.get(NUM_BUCKETS_KEY, str(default_n_buckets))
            )
            table = {
                "keys": keys,
                "bucket_by": bucket_by,
                "n_buckets": n_buckets,
                "buckets": {},
            }
            table |= {"appended": [], "continues": None, "writes": 0}
        return {
            **table,
            "schema": rows.drop("_removed").schema.jsonValue(),
            "writes": table["writes"] + 1,
        }, rows

    def _write_buckets(
        self, name: str, table: dict, rows: DataFrame, bulk: bool = False
    ) -> dict[str, str]:
        """Write `rows` partitioned by bucket and return the new folder for each bucket ID."""
        folder = f"{name}/{uuid.uuid4().hex}"
        bucketed_df = rows.withColumns(
            {"_write_no": F.lit(table["writes"]), "_bucket": _bucket(table)}
        )
        if not bulk or table["n_buckets"] > MAX_OPEN_FILES:
            bucketed_df = bucketed_df.hint("rebalance", "_bucket")
        bucketed_df.write.partitionBy("_bucket").parquet(f"{self.folder}/{folder}")
        entries = filesystem.list_names(self.spark, f"{self.folder}/{folder}")
        return {
            entry.removeprefix("_bucket="): f"{folder}/{entry}"
            for entry in entries
            if entry.startswith("_bucket=")
        }


class Store(_TableCatalog):
    """The tables in a folder as of its latest commit. `version` is the commit count. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, str(folder), 0, {}, {})

        def is_uncommitted(version: int) -> bool:
            return not filesystem.exists(spark, self._commit_path(version))

        # Versions are contiguous, so an exponential search finds the latest without listing the commit directory.
        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        self.version = bisect_left(range(1, upper_bound), True, key=is_uncommitted)
        if self.version:
            commit = self._commit(self.version)
            self._tables = commit["tables"]
            self.properties = commit["properties"]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it on exit, unless the block raises."""
        txn = Transaction(self)
        yield txn
        commit_json = json.dumps({"tables": txn._tables, "properties": txn.properties})
        filesystem.publish_text(
            self.spark, self._commit_path(self.version + 1), commit_json
        )
        self._tables, self.properties = txn._tables, txn.properties
        self.version += 1

    def write_ahead(
        self, name: str, rows: DataFrame, partition_col: Column
    ) -> dict[int, str]:
        """Stage the rows for several future appends in one pass and return a folder per `partition_col` value.

        Staged rows are not visible until a transaction appends their folder.
        """
        _, rows = Transaction(self)._prepared(name, rows, [], [])
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.withColumn("_part", partition_col).write.parquet(
            f"{self.folder}/{folder}", partitionBy="_part"
        )
        entries = filesystem.list_names(self.spark, f"{self.folder}/{folder}")
        return {
            int(entry.removeprefix("_part=")): f"{folder}/{entry}"
            for entry in entries
            if entry.startswith("_part=")
        }

    def live_folders(self) -> list[str]:
        return [
            f"{self.folder}/{folder}"
            for name in self._tables
            for folder in self._folders(name)
        ]


def _bucket(table: dict) -> Column:
    stored_schema = StructType.fromJson(table["schema"]).toNullable()
    bucket_cols = (
        F.col(name).cast(stored_schema[name].dataType) for name in table["bucket_by"]
    )
    return F.pmod(F.xxhash64(*bucket_cols), F.lit(table["n_buckets"]))


def _align_to_schema(rows: DataFrame, stored_schema: StructType) -> DataFrame:
    """Reorder and cast `rows` to the stored schema, filling missing columns with null and placing new ones last."""
    input_cols = {name: F.col(quote_identifier(name)) for name in rows.columns}
    aligned_cols = (
        input_cols.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        for field in stored_schema.toNullable()
    )
    return rows.select(
        *aligned_cols,
        *(
            quote_identifier(name)
            for name in rows.columns
            if name not in stored_schema.names
        ),
    )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("_removed").isNull()).drop("_removed", "_write_no")
