"""Tables stored as immutable Parquet folders.

A write is committed once the manifest references it, so a failed or interrupted write has no
effect and readers never see partial data. A DataFrame read from a table is a snapshot that later
writes do not affect.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thermotill.functions.quoting import identifier
from thermotill.session import scale_shuffle_partitions
from thermotill.storage.files import Files
from thermotill.storage.manifest import Manifest

# Compact once upserts exceed the size of the base data, which bounds write amplification.
# Compaction isn't worthwhile below MIN_UPSERTS, and always runs at MAX_UPSERTS.
MIN_UPSERTS, MAX_UPSERTS = 8, 1000


class Table:
    """A stored table that supports one writer at a time.

    If `sorted_by` is given, each file is sorted by that column. This requires no shuffle and lets
    filters on the column skip non-matching Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        manifest: Manifest,
        name: str,
        sorted_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.manifest = manifest
        self.name = name
        self.path = f"{manifest.folder}/{name}"
        self.sorted_by = sorted_by
        self._files = Files(spark)

    def companion(self, name: str, sorted_by: str | None = None) -> Table:
        """Return an auxiliary table for job state, which is dropped when this table is replaced."""
        return Table(self.spark, self.manifest, f"{self.name}/_{name}", sorted_by)

    def exists(self) -> bool:
        """Return whether a batch job or a streaming file sink has committed a write."""
        sink_log = f"{self.path}/_spark_metadata"
        in_manifest = self.name in self.manifest.entries()
        return in_manifest or (
            self._files.exists(sink_log) and self._files.size(sink_log) > 0
        )

    def read(self) -> DataFrame:
        entry = self.manifest.entries().get(self.name)
        if not entry:
            if not self.exists():
                raise FileNotFoundError(f"no complete table at {self.path}")
            return self.spark.read.parquet(self.path)
        schema = StructType.fromJson(entry["schema"]).add("_write", "integer")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/_writes"
        )
        rows = reader.parquet(*map(self._folder, entry["rows"]))
        if not entry["keys"]:
            return rows.drop("_write")
        keys = reader.parquet(*map(self._folder, entry["keys"]))
        return self.spark.sql(
            _latest_rows_sql(entry["key"], "{rows}", "{keys}"), rows=rows, keys=keys
        )

    def statement(self) -> str:
        """Return SQL equivalent to `read` for the current snapshot, for use in a view."""
        entry = self.manifest.entries().get(self.name)
        if not entry:
            return f"SELECT * FROM parquet.{identifier(self.path)}"
        rows, keys = (
            "parquet."
            + identifier(self._folder(f"{{{','.join(map(str, entry[field]))}}}"))
            for field in ("rows", "keys")
        )
        if not entry["keys"]:
            return f"SELECT * FROM {rows}"
        write_id_sql = (
            r"int(regexp_extract(_metadata.file_path, r'(\d+)/[^/]+$')) AS _write"
        )
        return _latest_rows_sql(
            entry["key"],
            *(f"(SELECT *, {write_id_sql} FROM {source})" for source in (rows, keys)),
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows. `df` may be derived from this table."""
        self._files.claim(self.path)
        entry = self._entry_of(df)
        companions = [
            name for name in self.manifest.entries() if name.startswith(f"{self.name}/")
        ]
        self.manifest.update(dict.fromkeys(companions) | {self.name: entry})
        return self.read()

    def append(self, df: DataFrame) -> None:
        self.upsert(df, key=())

    def upsert(
        self, df: DataFrame, key: Sequence[str], keys_df: DataFrame | None = None
    ) -> None:
        """Upsert `df` on `key`, using null-safe key matching.

        Only `df` is written; existing data is not read unless compaction is triggered. If given,
        `keys_df` specifies the keys to replace instead, and any with no rows in `df` are deleted.
        """
        entry = self.manifest.entries().get(self.name)
        if not entry:
            self.replace(df)
            return
        if key and entry["key"] not in ([], list(key)):
            raise ValueError(f"{self.name} has the key {entry['key']}, not {key}")
        # Keys mask rows with lower write IDs, so write them first to keep the new rows visible.
        keys_write_id = (
            None if keys_df is None else self._write(keys_df.select(*key))[0]
        )
        write_id, n_bytes = self._write(df.to(StructType.fromJson(entry["schema"])))
        entry = entry | {
            "rows": [*entry["rows"], write_id],
            "added": entry["added"] + n_bytes,
        }
        if key:
            entry |= {
                "key": list(key),
                "keys": [*entry["keys"], keys_write_id or write_id],
            }
        self.manifest.update({self.name: entry})
        if len(entry["keys"]) >= (
            MIN_UPSERTS if entry["added"] > entry["size"] else MAX_UPSERTS
        ):
            self.compact()

    def compact(self) -> str:
        """Compact the table into one Parquet folder that any tool can read, and return its path."""
        entry = self._entry_of(self.read())
        self.manifest.update({self.name: entry})
        return self._folder(entry["rows"][0])

    def superseded(self) -> list[str]:
        """Return the folders of superseded and failed writes. This class never deletes them."""
        entry = self.manifest.entries().get(self.name, {"rows": [], "keys": []})
        active_paths = {
            self._folder(write_id) for write_id in entry["rows"] + entry["keys"]
        }
        folder = f"{self.path}/_writes"
        all_paths = (f"{folder}/{name}" for name in self._files.folders(folder))
        return [path for path in all_paths if path not in active_paths]

    def _entry_of(self, df: DataFrame) -> dict:
        write_id, n_bytes = self._write(df)
        schema = df.schema.toNullable().jsonValue()
        return dict(
            schema=schema, rows=[write_id], keys=[], key=[], size=n_bytes, added=0
        )

    def _write(self, df: DataFrame) -> tuple[int, int]:
        """Write `df` under an ID higher than any in use. Return the ID and the size in bytes."""
        last_id = max(self.manifest.entries().get(self.name, {}).get("rows", [0]))
        write_id = next(
            n for n in count(last_id + 1) if not self._files.exists(self._folder(n))
        )
        if self.sorted_by in df.columns:
            df = df.sortWithinPartitions(self.sorted_by)
        # Streams write many small batches, which gain little from a stronger codec.
        codec = None if self.name.startswith("live/") else "zstd"
        df.write.parquet(self._folder(write_id), compression=codec)
        n_bytes = self._files.size(self._folder(write_id))
        scale_shuffle_partitions(df.sparkSession, n_bytes)
        return write_id, n_bytes

    def _folder(self, write_id: int | str) -> str:
        return f"{self.path}/_writes/_write={write_id}"


def _latest_rows_sql(key: Sequence[str], rows: str, keys: str) -> str:
    """Build SQL that selects the rows whose key was not updated or deleted by a later write."""
    columns = list(map(identifier, key))
    join_condition = " AND ".join(f"kept.{name} <=> later.{name}" for name in columns)
    return f"""
        SELECT * EXCEPT (_write) FROM {rows} AS kept
        LEFT ANTI JOIN (
            SELECT {", ".join(columns)}, max(_write) AS _last FROM {keys} GROUP BY ALL) AS later
        ON {join_condition} AND kept._write < later._last"""
