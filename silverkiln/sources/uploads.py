"""The landing zone as a Spark data source, for batch and streaming reads.

    spark.dataSource.register(UploadSource)
    spark.read.format("uploads").load(root)
    spark.readStream.format("uploads").option("state", folder).load(root)

Spark's file sources skip zero-byte files, names starting with '_' or '.', and
files that are older than others already seen. This source lists the objects
themselves. Every micro-batch stores what it found, and delivers what differs
from the listing before it, so its work depends on the objects that are in the
zone now, not on all that ever were.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from silverkiln.config import DEFAULT
from silverkiln.sources.filesystem import filesystem

_LISTED = pa.schema([("key", pa.string()), ("n_bytes", pa.int64()), ("micros", pa.int64())])


@dataclass
class Share(InputPartition):
    """The folders that one task lists, and the stored listings on both sides of a micro-batch."""

    number: int
    of: int
    before: dict | None = None
    now: dict | None = None


def _share_of(key: str, prefix: str, of: int) -> int:
    """The task that lists a key: all keys of one folder directly below the prefix have the same."""
    return zlib.crc32(key[len(prefix):].split("/", 1)[0].encode()) % of


class _Uploads:
    def __init__(self, options: dict):
        self.root = options["path"]
        self.prefix = options.get("prefix", DEFAULT.landing).rstrip("/") + "/"
        self.tasks = int(options.get("tasks", 32))

    def listed(self, share: Share) -> pa.Table:
        """Every object of a share that is in the zone now."""
        from pyarrow import fs as pafs

        fs, base = filesystem(self.root)
        rows = []
        below = lambda path, deep: fs.get_file_info(pafs.FileSelector(path, recursive=deep, allow_not_found=True))
        for top in below(f"{base}/{self.prefix.rstrip('/')}", False):
            if _share_of(top.path[len(base) + 1:], self.prefix, share.of) == share.number:
                found = below(top.path, True) if top.type == pafs.FileType.Directory else [top]
                rows += [(i.path[len(base) + 1:], i.size, i.mtime_ns // 1000) for i in found if i.type == pafs.FileType.File]
        return pa.table(list(zip(*rows)) or [[], [], []], schema=_LISTED)

    def rows(self, found: pa.Table) -> Iterator[pa.RecordBatch]:
        rel_key = pa.array([k[len(self.prefix):] for k in found["key"].to_pylist()], pa.string())
        yield from pa.table({"key": found["key"], "rel_key": rel_key, "n_bytes": found["n_bytes"],
                             "last_modified": found["micros"].cast(pa.timestamp("us", tz="UTC"))}).to_batches()


class UploadReader(_Uploads, DataSourceReader):
    def partitions(self) -> list[Share]:
        return [Share(i, self.tasks) for i in range(self.tasks)]

    def read(self, partition: Share) -> Iterator[pa.RecordBatch]:
        return self.rows(self.listed(partition))


class UploadStreamReader(_Uploads, DataSourceStreamReader):
    """Offsets name a stored listing, which is written by the tasks of the micro-batch that ends there."""

    def __init__(self, options: dict):
        super().__init__(options)
        if "state" not in options:
            raise ValueError("a stream of uploads needs the option 'state', a folder that the cluster shares")
        self.state = options["state"].rstrip("/")
        self.begun: list[str] = []

    def initialOffset(self) -> dict:
        return {"listing": "", "tasks": 0}

    def latestOffset(self) -> dict:
        self.begun.append(uuid.uuid4().hex)
        return {"listing": self.begun[-1], "tasks": self.tasks}

    def partitions(self, start: dict, end: dict) -> list[Share]:
        return [] if start == end else [Share(i, end["tasks"], start, end) for i in range(end["tasks"])]

    def _stored(self, offset: dict, number: int) -> pa.Table | None:
        from pyarrow import fs as pafs

        fs, base = filesystem(self.state)
        path = f"{base}/{offset['listing']}/{number}"
        if fs.get_file_info(path).type == pafs.FileType.NotFound:
            return None
        with fs.open_input_file(path) as f:
            return pa.ipc.open_file(f).read_all()

    def _store(self, offset: dict, number: int, found: pa.Table) -> None:
        fs, base = filesystem(self.state)
        folder = f"{base}/{offset['listing']}"
        fs.create_dir(folder, recursive=True)
        part = f"{folder}/{number}-{uuid.uuid4().hex}"
        with fs.open_output_stream(part) as f, pa.ipc.new_file(f, _LISTED) as out:
            out.write_table(found)
        fs.move(part, f"{folder}/{number}")

    def _before(self, share: Share) -> pa.Table:
        """What the listing before had of this share; it may have been cut into another number of shares."""
        start = share.before
        numbers = [share.number] if start["tasks"] == share.of else range(start["tasks"])
        parts = []
        for number in numbers:
            part = self._stored(start, number)
            if part is None:
                raise FileNotFoundError(f"{self.state} no longer has the listing {start['listing']} that the stream goes on from")
            mine = [_share_of(k, self.prefix, share.of) == share.number for k in part["key"].to_pylist()]
            parts.append(part.filter(pa.array(mine, pa.bool_())))
        return pa.concat_tables([_LISTED.empty_table(), *parts])

    def read(self, partition: Share) -> Iterator[pa.RecordBatch]:
        # A task or micro-batch that runs again delivers what its first run found.
        found = self._stored(partition.now, partition.number)
        if found is None:
            found = self.listed(partition)
            self._store(partition.now, partition.number, found)
        return self.rows(found.join(self._before(partition), _LISTED.names, join_type="left anti"))

    def commit(self, end: dict) -> None:
        """Delete the listings that this run stored and no later micro-batch starts from."""
        from pyarrow import fs as pafs

        if end["listing"] not in self.begun:
            return
        fs, base = filesystem(self.state)
        while self.begun[0] != end["listing"]:
            folder = f"{base}/{self.begun.pop(0)}"
            if fs.get_file_info(folder).type == pafs.FileType.Directory:
                fs.delete_dir(folder)


class UploadSource(DataSource):
    """Objects of the landing zone: key, rel_key (without the prefix), n_bytes, last_modified.

    A batch read gives every object that is there now. A stream gives each new
    object once, also after a restart from its checkpoint, and an object that
    was written again once more. Folder placeholders are no objects.

    Options: the path to load is the folder or URI that holds the zone; prefix
    (default 'uploads/'); tasks (default 32), among which the folders directly
    below the prefix are dealt; state, for streams, a folder for the stored
    listings that belongs to one checkpoint. Each trigger lists the zone once,
    so give continuous streams a processing-time trigger. Speculative execution
    must be off. A run that drains the stream after a stop first finishes what was
    begun; later objects come with the next run. The state folder keeps one
    listing of each earlier run.
    """

    @classmethod
    def name(cls) -> str:
        return "uploads"

    def schema(self) -> str:
        return "key string, rel_key string, n_bytes bigint, last_modified timestamp"

    def reader(self, schema) -> UploadReader:
        return UploadReader(dict(self.options))

    def streamReader(self, schema) -> UploadStreamReader:
        return UploadStreamReader(dict(self.options))
