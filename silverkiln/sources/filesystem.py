"""Object storage access from executors, through `pyarrow.fs`.

Spark's file sources skip names starting with '_' or '.', drop zero-byte files
and treat '[' in a path as a glob, all of which occur in upload folders. These
helpers list, read and copy objects exactly as named instead. Each runs
inside `mapInArrow`, so the work is spread over tasks by the partitioning of
the DataFrame that names the objects; only folder names of the first level are
listed on the driver, as Spark's own parallel file listing does.

`root` is a local path or any URI pyarrow understands (s3://, gs://, hdfs://).
Keys are relative to the root and use '/'.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverkiln.session import ship_to_executors

MANIFEST_SCHEMA = "key string, size bigint, last_modified timestamp"
# Folder levels below a listed prefix that are spread over all tasks one by one, enough to
# reach the folders of single days or batches.
SPREAD_LEVELS = 3
# Files that a task gathers before it hands them on.
LISTED_AT_ONCE = 10_000

_MANIFEST_ARROW = pa.schema([
    ("key", pa.string()), ("size", pa.int64()), ("last_modified", pa.timestamp("us", tz="UTC")),
])


def filesystem(root: str):
    """(filesystem, base path) for a root URI or local path."""
    from pyarrow import fs as pafs

    import os

    if root.startswith("file:"):
        path = root[len("file:"):]
        if path.startswith("//"):
            path = path[2:]
        return pafs.LocalFileSystem(), os.path.abspath(path).rstrip("/")
    if "://" in root:
        fs, base = pafs.FileSystem.from_uri(root)
        return fs, base.rstrip("/")
    return pafs.LocalFileSystem(), os.path.abspath(root).rstrip("/")


def _join(base: str, key: str) -> str:
    return f"{base}/{key}" if key else base


def _manifest_rows(fs, base: str, infos) -> dict:
    from pyarrow import fs as pafs

    keys, sizes, mtimes = [], [], []
    for info in infos:
        if info.type != pafs.FileType.File:
            continue
        keys.append(info.path[len(base) + 1:])
        sizes.append(info.size)
        mtimes.append(info.mtime_ns // 1000 if info.mtime_ns is not None else None)
    return {"key": keys, "size": sizes, "last_modified": mtimes}


def _batch(rows: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(rows, schema=_MANIFEST_ARROW)


_ENTRIES = pa.schema([("path", pa.string()), ("is_dir", pa.bool_()), ("size", pa.int64()),
                      ("last_modified", pa.timestamp("us", tz="UTC"))])


def _list_children(root: str):
    """mapInArrow function over listed entries: files pass through, folders give
    way to their direct children."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        fs_, base_ = filesystem(root)
        for b in batches:
            yield b.filter(pc.invert(b.column(1))).cast(_ENTRIES)
            for path in b.filter(b.column(1)).column(0).to_pylist():
                infos = fs_.get_file_info(pafs.FileSelector(_join(base_, path), recursive=False,
                                                            allow_not_found=True))
                keep = [i for i in infos
                        if i.type in (pafs.FileType.File, pafs.FileType.Directory)]
                yield pa.RecordBatch.from_pydict({
                    "path": [i.path[len(base_) + 1:] for i in keep],
                    "is_dir": [i.type == pafs.FileType.Directory for i in keep],
                    "size": [i.size if i.type == pafs.FileType.File else None for i in keep],
                    "last_modified": [i.mtime_ns // 1000 if i.mtime_ns is not None else None
                                      for i in keep],
                }, schema=_ENTRIES)
    return run


def _files_below(fs, base: str, folder: str) -> Iterator[list]:
    """Every file below a folder, in lists of about LISTED_AT_ONCE, so a day with millions of
    files takes no more memory than its largest single folder."""
    from pyarrow import fs as pafs

    folders, found = [folder], []
    while folders:
        infos = fs.get_file_info(pafs.FileSelector(_join(base, folders.pop()), recursive=False, allow_not_found=True))
        folders += [i.path[len(base) + 1:] for i in infos if i.type == pafs.FileType.Directory]
        found += [i for i in infos if i.type == pafs.FileType.File]
        if len(found) >= LISTED_AT_ONCE:
            yield found
            found = []
    yield found


def _expand(root: str):
    """mapInArrow function over listed entries: files pass through as
    manifest rows, folders are listed recursively."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_, base_ = filesystem(root)
        for b in batches:
            paths, dirs = b.column(0).to_pylist(), b.column(1).to_pylist()
            files = [i for i, d in enumerate(dirs) if not d]
            if files:
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(files), b.column(2).take(files),
                     b.column(3).take(files).cast(pa.timestamp("us", tz="UTC"))],
                    schema=_MANIFEST_ARROW)
            for path, is_dir in zip(paths, dirs):
                if is_dir:
                    for infos in _files_below(fs_, base_, path):
                        yield _batch(_manifest_rows(fs_, base_, infos))
    return run


def list_objects(spark: SparkSession, root: str, prefixes,
                 partitions: int | None = None) -> DataFrame:
    """Manifest `(key, size, last_modified)` of every file under `root/prefix`,
    recursively, for one prefix or a list of them.

    Zero-byte files and names starting with '_' or '.' are included; a
    missing prefix lists nothing. Below a single prefix, the folders of each of
    the first SPREAD_LEVELS levels are dealt to all tasks again before they are
    listed, so neither the driver nor one task walks a zone with millions of
    folders, also if they share one group folder. Of a list of prefixes (such as a range of day folders), the
    folders directly below are dealt to all tasks, so a day's batches are listed side by side.
    """
    ship_to_executors(spark)
    n = partitions or spark.sparkContext.defaultParallelism * 4
    levels = SPREAD_LEVELS if isinstance(prefixes, str) else 1
    prefixes = [prefixes] if isinstance(prefixes, str) else prefixes
    if not prefixes:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    entries = "path string, is_dir boolean, size bigint, last_modified timestamp"
    found = spark.createDataFrame([(p.rstrip("/"), True, None, None) for p in prefixes], entries)
    for _ in range(levels):
        found = found.mapInArrow(_list_children(root), entries).repartition(n)
    return found.mapInArrow(_expand(root), MANIFEST_SCHEMA)


def read_texts(keys: DataFrame, root: str, key: str = "key",
               max_batch_bytes: int = 8 << 20, max_batch_files: int = 256) -> DataFrame:
    """`(key, body)`: the UTF-8 text of each named object.

    Output batches are flushed every `max_batch_bytes` or `max_batch_files`,
    so a task never holds more than about one batch of file texts.
    """
    ship_to_executors(keys.sparkSession)
    schema = pa.schema([("key", pa.string()), ("body", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_, base_ = filesystem(root)
        names, bodies, size = [], [], 0
        for b in batches:
            for k in b.column(0).to_pylist():
                with fs_.open_input_stream(_join(base_, k)) as f:
                    data = f.read()
                names.append(k)
                bodies.append(_text(data))
                size += len(data)
                if size >= max_batch_bytes or len(names) >= max_batch_files:
                    yield pa.RecordBatch.from_pydict({"key": names, "body": bodies}, schema=schema)
                    names, bodies, size = [], [], 0
        if names:
            yield pa.RecordBatch.from_pydict({"key": names, "body": bodies}, schema=schema)

    return keys.select(F.col(key).alias("key")).mapInArrow(read, "key string, body string")


def _text(data: bytes) -> str:
    """The text of a file; empty if it isn't valid UTF-8, so that its day is refused
    like that of an empty file rather than loaded with altered records."""
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return ""


COPY_SCHEMA = "key string, dest_key string, ok boolean, error string"
PROOF_SCHEMA = COPY_SCHEMA + ", n_bytes bigint, source_md5 string, dest_md5 string"


def digest(fs_, path: str, chunk_bytes: int = 4 << 20) -> tuple[int, str]:
    """Length and MD5 of one object, read in chunks."""
    total, md5 = 0, hashlib.md5(usedforsecurity=False)
    with fs_.open_input_stream(path) as f:
        while data := f.read(chunk_bytes):
            total += len(data)
            md5.update(data)
    return total, md5.hexdigest()


def _exists(fs_, path: str) -> bool:
    from pyarrow import fs as pafs

    return fs_.get_file_info(path).type == pafs.FileType.File


def copy_one(fs_, source: str, target: str, verify: bool = False, keep_existing: bool = False) -> dict:
    """Copy one object and report on it: ok and error, with `verify` also n_bytes, source_md5 and dest_md5.

    A failed copy is reported, not raised. `keep_existing` leaves an object that
    is already there as it is, so the copy counts only if that one has the same bytes.
    """
    status = {"ok": False, "error": None, "n_bytes": None, "source_md5": None, "dest_md5": None}
    try:
        if verify:
            status["n_bytes"], status["source_md5"] = digest(fs_, source)
        if not (keep_existing and _exists(fs_, target)):
            fs_.create_dir(target.rsplit("/", 1)[0], recursive=True)
            fs_.copy_file(source, target)
        want, got = fs_.get_file_info(source).size, fs_.get_file_info(target).size
        if verify:
            status["dest_md5"] = digest(fs_, target)[1]
        if want != got:
            raise OSError(f"copied {got} of {want} bytes")
        if status["source_md5"] != status["dest_md5"]:
            raise OSError("the copy has other bytes than the original")
        status["ok"] = True
    except Exception as exc:
        status["error"] = f"{type(exc).__name__}: {exc}"
    return status


def copy_objects(plan: DataFrame, root: str, source: str = "key", dest: str = "dest_key",
                 verify: bool = False, keep_existing: bool = False) -> DataFrame:
    """Copy each `source` object to `dest` byte for byte; one status row per object.

    A copy counts only when the destination then has the source's size, and with
    `verify` also its bytes, read back from there.
    Output: source key, dest key, ok boolean, error string, and with `verify`
    n_bytes, source_md5, dest_md5. Copying again to the same destination is
    harmless, so a retried task gives the same result. `keep_existing` overwrites nothing.
    """
    ship_to_executors(plan.sparkSession)
    schema = PROOF_SCHEMA if verify else COPY_SCHEMA
    names = [c.split()[0] for c in schema.split(", ")]

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_, base_ = filesystem(root)
        kinds = pa.schema([(n, {"ok": pa.bool_(), "n_bytes": pa.int64()}.get(n, pa.string())) for n in names])
        for b in batches:
            rows = [{"key": s, "dest_key": d} | copy_one(fs_, _join(base_, s), _join(base_, d), verify, keep_existing)
                    for s, d in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]
            yield pa.RecordBatch.from_pydict({n: [r[n] for r in rows] for n in names}, schema=kinds)

    return plan.select(F.col(source), F.col(dest)).mapInArrow(copy, schema)


def digest_objects(keys: DataFrame, root: str, key: str = "key") -> DataFrame:
    """Length and MD5 of each named object: key, n_bytes, md5; both null for one that is gone."""
    ship_to_executors(keys.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_, base_ = filesystem(root)
        for b in batches:
            names = b.column(0).to_pylist()
            found = [digest(fs_, _join(base_, k)) if _exists(fs_, _join(base_, k)) else (None, None) for k in names]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([m for _, m in found], pa.string())], ["key", "n_bytes", "md5"])

    return keys.select(F.col(key).alias("key")).mapInArrow(read, "key string, n_bytes bigint, md5 string")
