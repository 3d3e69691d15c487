"""Finding attachment bytes on a file share.

Each manifest row's file is looked up by path on the executors, inside
``mapInPandas``: the work is one ``stat`` (and a one-byte read) per listed
file, spread over the manifest's partitions, so it grows with the manifest
and not with the size of the share.  Listing the share with Spark's
``binaryFile`` source instead (``share_listing``) costs a listing of every
file on the share and silently skips empty files and names starting with
``_`` or ``.``, which a migration must report rather than miss.

A share of millions of small files is better landed first, as a table of
``file_name`` and ``content``: opening each file costs more than its bytes.  The
functions here take such a table wherever they take a folder, and join it by name.
"""

from __future__ import annotations

import os
import posixpath
from urllib.parse import quote

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FOUND, EMPTY, MISSING, UNREADABLE, NO_NAME = "found", "empty file", "file not found", "unreadable", "no file name"
LOCATED_FIELDS = "path string, size long, locate_status string"
CONTENT = "share_content"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def share_listing(spark: SparkSession, root: str) -> DataFrame:
    """``(__rel, __path, __size)`` of every non-empty, non-hidden file under ``root``."""
    base = _local(root).rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length"))
    local = F.regexp_replace("path", "^file:", "")
    return files.select(F.substring(local, len(base) + 1, 1 << 20).alias("__rel"), local.alias("__path"),
                        F.col("length").alias("__size"))


def inside(base: str, name: str) -> str | None:
    """``base/name`` when it stays inside ``base`` (no '..' or absolute-path escape), else None."""
    root = os.path.realpath(base)
    path = os.path.realpath(os.path.join(root, name))
    return path if os.path.commonpath([root, path]) == root and path != root else None


def is_uri(root: str) -> bool:
    """Shares given as ``scheme://...`` URIs (object stores, HDFS, ``file://``) go through ``pyarrow.fs``."""
    return "://" in root


def _uri_inside(root: str, name: str) -> str | None:
    """The URI of ``name`` under the share URI ``root`` (percent-encoded), or None if it would leave it."""
    scheme, _, rest = root.partition("://")
    base = posixpath.normpath("/" + rest.lstrip("/")) if scheme == "file" else posixpath.normpath(rest)
    joined = posixpath.normpath(posixpath.join(base, name))
    if not joined.startswith(base.rstrip("/") + "/"):
        return None
    return f"{scheme}://{quote(joined)}"


def _stat_uri(uri: str) -> tuple[str, int | None]:
    """(status, size) of one file behind a URI."""
    filesystem, path = pafs.FileSystem.from_uri(uri)
    info = filesystem.get_file_info(path)
    if info.type != pafs.FileType.File:
        return MISSING, None
    with filesystem.open_input_stream(path) as fh:
        fh.read(1)
    return (FOUND if info.size > 0 else EMPTY), info.size


def read_bytes(path: str) -> bytes:
    """Whole content of a located file, from a local path or a URI."""
    if is_uri(path):
        filesystem, inner = pafs.FileSystem.from_uri(path)
        with filesystem.open_input_stream(inner) as fh:
            return fh.readall()
    with open(path, "rb") as fh:
        return fh.read()


def _lookup(root: str):
    base = _local(root)
    remote = is_uri(root)

    def run(batches):
        for pdf in batches:
            paths, sizes, states = [], [], []
            for name in pdf["file_name"]:
                p = _uri_inside(root, name) if remote else inside(base, name)
                if p is None:
                    paths.append(None), sizes.append(None), states.append(UNREADABLE)
                    continue
                if remote:
                    try:
                        state, size = _stat_uri(p)
                    except Exception:  # any failure to reach one file marks that file, not the run
                        state, size = UNREADABLE, None
                    paths.append(p if state != MISSING else None), sizes.append(size), states.append(state)
                    continue
                try:
                    if not os.path.isfile(p):
                        paths.append(None), sizes.append(None), states.append(MISSING)
                        continue
                    size = os.path.getsize(p)
                    with open(p, "rb") as fh:
                        fh.read(1)
                    paths.append(p), sizes.append(size), states.append(FOUND if size > 0 else EMPTY)
                except OSError:
                    paths.append(p), sizes.append(None), states.append(UNREADABLE)
            out = pdf.copy()
            out["path"], out["size"], out["locate_status"] = paths, pd.array(sizes, dtype="Int64"), states
            yield out

    return run


def _matched(manifest: DataFrame, files: DataFrame, blank: Column) -> DataFrame:
    """Look names up in a share landed as a table, which holds each name once; a NULL content could not be read."""
    held = files.select(F.col("file_name").alias("__name"), F.octet_length("content").cast("long").alias("size"))
    leaves = F.col("file_name").rlike(r"^/|(^|/)\.\.(/|$)")
    state = (F.when(blank, NO_NAME).when(F.col("size") > 0, FOUND).when(F.col("size") == 0, EMPTY)
             .when(F.col("__name").isNotNull() | leaves, UNREADABLE).otherwise(MISSING))
    # Rows without a name match nothing; a key of their own keeps them from meeting in one task.
    name = F.when(blank, F.xxhash64(*manifest.columns).cast("string")).otherwise(F.col("file_name"))
    joined = manifest.join(held, (name == F.col("__name")) & ~blank, "left")
    return joined.select(*manifest.columns, F.col("__name").alias("path"), "size", state.alias("locate_status"))


def with_content(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Add the bytes of found files from a share landed as a table."""
    held = files.select(F.col("file_name").alias("__name"), F.col("content").alias(CONTENT))
    # Rows without a path match nothing; their own key keeps them from meeting in one task.
    name = F.coalesce("path", "idempotency_key")
    return requests.join(held, (name == F.col("__name")) & (F.col("locate_status") == FOUND), "left").drop("__name")


def locate_files(manifest: DataFrame, share: str | DataFrame) -> DataFrame:
    """Add ``path``, ``size`` and ``locate_status`` to every manifest row (``file_name`` column).

    ``share`` is a folder, a URI or a table of ``file_name`` and ``content``.
    Status is 'no file name' for a NULL or blank name, 'found', 'empty file',
    'file not found' or 'unreadable' (also for a name that would lead outside
    the share).
    """
    blank = F.col("file_name").isNull() | (F.trim("file_name") == F.lit(""))
    if not isinstance(share, str):
        return _matched(manifest, share, blank)
    named = manifest.filter(~blank)
    schema = StructType(named.schema.fields + StructType.fromDDL(LOCATED_FIELDS).fields)
    # Rows are tiny but each waits for the share, so they are spread over a given number of tasks.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    looked_up = named.repartition(tasks).mapInPandas(_lookup(share), schema)
    unnamed = manifest.filter(blank).withColumns({
        "path": F.lit(None).cast("string"), "size": F.lit(None).cast("long"), "locate_status": F.lit(NO_NAME)})
    return looked_up.unionByName(unnamed)
