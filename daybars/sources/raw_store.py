"""The raw document store: a folder tree of JSON files, written and read by the cluster.

Files are written by the executors (``mapInArrow``), each through a temporary name in the
same folder and a rename, so a file appears whole or not at all and a retried task
rewrites the same bytes. Paths are relative to the store root. ``pyarrow.fs`` resolves
the root URI (local, HDFS, S3, GCS), so executors need no Spark-side file API.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybars.sources.snapshots import staged


def _land(store_root: str, carried: list[str], schema: pa.Schema):
    def write(batches):
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(store_root)
        root = root.rstrip("/")
        for batch in batches:
            paths = batch.column("blob_path").to_pylist()
            contents = batch.column("content").to_pylist()
            sizes = []
            for path, content in zip(paths, contents):
                target = f"{root}/{path}"
                folder, name = target.rsplit("/", 1)
                filesystem.create_dir(folder, recursive=True)
                temporary = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(temporary) as out:
                    out.write(content)
                filesystem.move(temporary, target)
                sizes.append(len(content))
            columns = [batch.column(name) for name in carried] + [pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return write


def landable(files: DataFrame) -> DataFrame:
    """Files with content whose path stays below the store root.

    Dots within a name are fine; only a whole ``..`` segment climbs out of the root.
    """
    climbs = F.col("blob_path").rlike(r"(^|/)\.\.(/|$)") | F.col("blob_path").startswith("/")
    return files.where(~climbs & F.col("content").isNotNull())


def land_files(files: DataFrame, store_root: str) -> DataFrame:
    """Write each ``content`` at ``store_root/blob_path``, replacing any existing file.

    Returns a lazy DataFrame of the input's other columns plus ``content_length``; run it
    once (for example by writing it as a table) to perform the writes. Paths must be
    relative and must not climb out of the root.
    """
    carried = [c for c in files.columns if c != "content"]
    out_schema = T.StructType(
        [f for f in files.schema.fields if f.name != "content"]
        + [T.StructField("content_length", T.LongType())]
    )
    arrow_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields]
    )
    return landable(files).mapInArrow(
        _land(store_root, carried, arrow_schema), out_schema
    )


def _arrow_type(data_type: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(data_type)


def _list_folders(store_root: str, recursive: bool):
    def walk(batches):
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(store_root)
        root = root.rstrip("/")
        for batch in batches:
            for folder in batch.column("blob_path").to_pylist():
                found = filesystem.get_file_info(pafs.FileSelector(f"{root}/{folder}".rstrip("/"), recursive=recursive))
                found = [x for x in found if not recursive or x.is_file]
                paths = pa.array([x.path[len(root) :].lstrip("/") for x in found], pa.string())
                yield pa.record_batch([paths, pa.array([not x.is_file for x in found], pa.bool_())], ["blob_path", "is_folder"])

    return walk


def list_store(spark: SparkSession, store_root: str, levels: int = 2) -> DataFrame:
    """The ``blob_path`` of every file below ``store_root``, whatever its name or size.

    Spark's own listing hides names that start with ``_`` or ``.``. Here the folders of the first
    ``levels`` levels (years and months) are found one level at a time, and the executors then walk
    the folders below them, each task its share.
    """
    cores = spark.sparkContext.defaultParallelism
    folders, files = spark.createDataFrame([("",)], "blob_path string"), []
    for _ in range(levels):
        level = staged(folders.mapInArrow(_list_folders(store_root, False), "blob_path string, is_folder boolean"), "listing")
        files.append(level.where("not is_folder").select("blob_path"))
        folders = level.where("is_folder").select("blob_path").repartition(cores)
    files.append(staged(folders.mapInArrow(_list_folders(store_root, True), "blob_path string, is_folder boolean").select("blob_path"), "listing"))
    return reduce(DataFrame.union, files)


def read_files(listing: DataFrame, store_root: str, at_a_time: int = 32 << 20) -> DataFrame:
    """``blob_path``, ``content`` and ``read_error`` of each listed file.

    A file that can't be read has no content and the error's text. Files are read by the task that
    holds their path, about ``at_a_time`` bytes at once.
    """

    def read(batches):
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(store_root)
        root = root.rstrip("/")

        def batch_of(rows):
            return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.binary(), pa.string()))], ["blob_path", "content", "read_error"])

        for batch in batches:
            rows, size = [], 0
            for path in batch.column("blob_path").to_pylist():
                content, error = None, None
                try:
                    with filesystem.open_input_stream(f"{root}/{path}") as file:
                        content = file.read()
                except OSError as e:
                    error = f"cannot be read: {e}"
                rows.append((path, content, error))
                size += len(content or b"")
                if size >= at_a_time:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    spread = listing.select("blob_path").repartition(listing.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(read, "blob_path string, content binary, read_error string")


def read_store(spark: SparkSession, store_root: str) -> DataFrame:
    """Every file below ``store_root`` as (blob_path, content, content_length, modified_at).

    Spark's file listing hides names starting with ``_`` or ``.``; :func:`list_store` doesn't.
    """
    root = store_root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    prefix = F.lit(root.split("://", 1)[-1].rstrip("/") + "/")
    path = F.regexp_replace(F.col("path"), r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "")
    return files.select(
        F.when(F.startswith(path, prefix), F.substring(path, F.length(prefix) + 1, 1 << 30))
        .otherwise(path)
        .alias("blob_path"),
        "content",
        F.col("length").alias("content_length"),
        F.col("modificationTime").alias("modified_at"),
    )
