"""Writers: tables, manifest stores and in-place merges, all through Spark's file sources.

Outputs live under a folder the caller names (on a cluster, in the shared
folder of ``spark.checkpoint.dir``). Writing a result and reading it back is
also how jobs cut long lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakreel.operators.spread import spread
from peakreel.sources import schemas

MOVES_AT_ONCE = 16


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Read back with the written schema, so partition values keep their types.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are.

    Spark stages the new files and swaps each partition in at commit, so a
    partition is either the old one or the complete new one.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], replaced: DataFrame, fmt: str = "parquet") -> None:
    """Replace the partitions listed in ``replaced`` with the rows of ``df``, also those that end up empty.

    Dynamic overwrite leaves a partition alone when no row falls into it, so emptied ones are
    overwritten with an empty file each. ``df`` must not read the table at ``path``.
    """
    spark = df.sparkSession
    overwrite_partitions(df, path, partition_by, fmt)
    wanted = replaced.select(*partition_by).distinct().exceptAll(df.select(*partition_by).distinct())
    for row in wanted.collect():
        folder = "/".join([path.rstrip("/"), *(f"{c}={row[c]}" for c in partition_by)])
        if path_exists(spark, folder):
            spark.createDataFrame([], df.drop(*partition_by).schema).write.mode("overwrite").format(fmt).save(folder)


def publish_manifests(manifests: DataFrame, path: str) -> None:
    """Write one JSON manifest per title under ``content_id=<id>/``, replacing that title's earlier one."""
    body = manifests.select("content_id", "clip_number", "clips")
    overwrite_partitions(body, path, ["content_id"], fmt="json")


def read_manifest_store(spark, path: str) -> DataFrame:
    """Read a manifest store written by ``publish_manifests``; ids stay text ('007' stays '007')."""
    return spark.read.schema(schemas.MANIFEST_JSON).json(path)


def write_manifest_files(manifests: DataFrame, folder: str) -> list[str]:
    """Write one JSON object per title to ``<folder>/<content_id>.json``, replacing that title's earlier file; return the file names."""
    return write_named_files(manifests.select(F.concat("content_id", F.lit(".json")).alias("file"), F.to_json(F.struct("clip_number", "clips")).alias("value")), folder)


def read_manifest_files(spark, path_glob: str | list[str]) -> DataFrame:
    """Read flat manifest files (one JSON object per ``<content_id>.json`` file, possibly pretty-printed).

    The title is the file name minus '.json', kept as text.
    """
    files = spark.read.schema("clip_number int, clips array<struct<start_time:string,end_time:string>>").option(
        "multiLine", "true").json(path_glob)
    name = F.substring_index(F.col("_metadata.file_name"), "/", -1)
    return files.select(F.regexp_replace(name, r"\.json$", "").alias("content_id"), "clip_number", "clips")


def folder_names(spark, path: str) -> list[str]:
    """Names of the folders right under ``path``, in order; no file is read."""
    hpath, fs = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def write_named_files(df: DataFrame, folder: str, name: str = "file", fmt: str = "text", **options: str) -> list[str]:
    """Write the rows of each ``name`` to the one file ``<folder>/<name>``, replacing an earlier one; return the names.

    Other systems find such files by their names, unlike the part files of a table. One task writes each file; many
    tasks share the files, as opening one takes far longer than writing a few rows.
    Files are written to a staging folder and moved to their places when all are complete, so a stopped run leaves
    the earlier file or the new one, never a part. Rows without a name are left out.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (spread(df.where(F.col(name).isNotNull()), name).write.partitionBy(name).format(fmt)
     .options(maxRecordsPerFile="0", **options).save(staging))
    jvm, (root, fs) = spark.sparkContext._jvm, _hadoop_path(spark, staging)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(root).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(kind, 1)
    overwrite[0] = kind.OVERWRITE
    path, home = jvm.org.apache.hadoop.fs.Path, fs.makeQualified(root).getParent().toString()

    def move(part: str) -> str:
        file = unquote(part.split("=", 1)[1])
        source = fs.listStatus(path(root, part))[0].getPath()  # each name has one file
        target = path(f"{home}/{file}")
        if "/" in file:
            fs.mkdirs(target.getParent())
        if not fs.rename(source, target):  # some file systems keep an earlier file unless told otherwise
            context.rename(source, target, overwrite)
        return file

    with ThreadPoolExecutor(MOVES_AT_ONCE) as movers:
        names = list(movers.map(move, folder_names(spark, staging)))
    remove_own_folder(spark, staging)
    return names


def read_or_none(spark, path: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet.

    Pass the table's ``schema`` when it has partition columns: otherwise Spark
    infers their types from the folder names (a day '20230904' becomes a number).
    """
    if not path_exists(spark, path):
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _hadoop_path(spark, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def written_partitions(spark, path: str, column: str) -> list[str]:
    """Values of a partition column already present in a table (one entry per partition)."""
    table = read_or_none(spark, path, schema=f"{column} string")
    if table is None or column not in table.columns:
        return []
    return sorted(r[0] for r in table.select(F.col(column).cast("string")).distinct().collect())


def remove_own_folder(spark, path: str) -> None:
    """Delete a folder this job created in the same run (a staging copy), on any Hadoop file system."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def upsert_partitions(spark, updates: DataFrame, table: str, keys: Sequence[str], partition_by: Sequence[str],
                      delete_keys: DataFrame | None = None) -> None:
    """Upsert ``updates`` into the Parquet table at ``table`` by ``keys``, rewriting touched partitions only.

    Stored rows of the partitions the updates touch are kept unless an update
    (or a row of ``delete_keys``) has the same key - keys compare null-safe -
    and the result is staged and swapped in with dynamic partition overwrite.
    Applying the same updates twice gives the same table, so a replayed
    streaming batch changes nothing.
    """
    stored = read_or_none(spark, table, schema=updates.schema)
    if stored is None:
        # Nothing stored yet: no read-write cycle, so no staging copy is needed.
        overwrite_partitions(updates, table, partition_by)
        return
    touched = updates.select(*partition_by)
    if delete_keys is not None:
        touched = touched.unionByName(delete_keys.select(*partition_by))
    touched = touched.distinct()
    kept = stored.select(*updates.columns).join(touched, [stored[p].eqNullSafe(touched[p]) for p in partition_by],
                                                "left_semi")
    gone = updates.select(*keys)
    if delete_keys is not None:
        gone = gone.unionByName(delete_keys.select(*keys))
    gone = gone.distinct().select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    kept = kept.join(gone, [kept[k].eqNullSafe(gone[f"_k_{k}"]) for k in keys], "left_anti")
    merged = kept.unionByName(updates)
    stage_and_swap(spark, merged, table, partition_by, touched)


def stage_and_swap(spark, df: DataFrame, table: str, partition_by: Sequence[str], touched: DataFrame | None = None) -> None:
    """Write ``df`` to a staging folder, then replace the table's partitions from it.

    ``touched`` lists the partitions to replace (default: those with rows).

    Staging breaks the read-write cycle when ``df`` reads the table it replaces;
    the staging folder is this run's own and is removed afterwards.
    """
    staging = f"{table.rstrip('/')}_staging/{uuid.uuid4().hex}"
    staged = write_table(df, staging)
    replace_partitions(staged, table, partition_by, staged if touched is None else touched)
    remove_own_folder(spark, staging)
