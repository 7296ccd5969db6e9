"""Land an export folder: add the lines of its NDJSON files to the landing tables.

An export folder holds one subfolder per export run, named by its id, with files
``<ResourceType>.<shard>.ndjson``. Every other job starts from the landing tables, whose
rows keep each line as it was written, with its export, file and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careplane.session import work_dir
from careplane.sources.landing import LANDING_COLUMNS, LANDING_SCHEMA, LANDING_TABLES, RESOURCE_TYPES, all_landed_lines


def _part_of_path(path: str, place: int) -> str:
    """SQL for one part of a file's URI, counted from its end, without its escapes."""
    return f"url_decode(replace(element_at(split({path}, '/'), -{place}), '+', '%2B'))"


def shard_files(spark: SparkSession, folder: str, resource_type: str) -> DataFrame:
    """path, export_id and file_name of every file of one resource type; no file is opened."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", f"{resource_type}.*.ndjson").load(folder))
    parts = F.split("path", "/")
    return listed.select("path", F.element_at(parts, -2).alias("export_id"), F.element_at(parts, -1).alias("file_name"))


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """export_id, file_name, line_no, line and ``place`` of every line of the files.

    Only a line feed ends a line, and the last one of a file starts no further line. ``place``
    counts the lines of all files from 1, in the order of export and file name.

    A large file is read as several splits, in different tasks. Each split counts its lines, and the
    sums over the table of splits tell where each one starts, so no file passes through one task.
    """
    work_dir(spark)
    text = spark.read.option("lineSep", "\n").text(paths).select(
        "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("mark"),
        F.col("value").alias("line"))
    # Marks depend on how splits are dealt to tasks, so they are written once before they are used twice.
    text = text.checkpoint()
    splits = text.groupBy("file_path", "file_block_start").agg(F.count("*").alias("lines"), F.min("mark").alias("first_mark"))
    splits = splits.select("*", F.expr(_part_of_path("file_path", 2)).alias("export_id"),
                           F.expr(_part_of_path("file_path", 1)).alias("file_name"))
    # One row per split: their number is the bytes read over the split size, and a row holds no text.
    in_order = Window.orderBy("export_id", "file_name", "file_path", "file_block_start")
    before = F.sum("lines").over(in_order) - F.col("lines")
    splits = splits.withColumn("before", before)
    splits = splits.withColumn("before_file", F.min("before").over(Window.partitionBy("file_path")))
    place = F.col("before") + F.col("mark") - F.col("first_mark") + 1
    return text.join(splits, ["file_path", "file_block_start"]).select(
        "export_id", "file_name", (place - F.col("before_file")).cast("int").alias("line_no"), "line", place.alias("place"))


def _land_type(spark: SparkSession, folder: str, exports: DataFrame, target_dir: str, resource_type: str) -> None:
    table = f"{target_dir.rstrip('/')}/{LANDING_TABLES[resource_type]}.parquet"
    spark.createDataFrame([], LANDING_SCHEMA).write.mode("ignore").parquet(table)
    landed = spark.read.schema(LANDING_SCHEMA).parquet(table)
    new = shard_files(spark, folder, resource_type).join(
        landed.select("export_id", "file_name").distinct(), ["export_id", "file_name"], "left_anti")
    paths = sorted(row["path"] for row in new.select("path").collect())
    if not paths:
        return
    unknown = new.join(exports, "export_id", "left_anti").select("export_id").first()
    if unknown:
        raise ValueError(f"no export time is given for {unknown['export_id']}")
    last = landed.agg(F.max("line_id")).first()[0] or 0
    lines = numbered_lines(spark, paths).join(exports.select("export_id", "exported_at"), "export_id")
    lines.withColumn("line_id", F.col("place") + last).select(*LANDING_COLUMNS).write.mode("append").parquet(table)


def land_export_folder(spark: SparkSession, folder: str, exports: DataFrame, target_dir: str) -> DataFrame:
    """Add the lines of all export files in ``folder`` to the landing tables in ``target_dir``.

    ``exports`` gives the time of each export: one row of export_id and exported_at per subfolder. Every
    shard of the four resource types lands and no other file, such as the exporter's own log. A line lands
    as it is, blank and malformed ones too. A file that has landed is not read again, so landing a folder
    twice adds nothing, and a later run lands only the exports and shards that are new. ``line_id`` is unique
    within a table and ascends with the line number in a file.

    Returns all landed lines with their resource type.
    """
    for resource_type in RESOURCE_TYPES:
        _land_type(spark, folder, exports, target_dir, resource_type)
    return all_landed_lines(spark, target_dir)
