"""Replay archived rows as files for jobs that read from a directory or a stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.folders import stream_folder
from rollbook.workspace import new_folder


def replay_csv_files(lines_df: DataFrame, lines_per_part: int = 50_000) -> str:
    """Write numbered lines as CSV files to a new workspace directory and return its path.

    Each file is split into part files that start with its header, so large files are processed in parallel. Lines
    end in CRLF, which preserves a trailing carriage return that is part of the data.
    """
    line = F.col("raw_line")
    is_header = F.col("line_no") == 1
    lines_df = lines_df.withColumn("piece", F.floor(F.col("line_no") / lines_per_part))
    headers_df = (
        lines_df.groupBy("file_name")
        .agg(
            F.max(F.when(is_header, line)).alias("raw_line"),
            F.collect_set("piece").alias("pieces"),
        )
        .select(
            "file_name",
            F.lit(1).alias("line_no"),
            "raw_line",
            F.explode("pieces").alias("piece"),
        )
        .fillna({"raw_line": ""})
    )
    output_dir = new_folder(lines_df.sparkSession, "csv")
    (
        lines_df.filter(~is_header)
        .unionByName(headers_df)
        .repartition("file_name", "piece")
        .withColumn("piece", F.lpad(F.col("piece").cast("string"), 19, "0"))
        .sortWithinPartitions("file_name", "piece", "line_no")
        .select("file_name", "piece", "raw_line")
        .write.partitionBy("file_name", "piece")
        .text(output_dir, lineSep="\r\n")
    )
    return output_dir


def files_per_batch(spark: SparkSession, input_dir: str, num_batches: int) -> int:
    """Return the number of files per trigger needed to process a directory within ``num_batches`` micro-batches."""
    num_files = spark.read.load(
        input_dir, format="binaryFile", recursiveFileLookup=True
    ).count()
    return max(math.ceil(num_files / num_batches), 1)


def replay_as_stream(df: DataFrame, num_batches: int) -> DataFrame:
    """Write a DataFrame to the workspace and read it back as a file stream of up to ``num_batches`` micro-batches."""
    spark = df.sparkSession
    staging_dir = new_folder(spark, "arrivals")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        staging_dir
    )
    return stream_folder(
        spark, staging_dir, df.schema, files_per_batch(spark, staging_dir, num_batches)
    )
