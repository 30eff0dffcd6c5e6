"""Batch and streaming readers for directories of CSV files.

Each record is a single line, so Spark can split files of any size across tasks. Lines are delimited by LF, and one
trailing CR is stripped. Line 1 is always treated as the header. ``file_name`` is the file's path relative to the input
directory. A file may also be delivered as part files, each starting with the header, under a subdirectory named
``file_name=<name>``.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rollbook.operators.frames import trim_column_names
from rollbook.operators.skew import join_summary
from rollbook.schema import MEMBER_COLUMNS
from rollbook.sources.csv_lines import (
    data_lines,
    file_headers,
    header_layouts,
    is_header,
    is_member_header,
    parse_members,
)
from rollbook.sources.filesystem import StoragePath
from rollbook.sources.folders import file_stream_reader
from rollbook.workspace import materialize

logger = logging.getLogger(__name__)

_Reader = Callable[[SparkSession], DataFrameReader | DataStreamReader]

_PIECES_FOLDER = "/file_name="
# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROWS_PER_TASK = 1 << 33


def read_csv(
    spark: SparkSession, input_dir: str, *, infer_types: bool = False
) -> DataFrame:
    """Read a directory of CSV files that share a header, trimming the column names.

    All columns are strings unless ``infer_types`` is set, which requires an extra pass over the data.
    """
    options = {
        "header": True,
        "inferSchema": infer_types,
        "escape": '"',
        "recursiveFileLookup": True,
    }
    return trim_column_names(spark.read.options(**options).csv(input_dir))


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``file_name``, ``raw_line`` and ``line_no`` for every line in a single pass.

    Use ``line_no`` only to identify headers: it is null after a file's first input split.
    """
    return with_header_numbers(_read_text(spark, input_dir))


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from incoming files. Pass each micro-batch through :func:`with_header_numbers`."""
    return _read_text(
        spark, input_dir, lambda session: file_stream_reader(session, files_per_batch)
    )


def with_header_numbers(text_df: DataFrame) -> DataFrame:
    """Convert raw lines to the :func:`read_lines` schema. The input must retain its original scan partitioning."""
    line_no = F.when(F.col("split_start") == 0, _position_in_split() + 1)
    return text_df.select("file_name", line_no.alias("line_no"), "raw_line")


def read_numbered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``raw_line`` for every line, including headers and blank lines.

    Lines are counted per input split and only the counts are sorted, so no task has to process an entire file.
    """
    lines_df = materialize(
        _read_text(spark, input_dir).withColumn("position", _position_in_split())
    )
    file_window = Window.partitionBy("file_name").orderBy("path", "split_start")
    has_duplicate_header = (F.col("split_start") == 0) & (
        F.row_number().over(file_window) > 1
    )
    line_count = F.col("count") - F.col("skipped")
    split_offsets_df = (
        lines_df.groupBy("file_name", "path", "split_start")
        .count()
        .withColumn("skipped", has_duplicate_header.cast("long"))
        .select(
            "path",
            "split_start",
            "skipped",
            (F.sum(line_count).over(file_window) - line_count).alias("before"),
        )
    )
    line_no = F.col("before") + F.col("position") - F.col("skipped") + 1
    return (
        join_summary(lines_df, materialize(split_offsets_df), ["path", "split_start"])
        .filter(F.col("position") >= F.col("skipped"))
        .select("file_name", line_no.alias("line_no"), "raw_line")
    )


def extract_header_layouts(lines_df: DataFrame) -> DataFrame:
    """Compute and materialize the :func:`header_layouts` of the source files in ``lines_df``."""
    return materialize(header_layouts(file_headers(lines_df)))


def read_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse every data line by position, returning ``file_name``, the member columns and a ``malformed`` flag."""
    parsed_df = parse_members(data_lines(read_lines(spark, input_dir)))
    return parsed_df.select(
        "file_name", *MEMBER_COLUMNS, F.col("defect").isNotNull().alias("malformed")
    )


def read_members_by_header(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read files into the member schema, allowing headers to differ in whitespace, case, order and columns.

    Returns the rows with their ``file_name``, and each file's ``missing_columns`` and ``unknown_columns``.
    """
    lines_df = read_lines(spark, input_dir)
    layouts_df = extract_header_layouts(lines_df)
    members_df = parse_members(data_lines(lines_df), layouts_df).select(
        "file_name", *MEMBER_COLUMNS
    )
    return members_df, layouts_df.select(
        "file_name", "missing_columns", "unknown_columns"
    )


@contextmanager
def parsing(lines_df: DataFrame, *, by_header: bool) -> Iterator[DataFrame]:
    """Yield the parsed data lines. The caller must write them out inside the ``with`` block.

    When columns are mapped by position, headers are validated in the same pass, and a warning is logged if any
    header does not match the member columns.
    """
    if by_header:
        yield parse_members(data_lines(lines_df), extract_header_layouts(lines_df))
        return
    observation = Observation()
    mismatch = F.when(
        is_header() & ~is_member_header(F.col("raw_line")), F.col("file_name")
    )
    observed_df = lines_df.withColumn("differing", mismatch).observe(
        observation, F.min("differing").alias("file_name")
    )
    yield parse_members(data_lines(observed_df.drop("differing")))
    if file_name := observation.get.get("file_name"):
        logger.warning(
            "Columns were taken by position, but the header of %s, at least, names others.",
            file_name,
        )


def _position_in_split() -> Column:
    return F.monotonically_increasing_id() % _ROWS_PER_TASK


def _read_text(
    spark: SparkSession,
    input_dir: str,
    make_reader: _Reader = lambda session: session.read,
) -> DataFrame:
    """Read every line with its file and input split metadata, using one split per task.

    Spark does not expose line numbers, and it packs small files into one task unless the file open cost is as large
    as a full split. The open cost is overridden in a cloned session so that other scans are unaffected, and the scan
    is passed back to the original session through a global temp view.
    """
    cloned_spark = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    cloned_spark.conf.set(
        "spark.sql.files.openCostInBytes",
        cloned_spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    cloned_spark.conf.unset("spark.sql.files.maxPartitionNum")
    text_df = (
        make_reader(cloned_spark)
        .text(input_dir, lineSep="\n", recursiveFileLookup=True)
        .select(
            _file_name(spark, input_dir),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("raw_line"),
        )
    )
    view_name = f"lines_{uuid.uuid4().hex}"
    line = F.col("raw_line")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    text_df.createGlobalTempView(view_name)
    try:
        view_df = spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        return view_df.withColumn("raw_line", line_without_cr)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _file_name(spark: SparkSession, input_dir: str) -> Column:
    path = F.col("_metadata.file_path")
    prefix = StoragePath(spark, input_dir).uri_path().rstrip("/") + "/"
    # The prefix does not match if ``input_dir`` is a glob or a single file, so fall back to the full path.
    relative_path = F.when(
        path.contains(prefix), F.substr(path, F.instr(path, prefix) + len(prefix))
    ).otherwise(path)
    partition_value = F.substring_index(
        F.substring_index(path, _PIECES_FOLDER, -1), "/", 1
    )
    return (
        F.when(path.contains(_PIECES_FOLDER), _percent_decode(partition_value, times=2))
        .otherwise(_percent_decode(relative_path, times=1))
        .alias("file_name")
    )


def _percent_decode(encoded: Column, times: int) -> Column:
    """Decode URI percent-encoding. Use ``times=2`` to also unescape a partition directory name."""
    decoded = encoded
    for _ in range(times):
        decoded = F.url_decode(F.replace(decoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)
