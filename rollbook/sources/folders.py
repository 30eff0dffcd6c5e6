"""Read and write directories of data files that are not registered in the catalog."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_CORE_AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
# By default Spark ignores files over a week older than the newest one, which can skip moved or copied files.
_ANY_FILE_AGE = "365000d"


def resolve_format(spark: SparkSession, file_format: str | None = None) -> str:
    """Resolve a file format to a data source name. Defaults to Avro if spark-avro is installed, otherwise Parquet.

    Avro can also be requested without that package: Spark core includes the format but not its short name.
    """
    if file_format not in (None, "avro"):
        return file_format
    data_source_cls = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.DataSource"
    )
    try:
        data_source_cls.lookupDataSource(
            "avro", spark._jsparkSession.sessionState().conf()
        )
    except AnalysisException:
        return _CORE_AVRO if file_format else "parquet"
    return "avro"


def read_folder(
    spark: SparkSession, input_dir: str, file_format: str | None = None
) -> DataFrame:
    """Read a directory written by :func:`write_folder`."""
    return spark.read.format(resolve_format(spark, file_format)).load(input_dir)


def write_folder(
    df: DataFrame, output_dir: str, file_format: str | None = None
) -> None:
    """Write a DataFrame to a new directory. Fails rather than overwriting if the directory already exists."""
    df.write.format(resolve_format(df.sparkSession, file_format)).save(output_dir)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age and reads at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_ANY_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_folder(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream incoming Parquet files from a directory using the given schema."""
    return file_stream_reader(spark, files_per_batch).schema(schema).parquet(input_dir)
