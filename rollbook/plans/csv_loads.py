"""Member table loads from folders of CSV files. Ids may be null or duplicated in both the table and the files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.upsert import upsert
from rollbook.schema import MEMBER_COLUMNS, MEMBER_KEY
from rollbook.sources.csv_files import parsing, read_lines
from rollbook.sources.tables import AppendTable, SnapshotTable
from rollbook.workspace import materialize


def delivery_step(lines: DataFrame) -> str:
    """Derive a delivery's step name from a checksum of its relative file names and their lines.

    Touching, moving or copying the folder, or reordering lines within a file, does not change the step name.
    """
    checksum = F.sum(F.xxhash64("file_name", "raw_line").cast("decimal(38, 0)"))
    return f"files-{lines.agg(F.hex(F.xxhash64(checksum))).first()[0]}"


def load_initial(
    table: SnapshotTable, folder: str, *, by_header: bool = False
) -> DataFrame:
    """Create or replace the member table with one typed row per data line in the folder, and read it back."""
    with parsing(read_lines(table.spark, folder), by_header=by_header) as parsed:
        table.load(parsed.select(*MEMBER_COLUMNS))
    return table.read()


def load_increment(
    table: SnapshotTable,
    folder: str,
    step: str | None = None,
    *,
    by_header: bool = False,
) -> DataFrame:
    """Upsert a folder into the member table and read it back.

    Idempotent per ``step``, which defaults to a checksum of the folder's contents.
    """
    lines = read_lines(table.spark, folder)
    step = step or delivery_step(lines)
    if step not in table.steps():
        with parsing(lines, by_header=by_header) as parsed:
            increment = materialize(parsed.select(*MEMBER_COLUMNS))
        table.apply(step, upsert(table.read(), increment, MEMBER_KEY))
    return table.read()


def run_load(
    table: SnapshotTable,
    initial_dir: str,
    increment_dir: str,
    *,
    by_header: bool = False,
) -> dict[str, int]:
    """Run an initial load followed by an incremental load, and return the table's row count after each."""
    return {
        "initial": load_initial(table, initial_dir, by_header=by_header).count(),
        "incremented": load_increment(
            table, increment_dir, by_header=by_header
        ).count(),
    }


def validate_lines(parsed: DataFrame, members: DataFrame) -> DataFrame:
    """Label each parsed, numbered data line with the ``outcome`` of loading it into ``members``.

    Invalid lines are rejected as ``field_count``, ``bad_number`` or ``missing_id``. The last valid line per id
    is ``updated`` or ``inserted``. Earlier ones are ``superseded``, as they would create duplicate rows.
    """
    line_key = ["file_name", "line_no"]
    rejection_reason = F.coalesce(
        "defect", F.when(F.col(MEMBER_KEY).isNull(), "missing_id")
    )
    parsed = parsed.withColumn("defect", rejection_reason)
    candidates = parsed.select(
        MEMBER_KEY, F.when(F.col("defect").isNull(), F.struct(*line_key)).alias("line")
    )
    existing_ids = members.select(MEMBER_KEY, F.lit(True).alias("known"))
    accepted = (
        candidates.unionByName(existing_ids, allowMissingColumns=True)
        .groupBy(MEMBER_KEY)
        .agg(F.max("line").alias("line"), F.max("known").alias("known"))
        .filter(F.col("line").isNotNull())
        .select(
            "line.*",
            F.when(F.col("known"), "updated").otherwise("inserted").alias("outcome"),
        )
    )
    outcome = F.coalesce("defect", "outcome", F.lit("superseded"))
    return (
        parsed.join(accepted, line_key, "left")
        .withColumn("outcome", outcome)
        .drop("defect")
    )


def load_validated(
    table: SnapshotTable,
    lines: DataFrame,
    step: str,
    *,
    ledger: AppendTable,
    quarantine: AppendTable,
    by_header: bool = False,
) -> DataFrame:
    """Validate an increment's numbered lines, upsert the accepted ones and quarantine the rest.

    ``ledger`` acts as a write-ahead log: every line's outcome is recorded before any other table changes. A rerun
    reuses those outcomes, so it completes the remaining writes without duplicates and returns the same result.
    """
    if step not in ledger.steps():
        with parsing(lines, by_header=by_header) as parsed:
            staged = materialize(parsed)
        ledger.append(step, validate_lines(staged, table.read()))
    validated = ledger.rows(step)
    is_accepted = F.col("outcome").isin("updated", "inserted")
    quarantine.append(
        step,
        validated.filter(~is_accepted).select(
            "file_name", "line_no", "raw_line", "outcome"
        ),
    )
    table.apply(step, upsert(table.read(), validated.filter(is_accepted), MEMBER_KEY))
    return validated.select("file_name", "line_no", MEMBER_KEY, "outcome")
