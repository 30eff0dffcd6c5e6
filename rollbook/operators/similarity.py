"""Exact edit-distance similarity join that avoids an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.skew import join_summary
from rollbook.workspace import materialize


def pairs_within_one_edit(
    df: DataFrame,
    key: str,
    text_col: str,
    blocking_cols: Sequence[str],
    *,
    rows_per_tile: int = 1_000,
) -> DataFrame:
    """Find pairs of rows that match on ``blocking_cols`` and whose texts are at most one edit apart.

    ``key`` must be unique and all columns non-null. Returns ``left_key`` < ``right_key`` and ``distance``, 0 or 1.
    Texts are deduplicated before the search. The rows of a frequent text are salted into tiles, so that its pairs
    are generated across many tasks.
    """
    num_tiles = F.ceil(F.count("*") / rows_per_tile)
    texts = materialize(
        df.groupBy(*blocking_cols, text_col).agg(
            F.min(key).alias("text_id"),
            F.count("*").alias("rows"),
            num_tiles.alias("tiles"),
        )
    )
    corpus = texts.select(
        "text_id",
        "tiles",
        F.struct(*blocking_cols).alias("group"),
        F.col(text_col).alias("text"),
    )
    side = F.struct("text_id", "tiles")
    exact_matches = texts.filter(F.col("rows") > 1).select(
        side.alias("a"), side.alias("b"), F.lit(0).alias("distance")
    )
    pairs = exact_matches.unionByName(_find_one_edit_pairs(corpus))

    tiled_rows = join_summary(df, texts, [text_col, *blocking_cols]).select(
        "text_id", F.pmod(F.xxhash64(key), "tiles").alias("tile"), key
    )
    for alias in ("a", "b"):
        tile_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(f"{alias}.tiles") - 1)
        )
        pairs = (
            pairs.select("*", F.col(f"{alias}.text_id"), tile_ids.alias("tile"))
            .join(
                tiled_rows.withColumnRenamed(key, f"{alias}_key"), ["text_id", "tile"]
            )
            .drop("text_id", "tile")
        )
    return pairs.filter(
        (F.col("distance") == 1) | (F.col("a_key") < F.col("b_key"))
    ).select(
        F.least("a_key", "b_key").alias("left_key"),
        F.greatest("a_key", "b_key").alias("right_key"),
        "distance",
    )


def _find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Find pairs ``a``, ``b`` of distinct texts in the same group with an edit ``distance`` of 1.

    Each text is hashed unchanged (position 0) and with every single-character deletion. Texts that are one edit
    apart share a variant. The number of texts per variant is bounded by the alphabet size, not the row count.
    Variants are shuffled only as hashes; the Levenshtein check filters out transpositions and hash collisions.
    """
    text, position = F.col("text"), F.col("position")
    prefix, suffix = F.col("start"), F.col("rest")
    # Deleting any character in a run of identical characters gives the same variant, so delete only the last.
    is_run_end = (position == 0) | ~suffix.startswith(
        F.substr(text, position, F.lit(1))
    )
    variants = (
        texts.withColumn("position", F.explode(F.sequence(F.lit(0), F.length(text))))
        .withColumns(
            {"start": F.left(text, position - 1), "rest": F.substr(text, position + 1)}
        )
        .filter(is_run_end)
        .select(
            "text_id", F.xxhash64("group", F.concat(prefix, suffix)).alias("variant")
        )
        # Force a sort-merge join: Spark's size estimate ignores the rows added by explode, so it would broadcast them.
        .hint("merge")
    )
    a_id = F.col("a.text_id")
    b_id = F.col("b.text_id")
    candidates = (
        variants.alias("a")
        .join(variants.alias("b"), "variant")
        .filter(a_id < b_id)
        .select(a_id.alias("low"), b_id.alias("high"))
        .distinct()
    )
    return (
        candidates.join(texts.alias("a"), F.col("low") == a_id)
        .join(texts.alias("b"), F.col("high") == b_id)
        .filter(
            (F.col("a.group") == F.col("b.group"))
            & (F.levenshtein("a.text", "b.text", 1) == 1)
        )
        .select(
            F.struct(a_id, "a.tiles").alias("a"),
            F.struct(b_id, "b.tiles").alias("b"),
            F.lit(1).alias("distance"),
        )
    )
