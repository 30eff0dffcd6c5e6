"""Detect benchmark contamination, including copies with changed numbers, names or units, using only built-in functions.

Documents and benchmark items are normalized into templates: lowercase tokens with a typed placeholder for each number,
name and unit. Sliding windows over the templates are hashed and joined. Windows that match at the same offset form an
alignment, which counts only if its placeholders are substituted consistently: a value repeated in the item must map to
a repeated value in the document, and distinct names must stay distinct.

Names are detected by capitalization, but a copy may change their case or place them next to other capitalized words.
Both sides therefore also get a literal variant, lowercased and without placeholders, which goes through the same join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.documents import document_key, unique_column_name, text_or_empty
from rollbook.workspace import materialize, materialize_and_measure

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, currency, percentage and temperature.
UNITS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen
    % percent ° degree degrees celsius fahrenheit
""".split()

# Matches a run of capitalized words, a single word, a number, or a unit symbol.
_TOKEN = (
    r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)++|[\p{L}\p{M}]++|\d++(?:[.,/]\d++)*+|[$€£¥%°]"
)
# Placeholder codes used in templates. Any other word is encoded as a non-negative hash.
_NUMBER, _NAME, _UNIT = -1, -2, -3
# Code for every token of the literal variant. None counts as a plain word, so windows must match by value.
_VALUE = -4
# Tokenization variants: template, literal, and template of the lowercased text (no name placeholders).
_TEMPLATE, _LITERAL, _NAMELESS = range(3)
_MAX_BROADCAST_BYTES = 64 << 20
_KEY_ROW_BYTES = 16


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching documents against benchmark items.

    An item matches if one alignment has at least ``min_run`` tokens, or all alignments together cover at least
    ``min_coverage`` of it. Items shorter than ``window`` tokens must match in full, and items shorter than
    ``min_words`` never match. A window with fewer than ``min_words`` plain (non-placeholder) words is too generic as a
    template, so its values must match too. ``min_consistency`` is the minimum fraction of an alignment's distinct
    substitutions that must be conflict-free.
    """

    window: int = 8
    min_words: int = 4
    min_run: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.8


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for each input row, with leaks sorted by descending coverage, then by item id.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each leak contains the ``item_id``, the ``coverage`` of
    the item's tokens and a ``reparameterised`` flag. Punctuation and whitespace are ignored, and case matters only for
    detecting replaced names. Null and empty texts never match on either side. Duplicate items count once, and null
    ids are treated like any other id.
    """
    leaks = _find_leaks_by_document(documents, benchmark, config)
    joined = documents.select(document_key().alias("document")).join(
        leaks, "document", "left"
    )
    return joined.select(
        "document.doc_id", F.coalesce("leaks", F.array()).alias("leaks")
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows for which :func:`find_leaks` reports a leak, preserving all columns."""
    join_key = unique_column_name(documents, "document")
    contaminated = _find_leaks_by_document(documents, benchmark, config).select(
        F.col("document").alias(join_key)
    )
    return (
        documents.withColumn(join_key, document_key())
        .join(contaminated, join_key, "left_anti")
        .drop(join_key)
    )


def _find_leaks_by_document(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    index, index_bytes, widths = _build_benchmark_index(benchmark, config)
    texts = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    variants = _tokenize_variants(texts, [_TEMPLATE, _LITERAL])
    windows = _build_token_windows(
        variants.withColumn("width", F.explode(F.lit(widths))), config
    )
    alignments = _build_alignments(
        _match_windows(windows.drop("codes", "size"), index, index_bytes)
    )

    consistent = alignments.filter(
        _substitution_consistency(F.col("tokens")) >= config.min_consistency
    )
    token = F.col("token")
    matched_items = (
        consistent.select(
            "document",
            "item",
            F.size("tokens").alias("run"),
            F.explode("tokens").alias("token"),
        )
        .groupBy("document", "item")
        .agg(
            F.max("run").alias("run"),
            (F.size(F.collect_set(token.position)) / F.col("item.size")).alias(
                "coverage"
            ),
            F.bool_or(token.expected != token.found).alias("reparameterised"),
        )
        .filter(
            (F.col("run") >= config.min_run)
            | (F.col("coverage") >= config.min_coverage)
        )
    )
    leak = F.struct("item.item_id", "coverage", "reparameterised")
    ranked = F.struct((-F.col("coverage")).alias("rank"), leak.alias("leak"))
    best_matches = matched_items.groupBy("document", "item.item_id").agg(
        F.min(ranked).alias("ranked")
    )
    leaks = F.sort_array(F.collect_list("ranked")).leak
    return materialize(best_matches.groupBy("document").agg(leaks.alias("leaks")))


def _tokenize_variants(texts: DataFrame, variants: list[int]) -> DataFrame:
    """Tokenize each text once per variant into lowercase ``words`` and ``codes``. Mixed-case tokens count as names."""

    def encode_token(token: Column, word: Column) -> Column:
        return (
            F.when(
                word.isin(*NUMBER_WORDS, *UNITS),
                F.when(word.isin(*UNITS), _UNIT).otherwise(_NUMBER),
            )
            .when((word < ":") & (word >= "0"), _NUMBER)
            .when((token != word) & (token != F.upper(token)), _NAME)
            .otherwise(F.shiftrightunsigned(F.xxhash64(word), 1))
        )

    is_cased = F.col("reading") == _TEMPLATE
    is_literal = F.col("reading") == _LITERAL
    # Normalize ß to ss: uppercasing turns it into SS, and lowercasing does not restore it.
    text = F.replace(
        F.when(is_cased, F.col("text")).otherwise(F.lower("text")),
        F.lit("ß"),
        F.lit("ss"),
    )
    words = F.when(
        is_cased, F.transform("tokens", lambda token: F.lower(token))
    ).otherwise(F.col("tokens"))
    literal_codes = F.array_repeat(F.lit(_VALUE).cast("long"), F.size("tokens"))
    return (
        texts.withColumn("reading", F.explode(F.lit(variants)))
        .withColumn("tokens", F.regexp_extract_all(text, F.lit(_TOKEN), 0))
        .withColumn("words", words)
        .withColumn(
            "codes",
            F.when(is_literal, literal_codes).otherwise(
                F.zip_with("tokens", "words", encode_token)
            ),
        )
        .drop("text", "tokens")
    )


def _build_token_windows(variants: DataFrame, config: MatchConfig) -> DataFrame:
    """Return a row per sliding window of ``width`` tokens, with its ``key``, ``position``, ``words`` and ``codes``."""
    position = F.col("position")
    width = F.col("width")
    size = F.size("codes")
    codes = [
        F.when(width > i, F.get("codes", position + i)) for i in range(config.window)
    ]
    num_plain_words = sum(F.when(code >= 0, 1).otherwise(0) for code in codes)
    slices = {name: F.slice(name, position + 1, width) for name in ("words", "codes")}
    key = F.when(num_plain_words >= config.min_words, F.xxhash64(*codes)).otherwise(
        F.xxhash64(slices["words"])
    )
    starts = variants.withColumn(
        "position", F.explode(F.when(size >= width, F.sequence(F.lit(0), size - width)))
    )
    return starts.withColumns({"key": key, "size": size, **slices})


def _build_benchmark_index(
    benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, int, list[int]]:
    """Return the index of benchmark windows, its estimated size in bytes, and the distinct window widths.

    Items are also tokenized without name placeholders, to match copies that change numbers and lose capitalization.
    """
    items = benchmark.select(
        "item_id", "text", F.xxhash64("text").alias("digest")
    ).distinct()
    variants = _tokenize_variants(items, [_TEMPLATE, _LITERAL, _NAMELESS])
    width = F.greatest(
        F.least(F.size("codes"), F.lit(config.window)), F.lit(config.min_words)
    )
    windows = _build_token_windows(variants.withColumn("width", width), config).select(
        "key",
        F.struct("item_id", "digest", "reading", "size").alias("item"),
        F.col("position").alias("item_position"),
        F.col("words").alias("item_words"),
        "codes",
    )
    row_bytes = (
        128 + 24 * F.size("codes") + F.octet_length(F.array_join("item_words", ""))
    )
    index, metrics = materialize_and_measure(
        windows, bytes=F.sum(row_bytes), widths=F.collect_set(F.size("codes"))
    )
    return index, metrics["bytes"] or 0, sorted(metrics["widths"]) or [config.window]


def _match_windows(windows: DataFrame, index: DataFrame, index_bytes: int) -> DataFrame:
    """Join document windows to the benchmark index.

    Windows are many times larger than the source texts, and few match. If the index is too large to broadcast but
    its keys fit, a broadcast semi join on the keys filters the windows before the shuffle.
    """
    if index_bytes <= _MAX_BROADCAST_BYTES:
        return windows.join(F.broadcast(index), "key")
    keys, metrics = materialize_and_measure(
        index.select("key").distinct(), keys=F.count("*")
    )
    if metrics["keys"] * _KEY_ROW_BYTES <= _MAX_BROADCAST_BYTES:
        windows = windows.join(F.broadcast(keys), "key", "left_semi")
    # Force a sort-merge join: overlapping windows compress so well that Spark would underestimate the index size.
    return windows.join(index.hint("merge"), "key")


def _build_alignments(matches: DataFrame) -> DataFrame:
    """Collect aligned ``tokens`` per document, variant, item and offset. Each array is bounded by the item's length."""

    def align_token(code: Column, i: Column) -> Column:
        return F.struct(
            (F.col("item_position") + i).alias("position"),
            code.alias("code"),
            F.col("item_words")[i].alias("expected"),
            F.col("words")[i].alias("found"),
        )

    offset = (F.col("position") - F.col("item_position")).alias("offset")
    group_keys = ("document", "reading", "item")
    tokens = matches.select(
        *group_keys, offset, F.explode(F.transform("codes", align_token)).alias("token")
    )
    return tokens.groupBy(*group_keys, "offset").agg(
        F.collect_set("token").alias("tokens")
    )


def _substitution_consistency(tokens: Column) -> Column:
    """Return 1 minus the fraction of conflicting substitutions.

    A conflict is an additional replacement for the same value, or distinct names replaced by the same name.
    """

    def count_duplicates(values: Column) -> Column:
        return F.size(values) - F.size(F.array_distinct(values))

    placeholders = F.filter(tokens, lambda token: token.code < 0)
    substitutions = F.array_distinct(
        F.transform(placeholders, lambda token: token.dropFields("position"))
    )
    names = F.filter(substitutions, lambda token: token.code == _NAME)
    conflicts = count_duplicates(substitutions.expected) + count_duplicates(names.found)
    return 1 - conflicts / F.greatest(F.size(substitutions), F.lit(1))
