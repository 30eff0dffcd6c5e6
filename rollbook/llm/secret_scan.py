"""Detect secrets, including multi-part credentials, using only built-in Spark functions.

Strong candidates are always reported. A weak candidate, such as a username, short password, opaque string or host,
is reported only if an interval join finds a complementary candidate nearby in the same scope. A scope ends at a
blank line or at a section header in square brackets.
"""

import codecs
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.documents import document_key, unique_column_name, text_or_empty
from rollbook.llm.expressions import let, prefix_scan
from rollbook.operators.skew import join_summary
from rollbook.workspace import materialize

STRONG_KINDS = ("assign", "access", "hex")
# Maps each weak kind to the kinds that confirm it. Hashes and IDs are common in URLs, so they don't confirm a host.
COMPLEMENTS = {
    "user": ("assign", "hex", "password", "opaque"),
    "password": ("access", "user", "endpoint"),
    "opaque": ("access", "user"),
    "endpoint": ("assign", "access", "password"),
}
KINDS = (*STRONG_KINDS, *COMPLEMENTS)
DEFAULT_REACH = 256


class _Detector(NamedTuple):
    """A regex whose only capture group is the value and ends the match. Every match contains one of ``clues``."""

    kind: str
    pattern: str
    min_length: int = 1
    clues: tuple[str, ...] = ("",)


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_HOST_PATTERN = r"([A-Za-z\d-]++(?:\.[A-Za-z\d-]++)*+(?::\d{1,5})?)"
_BASE64_CHAR_PATTERN = r"[A-Za-z\d+/_-]"
_DETECTORS = (
    _Detector(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([a-z\d+/_.=-]+)",
        6,
        (":", "="),
    ),
    _Detector("access", r"(AKIA[A-Z\d]+)", 20, ("AKIA",)),
    _Detector("hex", r"([0-9a-f]{24,})"),
    _Detector(
        "user",
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|account_?(?:name|sid)|(?:client|app|(?:access)?key)_?id)"
        rf"{_ASSIGNMENT_PATTERN}([\w.@+-]+)",
        2,
        (":", "="),
    ),
    _Detector("user", r"://([^\s/:@]++)(?=:[^\s/@]++@)", clues=("://",)),
    _Detector(
        "password",
        rf"(?i)(?<![a-z])(?:pwd|pass(?:word|wd|phrase)?|pin|secret|token|(?:access|account|secret)_?key)"
        rf"""{_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
        4,
        (":", "="),
    ),
    _Detector("password", r"://[^\s/:@]*+:([^\s/@]++)(?=@)", clues=("://",)),
    _Detector(
        "opaque",
        rf"(?<!{_BASE64_CHAR_PATTERN})(?={_BASE64_CHAR_PATTERN}{{32}})(?={_BASE64_CHAR_PATTERN}*?\d)(?={_BASE64_CHAR_PATTERN}*?[A-Z])(?={_BASE64_CHAR_PATTERN}*?[a-z])"
        rf"({_BASE64_CHAR_PATTERN}++={{0,2}})",
        clues=tuple("0123456789"),
    ),
    _Detector("endpoint", rf"://(?:[^\s/@]*+@)?{_HOST_PATTERN}", clues=("://",)),
    _Detector(
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_HOST_PATTERN}(?!://)",
        2,
        (":", "="),
    ),
)
_SCOPE_END_DETECTOR = _Detector(
    "scope", r"(\n)(?=[ \t\r]*+(?:\n|\[[\w .-]++\][ \t\r]*+\n))", clues=("\n",)
)


def find_secrets(
    documents: DataFrame, reach: int = DEFAULT_REACH, *, whole_assignments: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` (``kind``, ``start``, ``end``) for each input row.

    A span covers the value, not the name it is assigned to. Offsets are zero-based code points with an exclusive
    end. Spans are sorted by start, then in ``KINDS`` order; spans of different kinds may overlap. Complementary
    candidates must be at most ``reach`` code points apart. Null and empty texts have no spans. Candidates are never
    confirmed across rows, even if the IDs are equal or null.

    With ``whole_assignments``, ``assign`` spans start at the name instead. The same secrets are detected either way.
    """
    return _find_spans_by_row(documents, reach, whole_assignments).select(
        "document.doc_id", "spans"
    )


def redact_secrets(
    documents: DataFrame, placeholder: str = "[REDACTED]", reach: int = DEFAULT_REACH
) -> DataFrame:
    """Replace each run of overlapping secret spans with ``placeholder``, preserving all rows, columns and nulls."""
    key_col = unique_column_name(documents, "document")
    spans_col = unique_column_name(documents, "spans")
    findings = materialize(
        _find_spans_by_row(documents, reach).filter(F.size("spans") > 0).distinct()
    ).toDF(key_col, spans_col)
    redacted = F.when(
        F.col(spans_col).isNotNull(),
        _redact_spans(F.col("text"), F.col(spans_col), placeholder),
    ).otherwise(F.col("text"))
    joined = documents.withColumn(key_col, document_key()).join(
        findings, key_col, "left"
    )
    return joined.withColumn("text", redacted).drop(key_col, spans_col)


def _find_spans_by_row(
    documents: DataFrame, reach: int, whole_assignments: bool = False
) -> DataFrame:
    if reach < 1:
        raise ValueError("The reach must be at least 1.")
    scanned = materialize(
        documents.select(
            document_key().alias("document"),
            _find_candidates(text_or_empty()).alias("parts"),
        )
    )
    candidates = (
        scanned.filter(F.exists("parts", _is_weak))
        .select("document", F.explode("parts").alias("part"))
        .distinct()
    )
    confirmed = (
        _confirm_weak_candidates(candidates, reach)
        .groupBy("document")
        .agg(F.collect_list("part").alias("linked"))
    )
    findings = F.concat(
        F.filter("parts", lambda part: ~_is_weak(part)), F.coalesce("linked", F.array())
    )
    if whole_assignments:
        findings = F.transform(
            findings, lambda part: part.withField("start", part.start - part.lead)
        )
    return join_summary(scanned, confirmed, ["document"], "left").select(
        "document", _sort_spans(findings).alias("spans")
    )


def _is_weak(part: Column) -> Column:
    return part.kind.isin(*COMPLEMENTS)


def _find_matches(text: Column, detector: _Detector) -> Column:
    """Return the leftmost non-overlapping matches, excluding values shorter than the detector's minimum length.

    Spark doesn't expose match offsets, so they are computed by splitting the text after each match and taking the
    cumulative sum of the segment lengths. ``lead`` is the distance from the start of an assignment to its value.
    """

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        kind = F.lit(detector.kind)
        default_fields = (F.lit(0).alias(name) for name in ("scope", "lead"))
        return F.struct(
            start.alias("start"), end.alias("end"), kind.alias("kind"), *default_fields
        )

    def with_lead(span: Column, match: Column) -> Column:
        return span.withField("lead", F.length(match) - (span.end - span.start))

    def locate_values(values: Column) -> Column:
        segments = F.regexp_extract_all(
            text, F.lit(rf"\G(?s:.*?)(?:{detector.pattern})"), 0
        )
        ends = prefix_scan(
            F.transform(segments, lambda segment: F.length(segment)),
            lambda acc, x: acc + x,
        )
        spans = F.zip_with(values, ends, build_span)
        if detector.kind == "assign":
            spans = F.zip_with(
                spans, F.regexp_extract_all(text, F.lit(detector.pattern), 0), with_lead
            )
        spans = F.filter(
            spans, lambda span: span.end - span.start >= detector.min_length
        )
        return F.when(F.size(values) > 0, spans)

    may_match = F.exists(
        F.lit(list(detector.clues)), lambda substring: text.contains(substring)
    )
    values = F.regexp_extract_all(text, F.lit(detector.pattern), 1)
    return F.coalesce(F.when(may_match, let(values, locate_values)), F.array())


def _find_candidates(text: Column) -> Column:
    """Return all strong and weak candidates. ``scope`` IDs are assigned only if at least one candidate is weak."""

    def assign_scope_ids(spans: Column) -> Column:
        boundary_flags = F.transform(
            spans, lambda span: (span.kind == _SCOPE_END_DETECTOR.kind).cast("int")
        )
        scope_ids = prefix_scan(boundary_flags, lambda acc, x: acc + x)
        scoped_spans = F.zip_with(
            spans, scope_ids, lambda span, scope_id: span.withField("scope", scope_id)
        )
        return F.filter(
            scoped_spans, lambda span: span.kind != _SCOPE_END_DETECTOR.kind
        )

    def with_scopes(candidates: Column) -> Column:
        spans = F.sort_array(
            F.concat(candidates, _find_matches(text, _SCOPE_END_DETECTOR))
        )
        return F.when(
            F.exists(candidates, _is_weak), let(spans, assign_scope_ids)
        ).otherwise(candidates)

    return let(
        F.concat(*(_find_matches(text, detector) for detector in _DETECTORS)),
        with_scopes,
    )


def _confirm_weak_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the weak candidates that have a complement within ``reach`` and aren't contained in a strong candidate.

    The interval join uses bins of ``reach`` code points as a join key. The number of candidates per bin is bounded,
    so the join size is linear in the text length, regardless of how many candidates the text contains.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / reach), F.floor(end / reach))
        ).alias("cell")

    part, other = F.col("part"), F.col("other")
    scope = part.scope.alias("scope")
    weak_candidates = candidates.filter(_is_weak(part)).select(
        "document", scope, explode_bins(part.start - reach, part.end + reach), part
    )
    all_candidates = candidates.select(
        "document", scope, explode_bins(part.start, part.end), part.alias("other")
    )
    gap = F.greatest(other.start - part.end, part.start - other.end)
    valid_pairs = [
        f"{kind} {complement}"
        for kind, complements in COMPLEMENTS.items()
        for complement in complements
    ]
    is_confirmed = gap.between(0, reach) & F.concat_ws(" ", part.kind, other.kind).isin(
        valid_pairs
    )
    is_covered = (
        ~_is_weak(other) & (other.start <= part.start) & (part.end <= other.end)
    )
    return (
        weak_candidates.join(all_candidates, ["document", "scope", "cell"])
        .filter(is_confirmed | is_covered)
        .groupBy("document", "part")
        .agg(F.bool_or(is_covered).alias("covered"))
        .filter(~F.col("covered"))
    )


def _sort_spans(parts: Column) -> Column:
    def with_sort_key(part: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), part.kind)
        span = F.struct(
            part.kind.alias("kind"), part.start.alias("start"), part.end.alias("end")
        )
        return F.struct(
            part.start.alias("start"), rank.alias("rank"), span.alias("span")
        )

    return F.sort_array(F.transform(parts, with_sort_key)).span


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with ``placeholder``. Slicing fixed-width UTF-32 avoids scanning from the start for each offset."""

    def redact(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_before_span(span_index: Column, end: Column) -> Column:
            start = F.coalesce(F.get(max_ends, span_index - 1), F.lit(0))
            segment = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return F.when(end >= start, F.decode(segment, "UTF-32"))

        segments = F.transform(
            spans, lambda span, index: slice_before_span(index, span.start)
        )
        return F.array_join(
            F.array_append(segments, slice_before_span(F.size(spans), F.length(text))),
            placeholder,
        )

    running_max_ends = prefix_scan(spans.end, F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            running_max_ends, lambda max_ends: redact(utf32_bytes, max_ends)
        ),
    )
