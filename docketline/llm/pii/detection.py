"""Detect and mask personally identifiable information (PII) in documents.

The first pass extracts candidates (``formats``), applies the ``labelers`` and counts the vote patterns used
to fit the classifier (``label_model``). The second pass keeps the candidates that the classifier accepts or
that their format marks as certain. Both passes work row by row, so texts and spans are never shuffled.
"""

from collections.abc import Callable
from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.functions.arrays import bind_once
from docketline.llm.lists import prefix_scan, sort_by_keys
from docketline.llm.pii import labelers
from docketline.llm.pii.formats import FORMATS, KINDS, PiiFormat
from docketline.llm.pii.label_model import SpanClassifier

MIN_PROBABILITY = 0.6

_CONTEXT_CHARACTERS = 48
_SPAN_FIELDS = ("kind", "start", "end", "byte_start", "byte_end", "is_certain")


def find_personal_data(
    docs: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return doc_id and the detected PII ``spans`` for each row, with spans sorted by start, then ``KINDS`` order.

    Each span has a ``kind``, zero-based ``start`` and exclusive ``end`` offsets in code points, the equivalent
    UTF-8 byte offsets, ``is_certain`` and a ``probability``. Spans marked certain are always included, even if
    they overlap. Other spans are dropped if they are nested in an included span.

    Null and empty texts have no spans. Ids do not affect detection and may be null or duplicated. Each duplicate
    row gets its own output row and counts separately in the fit. Long texts are not truncated, extra columns are
    ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", _detect_spans(docs, min_probability).alias("spans"))


def mask_personal_data(
    docs: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are all masked, each with its own tag. Null texts stay null, and all other data is unchanged.
    """
    return docs.withColumn(
        "text",
        bind_once(
            _detect_spans(docs, min_probability), partial(_mask_spans, F.col("text"))
        ),
    )


def find_candidates(text: Column) -> Column:
    """Return an array of all format matches, with ``kind``, offsets, ``is_certain``, ``votes`` and ``traits``."""
    prefilters = list(dict.fromkeys(fmt.sign for fmt in FORMATS))

    def match_formats(prefilter_hits: Column) -> Column:
        by_format = (
            F.when(prefilter_hits[prefilters.index(fmt.sign)], _find_matches(text, fmt))
            for fmt in FORMATS
        )
        return F.flatten(F.array_compact(F.array(*by_format)))

    def apply_labelers(match: Column) -> Column:
        return _span_struct(
            match,
            votes=_named_struct(**labelers.votes(match)),
            traits=_named_struct(**labelers.traits(match)),
        )

    return F.transform(
        bind_once(F.array(*map(text.rlike, prefilters)), match_formats), apply_labelers
    )


def _find_matches(text: Column, fmt: PiiFormat) -> Column:
    """Return each matched ``span`` with its offsets and ``before``/``after`` context, or null if none match."""

    def locate_matches(spans: Column, gaps: Column) -> Column:
        # Spark does not expose match end offsets, so derive them from cumulative gap and match lengths.
        def compute_end_offsets(length_func: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(
                    spans, lambda span, idx: length_func(gaps[idx]) + length_func(span)
                ),
                add,
            )

        def build_match_struct(match: Column, idx: Column) -> Column:
            span = match["span"]
            return _named_struct(
                kind=F.lit(fmt.kind),
                span=span,
                start=match["end"] - F.length(span),
                end=match["end"],
                byte_start=match["byte_end"] - F.octet_length(span),
                byte_end=match["byte_end"],
                is_certain=fmt.is_certain(span),
                before=F.right(gaps[idx], F.lit(_CONTEXT_CHARACTERS)),
                after=F.left(gaps[idx + 1], F.lit(_CONTEXT_CHARACTERS)),
            )

        end_offsets = compute_end_offsets(F.length).alias("end"), compute_end_offsets(
            F.octet_length
        ).alias("byte_end")
        return F.transform(
            F.arrays_zip(spans.alias("span"), *end_offsets), build_match_struct
        )

    def locate_if_matched(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0,
            bind_once(F.split(text, fmt.pattern), partial(locate_matches, spans)),
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(fmt.pattern), 0), locate_if_matched
    )


def _detect_spans(docs: DataFrame, min_probability: float) -> Column:
    """Fit the classifier in one scan of ``docs`` and return a column of the PII spans in ``text``."""
    candidates = find_candidates(F.col("text"))
    classifier = SpanClassifier.fit(docs.select(F.inline(candidates)))

    def score_candidate(candidate: Column) -> Column:
        probability = F.when(candidate["is_certain"], 1.0).otherwise(
            classifier.probability(candidate)
        )
        return _span_struct(candidate, probability=probability)

    accepted = F.filter(
        F.transform(candidates, score_candidate),
        lambda span: span["probability"] >= min_probability,
    )
    sorted_spans = sort_by_keys(
        accepted, lambda span: [span["start"], -span["end"], ~span["is_certain"]]
    )
    retained = bind_once(sorted_spans, _drop_nested_spans)
    return sort_by_keys(
        retained,
        lambda span: [
            span["start"],
            F.array_position(F.lit(list(KINDS)), span["kind"]),
        ],
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in an earlier span unless marked certain. ``spans`` must be sorted by start."""

    def filter_spans(prior_max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, idx: span["is_certain"] | (span["end"] > prior_max_ends[idx]),
        )

    return bind_once(
        F.array_prepend(prefix_scan(spans["end"], F.greatest), 0), filter_spans
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    # With starts and ends sorted independently, the gap from one end to the next start is outside every span.
    gap_starts = F.array_prepend(F.sort_array(spans["byte_end"]), 0)
    gap_ends = F.array_append(spans["byte_start"], F.octet_length(text))
    tags = F.transform(
        spans["kind"], lambda kind: F.concat(F.lit("["), F.upper(kind), F.lit("]"))
    )

    def interleave_tags(text_bytes: Column) -> Column:
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start),
        )
        return F.zip_with(gaps, tags, lambda gap, tag: F.array(gap.cast("string"), tag))

    # Slicing bytes costs only the slice length, whereas slicing characters scans from the start of the string.
    return F.when(
        F.size(spans) > 0,
        F.array_join(F.flatten(bind_once(text.cast("binary"), interleave_tags)), ""),
    ).otherwise(text)


def _span_struct(match: Column, **extra_fields: Column) -> Column:
    return _named_struct(**{name: match[name] for name in _SPAN_FIELDS}, **extra_fields)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
