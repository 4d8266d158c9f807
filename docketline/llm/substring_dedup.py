"""Remove passages that occur in an earlier document, using difference-cover anchors.

An *anchor* is the hash of ``window - period + 1`` words, sampled only at positions in a difference
cover: 6 of every 31 words by default. For any two equal windows, there is a shift of less than one
period that puts both on the cover, so they always share an anchor.

Each anchor shared by two documents is then expanded to the full windows around it, and the windows are
grouped by a 128-bit hash. No pairs are generated, so cost is linear in the number of documents that
contain a passage. Window hashing is skipped for text with no shared anchor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketline.llm.kernels.chunks import (
    flatten_lists,
    group_starts,
    unflatten_lists,
    text_chunks,
)
from docketline.llm.kernels.difference_cover import DifferenceCover, smallest_cover
from docketline.llm.kernels.hashing import SpanHashes, mix_bits, string_hashes
from docketline.llm.kernels.runs import (
    merge_ranges_by_row,
    uncovered_mask,
    reduce_runs,
    expand_ranges,
    run_starts,
)
from docketline.llm.kernels.words import split_words
from docketline.llm.texts import SPANS_TYPE
from docketline.llm.workers import Batches, Columns, map_batches
from docketline.operators.joins import lookup
from docketline.sources.scratch import materialize

_DOCUMENT_KEY_COLUMNS = ["doc_id", "variant"]
_OCCURRENCE_SCHEMA = "doc_id BIGINT, variant BIGINT, starts ARRAY<INT>, settled BOOLEAN"
_RESULT_SCHEMA = (
    f"doc_id BIGINT, n_words BIGINT, n_removed BIGINT, spans {SPANS_TYPE}, text STRING"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, period: int = 31
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row: doc_id, ``n_words``, ``n_removed``, the removed ``spans`` (zero-based,
    end-exclusive word positions) and ``text``, the remaining words joined by single spaces. Windows are
    matched against the original input.

    A null text has no words. Nothing is removed from texts shorter than one window, or from rows with a null
    id, which cannot be ordered. Rows with the same id are not duplicates of each other, and each is evaluated
    on its own text. Long texts are not truncated, extra columns are ignored, and empty input gives empty output.
    """
    if period > window:
        raise ValueError(
            f"the period, {period}, cannot be longer than the window, {window}"
        )
    cover = smallest_cover(period)
    texts = _with_variants(docs.select(F.col("doc_id").cast("bigint"), "text"))
    # All joins are left joins on the same key, so Spark shuffles the texts once and reads that shuffle three times.
    flagged = texts.join(_find_exact_duplicates(texts), _DOCUMENT_KEY_COLUMNS, "left")
    candidates = flagged.select(
        *_DOCUMENT_KEY_COLUMNS,
        F.when(F.isnotnull("doc_id") & F.isnull("is_copy"), F.col("text")).alias(
            "text"
        ),
    )

    with_anchors = candidates.join(
        _find_shared_anchors(candidates, window, cover), _DOCUMENT_KEY_COLUMNS, "left"
    )
    with_anchors = with_anchors.withColumn(
        "text", F.when(F.isnotnull("starts"), F.col("text"))
    )
    with_matches = flagged.join(
        _find_repeated_windows(with_anchors, window, period),
        _DOCUMENT_KEY_COLUMNS,
        "left",
    )
    return map_batches(
        with_matches, partial(_remove_spans, window=window), _RESULT_SCHEMA
    )


def _with_variants(texts: DataFrame) -> DataFrame:
    """Add ``variant`` to distinguish texts with a null or duplicate id. It is 0 otherwise, which compresses well."""
    duplicate_ids = materialize(
        texts.select("doc_id").dropna().groupBy("doc_id").count().filter("count > 1")
    )
    is_ambiguous = F.isnull("doc_id")
    if not duplicate_ids.isEmpty():
        texts = lookup(texts, duplicate_ids, ["doc_id"])
        is_ambiguous = is_ambiguous | F.isnotnull("count")
    return texts.select(
        "doc_id",
        "text",
        F.when(is_ambiguous, F.xxhash64("text")).otherwise(0).alias("variant"),
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Find documents whose full text also appears under a smaller id. Only the smallest id is searched."""
    digests = texts.select(
        *_DOCUMENT_KEY_COLUMNS, F.unhex(F.sha2("text", 256)).alias("digest")
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = lookup(
        digests, groups.filter("first < last"), ["digest"], "inner"
    ).filter("doc_id > first")
    return (
        duplicates.select(*_DOCUMENT_KEY_COLUMNS)
        .distinct()
        .withColumn("is_copy", F.lit(True))
    )


def _find_shared_anchors(
    texts: DataFrame, window: int, cover: DifferenceCover
) -> DataFrame:
    """Return, per document, the ``starts`` of anchors that also occur in another document."""
    anchors = map_batches(
        _sort_for_determinism(texts),
        partial(_extract_anchors, window=window, cover=cover),
        f"key BIGINT, {_OCCURRENCE_SCHEMA}",
    )
    by_key = Window.partitionBy("key")
    is_shared = F.col("settled") | (
        F.min("doc_id").over(by_key) < F.max("doc_id").over(by_key)
    )
    return _starts_by_document(anchors.withColumn("found", is_shared))


def _find_repeated_windows(
    with_anchors: DataFrame, window: int, period: int
) -> DataFrame:
    """Return, per document, the ``starts`` of windows that also occur in a document with a smaller id."""
    expand_anchors = partial(_windows_around_anchors, window=window, period=period)
    windows = map_batches(
        _sort_for_determinism(with_anchors),
        expand_anchors,
        f"key BIGINT, second_key BIGINT, {_OCCURRENCE_SCHEMA}",
    )
    is_repeated = F.col("settled") | (
        F.min("doc_id").over(Window.partitionBy("key", "second_key")) < F.col("doc_id")
    )
    return _starts_by_document(windows.withColumn("found", is_repeated))


def _sort_for_determinism(texts: DataFrame) -> DataFrame:
    """Sort within partitions so a retried task produces the same chunks, since shuffle keys depend on the chunk."""
    return texts.sortWithinPartitions(*_DOCUMENT_KEY_COLUMNS)


def _starts_by_document(occurrences: DataFrame) -> DataFrame:
    """Collect matched ``starts`` per document. Identical lists from duplicate rows collapse, so text length bounds the size."""
    return (
        occurrences.filter("found")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(F.flatten(F.collect_set("starts")).alias("starts"))
    )


def _distinct_text_chunks(batches: Batches) -> Batches:
    """Yield chunks of rows with non-null text, deduplicated within each chunk."""
    for chunk in text_chunks(batches):
        if non_null := chunk.filter(chunk["text"].is_valid()):
            yield non_null.take(group_starts(non_null, _DOCUMENT_KEY_COLUMNS))


def _extract_anchors(
    batches: Batches, window: int, cover: DifferenceCover
) -> Iterator[Columns]:
    length = window - cover.period + 1
    for chunk in _distinct_text_chunks(batches):
        words = split_words(chunk["text"])
        positions = np.arange(len(words.rows)) - words.firsts[words.rows]
        word_indices = np.flatnonzero(
            cover.holds(positions) & (positions + length <= words.counts[words.rows])
        )
        keys = SpanHashes(string_hashes(words.values.dictionary_encode())).at(
            word_indices, length
        )
        columns, min_ids, max_ids = _preaggregate_occurrences(
            {"key": keys},
            _take_document_keys(chunk, words.rows[word_indices]),
            positions[word_indices],
        )
        yield columns | {"settled": min_ids < max_ids}


def _windows_around_anchors(
    batches: Batches, window: int, period: int
) -> Iterator[Columns]:
    for chunk in _distinct_text_chunks(batches):
        words = split_words(chunk["text"])
        rows, anchors = flatten_lists(chunk["starts"])
        anchors = anchors.to_numpy()
        rows, starts, ends = merge_ranges_by_row(
            rows,
            np.maximum(anchors - period + 1, 0),
            np.minimum(anchors, words.counts[rows] - window) + 1,
        )
        rows = np.repeat(rows, ends - starts)
        positions = expand_ranges(starts, ends)
        encoded, word_indices = (
            words.values.dictionary_encode(),
            words.firsts[rows] + positions,
        )
        hash_halves = [
            SpanHashes(string_hashes(encoded, seed)).at(word_indices, window)
            for seed in (1, 2)
        ]
        columns, min_ids, _ = _preaggregate_occurrences(
            dict(zip(("key", "second_key"), hash_halves)),
            _take_document_keys(chunk, rows),
            positions,
        )
        yield columns | {"settled": min_ids < columns["doc_id"]}


def _take_document_keys(chunk: pa.RecordBatch, rows: np.ndarray) -> Columns:
    return {name: chunk[name].to_numpy()[rows] for name in _DOCUMENT_KEY_COLUMNS}


def _preaggregate_occurrences(
    hashes: Columns, document_keys: Columns, starts: np.ndarray
) -> tuple[Columns, np.ndarray, np.ndarray]:
    """Aggregate a chunk to one row per hash and document, and return the min and max id for each row's hash.

    Only the document with the smallest id needs comparing across chunks. The others are resolved locally and
    their keys are salted, so even a passage in every document sends only one row per chunk to its reduce task.
    """
    order = np.argsort(hashes["key"], kind="stable")
    runs = run_starts(*(column[order] for column in (hashes | document_keys).values()))
    columns = {
        name: column[order[runs]] for name, column in (hashes | document_keys).items()
    }
    groups = run_starts(*(columns[name] for name in hashes))
    min_ids, max_ids = (
        reduce_runs(ufunc, columns["doc_id"], groups)
        for ufunc in (np.minimum, np.maximum)
    )
    columns["key"] += mix_bits((columns["doc_id"] - min_ids).view(np.uint64))
    columns["starts"] = pa.ListArray.from_arrays(
        np.append(runs, len(order)), starts[order]
    )
    # Restore text order, in which ids and positions compress much better.
    text_order = np.argsort(order[runs])
    return (
        {name: column.take(text_order) for name, column in columns.items()},
        min_ids[text_order],
        max_ids[text_order],
    )


def _remove_spans(batches: Batches, window: int) -> Iterator[Columns]:
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"])
        rows, starts = flatten_lists(chunk["starts"])
        starts = starts.to_numpy()
        duplicate_rows = np.flatnonzero(
            chunk["is_copy"].is_valid().to_numpy(zero_copy_only=False)
            & (words.counts >= window)
        )
        rows, starts, ends = merge_ranges_by_row(
            np.concatenate([rows, duplicate_rows]),
            np.concatenate([starts, np.zeros_like(duplicate_rows)]),
            np.concatenate(
                [
                    np.minimum(starts + window, words.counts[rows]),
                    words.counts[duplicate_rows],
                ]
            ),
        )
        keep_mask = uncovered_mask(
            words.firsts[rows] + starts, words.firsts[rows] + ends, len(words.rows)
        )
        remaining_words = unflatten_lists(
            words.rows[keep_mask], words.values.filter(keep_mask), len(chunk)
        )
        yield {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts
            - pc.list_value_length(remaining_words).to_numpy(),
            "spans": unflatten_lists(
                rows,
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                len(chunk),
            ),
            "text": pc.binary_join(remaining_words, pa.scalar(" ", words.values.type)),
        }
