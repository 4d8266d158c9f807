"""Remove every long byte string that occurs more than once in a corpus, using a sharded suffix array.

Suffixes that share their first ``length`` bytes are adjacent in a suffix array. To distribute the array,
suffixes are partitioned by the minimizer of those bytes, so equal strings land in the same shard.
Consecutive suffixes usually share a minimizer and are shuffled together as one *piece* of text. A piece whose
minimizer is unique cannot match and is filtered out; identical pieces are shuffled once, with their
count. Each shard is sorted bucket by bucket with a difference-cover sample; see ``kernels.suffix_sort``.

A common phrase can be the minimizer of many distinct pieces, causing skew. Those pieces are split recursively
with longer minimizers, up to the whole string, so shard size stays bounded without dropping any data.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from docketline.llm.kernels.chunks import (
    byte_lengths,
    concatenated_bytes,
    flatten_lists,
    unflatten_lists,
    text_chunks,
    group_aligned_chunks,
)
from docketline.llm.kernels.difference_cover import DifferenceCover, smallest_cover
from docketline.llm.kernels.minimizers import MAX_LENGTH, split_by_minimizer
from docketline.llm.kernels.runs import (
    merge_ranges_by_row,
    uncovered_mask,
    reduce_runs,
    expand_ranges,
)
from docketline.llm.kernels.suffix_sort import SuffixSorter
from docketline.llm.summaries import materialize_summary
from docketline.llm.texts import SPANS_TYPE, document_join_key
from docketline.llm.workers import Batches, Columns, map_batches
from docketline.operators.joins import lookup
from docketline.sources.scratch import materialize

_PIECES_PER_SHARD = 1_000
_PIECE_KEY_SCHEMA = "key BIGINT, digest BIGINT"
_RESULT_SCHEMA = (
    f"doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, spans {SPANS_TYPE}, kept BINARY"
)


@dataclass(frozen=True)
class _SearchConfig:
    length: int
    seed_length: int
    cover: DifferenceCover
    max_pieces_per_key: int


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    period: int = 31,
    max_pieces_per_key: int = 4_000,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs at another position in the corpus.

    Returns one row per input row: doc_id, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (zero-based,
    end-exclusive) and the ``kept`` bytes, which may begin or end mid-character. All occurrences are removed,
    including overlapping ones within a document. Substrings never cross document boundaries and are matched
    against the original input.

    A null text is treated as empty. Ids do not affect matching and may be null or duplicated; duplicate rows
    match each other. Long texts are not truncated, extra columns are ignored, and empty input gives empty output.
    ``max_pieces_per_key`` bounds per-task memory and does not affect the result.
    """
    if not 2 * period <= length <= MAX_LENGTH:
        raise ValueError(
            f"the length must be between two periods and {MAX_LENGTH}, not {length}"
        )
    search = _SearchConfig(
        length, max(1, length // 5), smallest_cover(period), max_pieces_per_key
    )
    texts = docs.select(
        document_join_key().alias("owner"), F.col("text").cast("binary")
    )
    ranges = _find_repeated_starts(texts, search)
    matches = ranges.groupBy("owner").agg(
        F.collect_set(F.struct("start", "end")).alias("starts")
    )
    with_matches = texts.join(matches, "owner", "left").select(
        "owner.doc_id", "text", "starts"
    )
    return map_batches(
        with_matches, partial(_remove_spans, length=length), _RESULT_SCHEMA
    )


def _find_repeated_starts(texts: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return the ranges of positions where a repeated substring starts, as ``owner``, ``start`` and ``end``."""
    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = f"{_PIECE_KEY_SCHEMA}, owner {owner_type}, offset INT, n_strings INT, echoes BOOLEAN"
    pieces = materialize(
        map_batches(texts, partial(_extract_pieces, search=search), schema)
    )
    repeated_keys = (
        pieces.groupBy("key")
        .agg(F.sum(1 + F.col("echoes").cast("int")).alias("n"))
        .filter("n > 1")
    )
    pieces = materialize_summary(lookup(pieces, repeated_keys, ["key"], "left_semi"))

    location = F.struct("owner", "offset", "n_strings")
    distinct = pieces.groupBy("key", "digest").agg(
        (F.count("*") > 1).alias("copied"), F.min(location).alias("place")
    )
    distinct = materialize_summary(
        distinct.select("key", "digest", "copied", "place.*")
    )
    skewed_keys = materialize(
        distinct.groupBy("key")
        .count()
        .filter(F.col("count") > search.max_pieces_per_key)
    )
    # Pieces that share a full-length minimizer are runs of a single byte and differ only in length.
    if search.seed_length == search.length or skewed_keys.isEmpty():
        matches = _sort_shards(texts, distinct, search)
    else:
        unskewed_pieces, skewed_pieces = (
            lookup(distinct, skewed_keys, ["key"], how)
            for how in ("left_anti", "left_semi")
        )
        matches = _sort_shards(texts, unskewed_pieces, search).union(
            _search_skewed_keys(texts, skewed_pieces, search)
        )
    start, end = (
        (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
    )
    return lookup(pieces, matches, ["key", "digest"], "inner").select(
        "owner", start, end
    )


def _sort_shards(
    texts: DataFrame, pieces: DataFrame, search: _SearchConfig
) -> DataFrame:
    shards = (
        _with_bytes(texts, pieces, search.length)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return map_batches(
        shards,
        partial(_match_adjacent_suffixes, search=search),
        f"{_PIECE_KEY_SCHEMA}, start INT, end INT",
    )


def _search_skewed_keys(
    texts: DataFrame, pieces: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Recursively search the pieces of skewed keys as a separate corpus, using a longer minimizer."""
    corpus = _with_bytes(texts, pieces, search.length).select(
        F.struct("key", "digest").alias("owner"), "text"
    )
    refined_search = replace(
        search, seed_length=search.length - (search.length - search.seed_length) // 4
    )
    matches = _find_repeated_starts(materialize(corpus), refined_search).select(
        "owner.*", "start", "end"
    )
    return matches.union(
        pieces.filter("copied").select("key", "digest", F.lit(0), "n_strings")
    )


def _with_bytes(texts: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    pieces_by_owner = pieces.groupBy("owner").agg(
        F.collect_list(F.struct(*pieces.drop("owner").columns)).alias("pieces")
    )
    with_pieces = texts.join(pieces_by_owner, "owner").select("text", "pieces")
    return map_batches(
        with_pieces,
        partial(_slice_piece_bytes, length=length),
        f"{_PIECE_KEY_SCHEMA}, copied BOOLEAN, text BINARY",
    )


def _extract_pieces(batches: Batches, search: _SearchConfig) -> Iterator[Columns]:
    for chunk in text_chunks(batches):
        sizes = byte_lengths(chunk["text"])
        data = concatenated_bytes(chunk["text"].fill_null(b""))
        ends = np.cumsum(sizes)
        blocks = list(split_by_minimizer(data, ends, search.length, search.seed_length))
        if not blocks:
            continue
        starts, n_strings, keys, may_self_match = map(np.concatenate, zip(*blocks))
        rows, content = np.searchsorted(ends, starts, "right"), data.data
        spans = zip(starts.tolist(), (starts + n_strings + search.length - 1).tolist())
        yield {
            "key": keys,
            "digest": np.array(
                [xxh3_64_intdigest(content[start:end]) for start, end in spans],
                np.uint64,
            ),
            "owner": chunk["owner"].take(rows),
            "offset": starts - (ends - sizes)[rows],
            "n_strings": n_strings,
            "echoes": may_self_match,
        }


def _slice_piece_bytes(batches: Batches, length: int) -> Iterator[Columns]:
    for chunk in text_chunks(batches):
        rows, pieces = flatten_lists(chunk["pieces"])
        texts = chunk["text"].to_pylist()
        locations = zip(
            rows.tolist(),
            *(
                pieces.field(name).to_numpy().tolist()
                for name in ("offset", "n_strings")
            ),
        )
        content = [
            texts[row][offset : offset + n_strings + length - 1]
            for row, offset, n_strings in locations
        ]
        yield {"text": content} | {
            name: pieces.field(name) for name in ("key", "digest", "copied")
        }


def _match_adjacent_suffixes(
    batches: Batches, search: _SearchConfig
) -> Iterator[Columns]:
    for shard in group_aligned_chunks(batches, ["key"], _PIECES_PER_SHARD):
        text = concatenated_bytes(shard["text"])
        sizes = byte_lengths(shard["text"])
        ends = np.cumsum(sizes)
        occurrences = np.repeat(
            1 + shard["copied"].to_numpy(zero_copy_only=False).astype(np.int32), sizes
        )
        is_repeated = np.zeros(len(text), bool)
        sorter = SuffixSorter(text, search.length, search.cover)
        for suffixes, is_group_start in sorter.buckets(
            expand_ranges(ends - sizes, ends - search.length + 1)
        ):
            is_repeated[suffixes] = (
                reduce_runs(
                    np.add, occurrences[suffixes], np.flatnonzero(is_group_start)
                )
                > 1
            )

        # No substring starts in a piece's trailing bytes, so ranges never cross piece boundaries.
        start, end = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(ends, start, "right")
        ranges = {
            "start": start - (ends - sizes)[rows],
            "end": end - (ends - sizes)[rows],
        }
        yield ranges | {name: shard[name].take(rows) for name in ("key", "digest")}


def _remove_spans(batches: Batches, length: int) -> Iterator[Columns]:
    for chunk in text_chunks(batches):
        data = concatenated_bytes(chunk["text"].fill_null(b""))
        sizes = byte_lengths(chunk["text"])
        rows, ranges = flatten_lists(chunk["starts"])
        starts, ends = (ranges.field(name).to_numpy() for name in ("start", "end"))
        rows, starts, ends = merge_ranges_by_row(rows, starts, ends + length - 1)
        text_starts = (np.cumsum(sizes) - sizes)[rows]
        n_removed = np.bincount(rows, ends - starts, len(chunk)).astype(np.int64)
        remaining_bytes = data[
            uncovered_mask(text_starts + starts, text_starts + ends, len(data))
        ]
        offsets = np.concatenate([[0], np.cumsum(sizes - n_removed)]).astype(np.int32)
        yield {
            "doc_id": chunk["doc_id"],
            "n_bytes": sizes,
            "n_removed": n_removed,
            "spans": unflatten_lists(
                rows,
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                len(chunk),
            ),
            "kept": pa.Array.from_buffers(
                pa.binary(),
                len(chunk),
                [None, pa.py_buffer(offsets), pa.py_buffer(remaining_bytes)],
            ),
        }
