"""Count tokens using a two-tier map-side lookup.

The first scan finds the corpus's most frequent pre-tokens, and their token counts are broadcast as a
compact hash table of bounded size. The second scan looks up every pre-token in that table. A miss falls back
to the worker's local cache, and then to the tokenizer. The texts' pre-tokens are never shuffled: each
task of the first scan emits only one row, containing its top-k pre-token counts.
"""

import json
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketline.llm.kernels.chunks import text_chunks
from docketline.llm.kernels.hashing import string_hashes
from docketline.llm.texts import null_to_empty
from docketline.llm.tokens.length_table import TokenLengthTable
from docketline.llm.tokens.pre_tokens import PreTokenizer
from docketline.llm.workers import Batches, Columns, map_batches, map_texts
from docketline.sources.files import Location

TABLE_ENTRIES = 1 << 17
CACHE_ENTRIES = 1 << 19

_MAX_ENTRY_BYTES = 64
_LISTS_PER_MERGE = 8
_PIECES_PER_CALL = 10_000
_TOP_COUNTS_SCHEMA = "favourites ARRAY<STRUCT<values: STRING, counts: BIGINT>>"


def token_count(
    docs: DataFrame, tokenizer_file: str, table_entries: int = TABLE_ENTRIES
) -> Column:
    """Return a column with the number of tokens in ``text``, scanning ``docs`` once to build the lookup table.

    Counts match the ``tokenizers`` library for the given JSON file, without added special tokens,
    truncation or padding; a special token's string inside a text counts as one token. Null and empty texts
    have zero tokens, and invalid UTF-8 counts as replacement characters. Each text is counted in full and
    independently, so ids, duplicates and extra columns have no effect. Empty input is supported.
    ``table_entries`` bounds the broadcast size and does not affect the counts.
    """
    spark = docs.sparkSession
    definition = Location(spark, tokenizer_file).read_bytes()
    encoder = _get_encoder(definition)
    text = F.make_valid_utf8(null_to_empty("text"))
    top_pre_tokens = _frequent_pre_tokens(
        docs.select(text.alias("text")), encoder.pre_tokenizer, table_entries
    )
    table = TokenLengthTable(
        string_hashes(top_pre_tokens), encoder.encode(top_pre_tokens)
    )
    return map_texts(
        text,
        partial(
            _count_tokens, shared=spark.sparkContext.broadcast((definition, table))
        ),
        "BIGINT",
    )


class _CachedEncoder:
    """A tokenizer that caches the token counts of recently seen pre-tokens."""

    def __init__(self, definition: bytes):
        self.pre_tokenizer = PreTokenizer.of(json.loads(definition))
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._recent: dict[int, int] = {}
        self._older: dict[int, int] = {}

    def encode(self, pre_tokens: pa.Array) -> np.ndarray:
        lengths = np.zeros(len(pre_tokens), np.int64)
        for start in range(0, len(pre_tokens), _PIECES_PER_CALL):
            batch = pre_tokens[start : start + _PIECES_PER_CALL].to_pylist()
            word_ids = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).word_ids
            lengths[start : start + len(batch)] = np.bincount(
                np.array(word_ids, np.int64), minlength=len(batch)
            )
        return lengths

    def cached_lengths(self, pre_tokens: pa.Array, hashes: np.ndarray) -> np.ndarray:
        keys = hashes.tolist()
        lengths = np.array(
            [self._recent.get(key) or self._older.get(key, -1) for key in keys],
            np.int64,
        )
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = self.encode(pre_tokens.take(misses))
        self._recent.update(zip(keys, lengths.tolist()))
        if 2 * len(self._recent) >= CACHE_ENTRIES:
            self._older, self._recent = self._recent, {}
        return lengths


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> _CachedEncoder:
    """Return the per-process encoder, which is reused across tasks."""
    return _CachedEncoder(definition)


def _count_tokens(texts: pa.Array, shared: Broadcast) -> np.ndarray:
    definition, table = shared.value
    encoder = _get_encoder(definition)
    pre_tokens = encoder.pre_tokenizer.split(texts)
    encoded = pre_tokens.values.dictionary_encode()
    hashes = string_hashes(encoded.dictionary)
    lengths = table.lookup(hashes)
    misses = np.flatnonzero(lengths == table.ABSENT)
    lengths[misses] = encoder.cached_lengths(
        encoded.dictionary.take(misses), hashes[misses]
    )
    return np.bincount(
        pre_tokens.rows, lengths[encoded.indices.to_numpy()], len(texts)
    ).astype(np.int64)


def _frequent_pre_tokens(
    texts: DataFrame, pre_tokenizer: PreTokenizer, limit: int
) -> pa.Array:
    """Approximate the ``limit`` most frequent pre-tokens by tree aggregation of per-task counts."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        pre_tokens = (
            pre_tokenizer.split(chunk["text"]).values for chunk in text_chunks(batches)
        )
        return _aggregate_top_counts(map(pc.value_counts, pre_tokens), limit)

    def merge_partial_counts(batches: Batches) -> Iterator[Columns]:
        return _aggregate_top_counts(
            (batch["favourites"].flatten() for batch in batches), limit
        )

    top_counts = map_batches(texts, count_partition, _TOP_COUNTS_SCHEMA)
    n_partitions = texts.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _LISTS_PER_MERGE)
        top_counts = map_batches(
            top_counts.repartition(n_partitions),
            merge_partial_counts,
            _TOP_COUNTS_SCHEMA,
        )
    return (
        top_counts.select("favourites.values")
        .toArrow()["values"]
        .combine_chunks()
        .flatten()
    )


def _aggregate_top_counts(
    counts: Iterable[pa.StructArray], limit: int
) -> Iterator[Columns]:
    """Sum partial counts in bounded memory and yield the top ``limit`` entries as one row."""
    tables = []
    for partial_counts in counts:
        is_short = pc.less_equal(
            pc.binary_length(partial_counts.field("values")), _MAX_ENTRY_BYTES
        )
        tables.append(pa.Table.from_struct_array(partial_counts.filter(is_short)))
        if sum(map(len, tables)) > _LISTS_PER_MERGE * limit:
            tables = [_merge_top_counts(tables, limit)]
    if limit and any(tables):
        entries = _merge_top_counts(tables, limit).to_struct_array().combine_chunks()
        yield {"favourites": pa.ListArray.from_arrays([0, len(entries)], entries)}


def _merge_top_counts(tables: list[pa.Table], limit: int) -> pa.Table:
    totals = (
        pa.concat_tables(tables)
        .group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
    )
    return totals.sort_by([("counts_sum", "descending")])[:limit].rename_columns(
        {"counts_sum": "counts"}
    )
