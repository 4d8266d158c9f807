"""SimHash near-duplicate detection, using a meet-in-the-middle search over Hamming balls.

Two fingerprints within a given Hamming distance share a variant within half that distance, rounded up, of
both. Each distinct fingerprint therefore emits all variants in its Hamming ball, a shuffle co-locates equal
variants, and the colliding pairs are deduplicated and verified.

For distance 3 a ball contains 2,081 variants. They are partitioned by *cell*, the variant XOR-folded to a
few bits. The fold is linear, so one (cell, fingerprint) row represents all variants of that ball in that
cell, and the receiving task expands them. This shrinks the shuffle about 30x for a million texts and 5x
for ten billion. Similar fingerprints fall in different cells, so a large cluster of near duplicates does
not cause partition skew.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.functions.columns import ColumnOrName
from docketline.llm.components import as_stars, connected_components
from docketline.llm.kernels.chunks import group_aligned_chunks
from docketline.llm.kernels.hashing import string_hashes
from docketline.llm.kernels.runs import expand_ranges, run_starts
from docketline.llm.kernels.words import split_words
from docketline.llm.summaries import materialize_summary
from docketline.llm.texts import (
    quoted_columns,
    document_join_key,
    join_results_and_deduplicate,
    exclude_documents,
)
from docketline.llm.workers import Batches, Columns, map_batches, map_texts
from docketline.operators.joins import lookup

FINGERPRINT_BITS = 64
SEED = 42
MAX_DISTANCE = 4

_VARIANTS_PER_CELL = 1 << 19
_MIN_CELL_BITS = 10
_ROWS_PER_CHUNK = 2_000


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return a text's SimHash as a signed 64-bit integer: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than a shingle
    is treated as a single shingle. Null texts and texts without words have fingerprint zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's doc_id, ``fingerprint`` and ``component_id``, the smallest doc_id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Duplicate rows are preserved.
    Rows with a null id are matched normally, and ``component_id`` is null if all ids in the group are null. Null
    and empty texts match through fingerprint zero. Long texts are not truncated, extra columns are ignored, and
    empty input gives empty output.
    """
    fingerprints = materialize_summary(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    return _with_group_min(fingerprints, "doc_id", max_distance).withColumnRenamed(
        "smallest", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group of ``near_duplicate_groups``: one with the smallest id, nulls last.

    The texts are joined only to the list of documents that are dropped or have multiple rows, so they are not
    shuffled as long as Spark can broadcast that list.
    """
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), document_join_key().alias("document")
    )
    fingerprints = materialize_summary(
        docs.select(
            sort_key.alias("row"), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    by_document = _with_group_min(fingerprints, "row", max_distance).groupBy(
        "row.document"
    )
    doc_status = by_document.agg(
        F.every(F.col("row") == F.col("smallest")).alias("stays"),
        F.count("*").alias("n_rows"),
    )
    duplicates = materialize_summary(
        doc_status.filter("NOT stays OR n_rows > 1").select("document", "stays")
    )
    deduped, _ = join_results_and_deduplicate(docs, duplicates.filter("stays"))
    return exclude_documents(docs, duplicates).union(
        deduped.select(*quoted_columns(docs))
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = 3,
    thin: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` once, as ``left`` and ``right``.

    ``thin`` can reduce each chunk of pairs, passed as a 2 x N array, before the task emits it.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {MAX_DISTANCE}, not {max_distance}"
        )
    radius = math.ceil(max_distance / 2)
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), size)
    ]
    cell_bits = max(
        _MIN_CELL_BITS,
        (fingerprints.count() * len(masks) // _VARIANTS_PER_CELL).bit_length(),
    )

    ball = np.array(masks, np.uint64)
    shifted = (
        F.shiftrightunsigned("fingerprint", shift)
        for shift in range(0, FINGERPRINT_BITS, cell_bits)
    )
    base_cell = reduce(Column.bitwiseXOR, shifted).bitwiseAND((1 << cell_bits) - 1)
    cell_offsets = F.explode(
        F.lit(np.unique(_xor_fold(ball, cell_bits)).view(np.int64))
    )
    # Repartition first: fingerprints are so small that a few tasks would read them all and write the entire shuffle.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )
    cells = repartitioned.select(
        "fingerprint", base_cell.alias("own"), cell_offsets.alias("step")
    ).select(F.col("own").bitwiseXOR(F.col("step")).alias("cell"), "fingerprint")
    find_pairs = partial(
        _find_colliding_pairs,
        ball=ball,
        cell_bits=cell_bits,
        max_distance=max_distance,
        thin=thin,
    )
    return map_batches(
        cells.repartition("cell").sortWithinPartitions("cell"),
        find_pairs,
        "left BIGINT, right BIGINT",
    )


def _with_group_min(
    fingerprints: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Add ``smallest``, the minimum of ``column`` in each row's group. Fingerprints are deduplicated before the search."""
    distinct = materialize_summary(
        fingerprints.groupBy("fingerprint").agg(F.min(column).alias("first"))
    )
    edges = find_near_duplicate_pairs(distinct, max_distance, thin=as_stars)
    components = connected_components(edges, is_thinned=True).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = distinct.join(components, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    group_mins = with_roots.groupBy("root").agg(F.min("first").alias("smallest"))
    return lookup(
        fingerprints,
        lookup(with_roots, group_mins, ["root"]).select("fingerprint", "smallest"),
        ["fingerprint"],
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = expand_ranges(words.firsts, words.firsts + n_shingles)
    shingle_widths = np.repeat(widths, n_shingles)
    parts = [
        words.values.take(pa.array(starts + offset, mask=shingle_widths <= offset))
        for offset in range(shingle_words)
    ]
    space = pa.scalar(" ", words.values.type)
    hashes = string_hashes(
        pc.binary_join_element_wise(*parts, space, null_handling="skip"), SEED
    )

    # Building per-text histograms of byte values takes eight passes over the hashes instead of 64.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = []
    for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T:
        bit_counts.append(
            np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
            @ byte_to_bits
        )
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _xor_fold(values: np.ndarray, cell_bits: int) -> np.ndarray:
    return reduce(
        xor, (values >> shift for shift in range(0, FINGERPRINT_BITS, cell_bits))
    ) & ((1 << cell_bits) - 1)


def _find_colliding_pairs(
    batches: Batches,
    ball: np.ndarray,
    cell_bits: int,
    max_distance: int,
    thin: Callable[[np.ndarray], np.ndarray],
) -> Iterator[Columns]:
    ball = ball[np.argsort(_xor_fold(ball, cell_bits))]
    cell_offsets = _xor_fold(ball, cell_bits)
    for chunk in group_aligned_chunks(batches, ["cell"], _ROWS_PER_CHUNK):
        cells, fingerprints = (
            chunk[name].to_numpy().view(np.uint64) for name in ("cell", "fingerprint")
        )
        target_offsets = cells ^ _xor_fold(fingerprints, cell_bits)
        starts = np.searchsorted(cell_offsets, target_offsets)
        ends = np.searchsorted(cell_offsets, target_offsets, "right")
        masks = ball[expand_ranges(starts, ends)]
        variants = np.repeat(fingerprints, ends - starts) ^ masks
        left, right = thin(_verify_pairs(variants, masks, max_distance).view(np.int64))
        yield {"left": left, "right": right}


def _verify_pairs(
    variants: np.ndarray, masks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return colliding pairs within ``max_distance``. A pair collides at several variants but is emitted at only one.

    That canonical variant is the smaller fingerprint with the lower half (rounded down) of the differing bits flipped.
    Only entries with few flipped bits therefore need to probe for matches: at distance 3, at most 65 per variant.
    """
    order = np.argsort(variants)
    starts = run_starts(variants[order])
    ends = np.append(starts[1:], len(order))
    has_collision = ends - starts > 1
    order = order[expand_ranges(starts[has_collision], ends[has_collision])]
    order = order[np.lexsort([np.bitwise_count(masks[order]), variants[order]])]
    variants, masks = variants[order], masks[order]
    fingerprints = variants ^ masks
    n_flipped = np.bitwise_count(masks).astype(np.int64)

    starts = run_starts(variants)
    probes = starts
    ends = starts + np.diff(starts, append=len(order))
    pairs = [np.empty((2, 0), np.uint64)]
    while len(probes):
        left = np.repeat(probes, ends - starts)
        right = expand_ranges(starts, ends)
        distance = np.bitwise_count(fingerprints[left] ^ fingerprints[right])
        is_lower_half = (n_flipped[left] == distance // 2) & (
            masks[left] < (masks[right] & -masks[right])
        )
        is_match = (
            is_lower_half
            & (distance <= max_distance)
            & (fingerprints[left] < fingerprints[right])
        )
        pairs.append(fingerprints[[left[is_match], right[is_match]]])
        has_next = (probes + 1 < ends) & (
            n_flipped.take(probes + 1, mode="clip") <= max_distance // 2
        )
        probes = probes[has_next] + 1
        starts = starts[has_next]
        ends = ends[has_next]
    return np.hstack(pairs)
