"""Finding benchmark text in training documents by winnowing, with built-in functions only.

After Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003).
Of every few consecutive k-grams, only the one with the least hash is kept as a fingerprint. Two equal
windows choose the same k-gram, so every shared window yields a pair of equal fingerprints. Each such hit
is extended word by word in both directions, which also rules out collisions, and counts if it grows to a
whole window.

A benchmark of checked size is broadcast, and then no text and no fingerprint of the corpus is shuffled.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.llm.summaries import materialize_summary
from docketline.llm.texts import (
    document_join_key,
    null_to_empty,
    exclude_documents,
    word_count,
)
from docketline.sources.scratch import materialize

# All of ASCII but letters and digits separates words.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

MAX_BROADCAST_BYTES = 64 << 20

# Java looks single characters up in a table, but tests ranges one after another, which is ten times slower.
_WORD = "[^" + "".join(f"\\x{ord(character):02x}" for character in SEPARATORS) + "]+"
_BLOCK_WORDS = 1_000
_POSITION_MASK = (1 << 31) - 1
_BYTES_PER_FIELD = 24


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    gram: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find where documents hold ``window`` consecutive words of a benchmark item, or all of a shorter item.

    ``items`` has ``item_id`` and ``text``. A to Z are lower-cased and ASCII punctuation separates words.
    Returns for each row of ``docs``: doc_id, ``n_words``, ``n_hit`` (words inside such a window), their
    ``spans`` (word positions from 0, end excluded) and the sorted ``item_ids`` that were found.

    Null and empty texts have no words and match nothing. Repeated documents each get their row, and ids
    may be null or shared. A repeated item counts once; one without an id hits words but is not listed.
    Long texts are read whole and further columns ignored. Nothing is hit if the benchmark is empty.
    ``gram``, the words in a fingerprint, and ``max_broadcast_bytes`` change only the cost.
    """
    counted = docs.select(
        "doc_id",
        document_join_key().alias("document"),
        word_count("text", _WORD).alias("n_words"),
    )
    judged = counted.join(
        _find_matches(docs, items, window, gram, max_broadcast_bytes),
        "document",
        "left",
    )
    judged = judged.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("positions", "item_ids")}
    )
    n_hit = F.size("positions").cast("bigint")
    spans = _positions_to_spans(F.col("positions"))
    return judged.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), spans.alias("spans"), "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """The rows in which ``benchmark_overlap`` hits no word, unchanged."""
    # Without their ids, items that share a phrase collapse, and a document meets that phrase once.
    unnamed = items.select(F.lit(0).alias("item_id"), "text")
    return exclude_documents(
        docs,
        materialize_summary(
            _find_matches(docs, unnamed, window, gram, MAX_BROADCAST_BYTES).select(
                "document"
            )
        ),
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, window: int, gram: int, max_broadcast_bytes: int
) -> DataFrame:
    """For each ``document`` that is hit, the sorted ``positions`` and ``item_ids``."""
    if not 1 <= gram <= window:
        raise ValueError(
            f"a fingerprint takes between 1 and {window} words, not {gram}"
        )
    length = F.size("words")
    items = materialize(items.select("item_id", _normalized_words())).filter(length > 0)
    items = items.withColumns(
        {
            "needed": F.least(length, F.lit(window)),
            "own_k": F.least(length, F.lit(gram)),
        }
    )
    # An item that is shorter than a k-gram needs shorter ones, and the shortest item sets how many are compared.
    shortest = items.groupBy("own_k").agg(F.min("needed")).take(gram) or [
        (gram, window)
    ]
    widths = {k: needed - k + 1 for k, needed in shortest}

    of_items = _winnow_fingerprints(items, widths, window).filter("k = own_k")
    of_items = materialize_summary(
        of_items.select(
            "item_id",
            "needed",
            "k",
            "fingerprint",
            F.struct("before", "onwards").alias("item"),
        ).distinct()
    )
    if _estimate_size_bytes(of_items) <= max_broadcast_bytes:
        of_items = F.broadcast(of_items)

    worded = docs.select(document_join_key().alias("document"), _normalized_words())
    seeds = _winnow_fingerprints(worded, widths, window).join(
        of_items, ["k", "fingerprint"]
    )
    extended = seeds.select(
        "document",
        "item_id",
        "needed",
        (F.col("position") - _common_prefix_length("before", "item.before")).alias(
            "start"
        ),
        (F.col("position") + _common_prefix_length("onwards", "item.onwards")).alias(
            "end"
        ),
    )
    covered = F.when(
        F.col("end") - F.col("start") >= F.col("needed"),
        F.sequence("start", F.col("end") - 1),
    )
    return (
        extended.select("document", "item_id", F.explode(covered).alias("position"))
        .groupBy("document")
        .agg(
            *(
                F.sort_array(F.collect_set(name)).alias(f"{name}s")
                for name in ("position", "item_id")
            )
        )
    )


def _normalized_words() -> Column:
    spaces = " " * len(SEPARATORS)
    plain = F.translate(
        null_to_empty("text"),
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + spaces,
    )
    return F.array_remove(F.split(plain, " "), "").alias("words")


def _winnow_fingerprints(
    texts: DataFrame, widths: dict[int, int], window: int
) -> DataFrame:
    """For each ``k``, a row for each k-gram that is the least of ``widths[k]`` in a row, the leftmost among equals.

    Adds its ``position`` and ``fingerprint``, and as many words as a window around it can reach: those
    ``before`` it, nearest first, and those from it ``onwards``.
    """
    blocks = _split_into_blocks(texts, overlap=window - 1)
    hashed = blocks.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    hashed = hashed.withColumns(
        {
            f"grams_{k}": _map_sliding_windows(F.col("hashes"), k, _hash_with_position)
            for k in widths
        }
    )
    minima = [
        F.array_distinct(
            _map_sliding_windows(F.col(f"grams_{k}"), width, _min_gram_hash)
        )
        for k, width in widths.items()
    ]
    by_k = F.map_from_arrays(F.lit(list(widths)), F.array(*minima))
    chosen = hashed.select(
        *blocks.columns, F.explode(by_k).alias("k", "grams")
    ).withColumn("gram", F.explode("grams"))

    words = F.col("words")
    k = F.col("k")
    place = F.col("gram").bitwiseAND(_POSITION_MASK).cast("int")
    reach = F.least(place, window - k)
    return chosen.withColumns(
        {
            "position": F.col("offset") + place,
            "fingerprint": F.xxhash64(F.slice(words, place + 1, k)),
            "before": F.reverse(F.slice(words, place + 1 - reach, reach)),
            "onwards": F.slice(words, place + 1, window),
        }
    )


def _hash_with_position(place: Column, words: list[Column]) -> Column:
    """With a k-gram's place in the low bits of its hash, a plain minimum also tells where it was found."""
    return F.xxhash64(*words).bitwiseAND(~_POSITION_MASK).bitwiseOR(place)


def _min_gram_hash(_: Column, grams: list[Column]) -> Column:
    return F.least(*grams) if len(grams) > 1 else grams[0]


def _split_into_blocks(texts: DataFrame, overlap: int) -> DataFrame:
    """Cut the ``words`` into overlapping blocks at some ``offset``, so that no fingerprint carries a whole text."""
    offsets = F.sequence(F.lit(0), F.size("words"), F.lit(_BLOCK_WORDS))
    blocks = F.transform(
        offsets, lambda offset: F.slice("words", offset + 1, _BLOCK_WORDS + overlap)
    )
    numbered = texts.select(
        *texts.drop("words").columns, F.posexplode(blocks).alias("offset", "words")
    )
    return numbered.withColumn("offset", F.col("offset") * _BLOCK_WORDS)


def _map_sliding_windows(
    values: Column, width: int, function: Callable[[Column, list[Column]], Column]
) -> Column:
    """``function(start, members)`` for each run of ``width`` values. Naming them is far cheaper than slicing."""
    starts = F.when(
        F.size(values) >= width, F.sequence(F.lit(0), F.size(values) - width)
    )
    return F.transform(
        starts,
        lambda start: function(start, [values[start + step] for step in range(width)]),
    )


def _common_prefix_length(left: str, right: str) -> Column:
    """For how many words two lists agree from their beginning."""
    agree = F.zip_with(left, right, lambda ours, theirs: ours.eqNullSafe(theirs))
    return F.array_position(F.array_append(agree, False), False) - 1


def _estimate_size_bytes(fingerprints: DataFrame) -> int:
    fields = F.concat(
        "item.before", "item.onwards", F.array(F.col("item_id").cast("string"))
    )
    size = F.octet_length(F.array_join(fields, "")) + _BYTES_PER_FIELD * (
        F.size(fields) + len(fingerprints.columns)
    )
    return fingerprints.agg(F.zeroifnull(F.sum(size))).first()[0]


def _positions_to_spans(positions: Column) -> Column:
    """Sorted positions as maximal spans."""
    starts = F.filter(
        positions,
        lambda value, index: ~F.get(positions, index - 1).eqNullSafe(value - 1),
    )
    lasts = F.filter(
        positions,
        lambda value, index: ~F.get(positions, index + 1).eqNullSafe(value + 1),
    )
    return F.zip_with(
        starts,
        lasts,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
