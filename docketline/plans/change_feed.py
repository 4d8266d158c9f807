"""Change data capture between two snapshots of the master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketline.operators.elements import ELEMENT_KEY, elements
from docketline.operators.skew import HotCases
from docketline.schemas import MASTER_COLUMNS
from docketline.sources.scratch import materialize, short_lived_scratch
from docketline.sources.snapshots import Snapshot

CHANGES = "changes"
CHANGED_ROWS = "changed_rows"

_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def capture_changes(
    before: DataFrame, after: DataFrame, feed_location: str
) -> DataFrame:
    """Atomically publish the ``changes`` and ``changed_rows`` tables, and return ``changes``.

    ``changes`` has one row per inserted, deleted or updated ref, with counts of the elements added and
    removed. A ref's rows are compared as sets of states, amounts and attributes, ignoring order and
    duplicates. ``changed_rows`` holds each changed ref's master rows, with ``image`` set to 'before' or 'after'.
    """
    feed = Snapshot(before.sparkSession, feed_location)
    images = before.withColumn("image", F.lit("before")).unionByName(
        after.withColumn("image", F.lit("after")), allowMissingColumns=True
    )
    with short_lived_scratch(feed.spark):
        candidate_refs = materialize(_find_changed_refs(images))
        hot_cases = HotCases(candidate_refs)
        candidate_rows = materialize(
            hot_cases.join(images, candidate_refs, "left_semi")
        )
        feed.replace(CHANGES, _classify_changes(candidate_rows))
        changes = feed.read(CHANGES)
        feed.replace(
            CHANGED_ROWS,
            hot_cases.join(
                candidate_rows, changes.select("case_ref", "change_type"), "inner"
            ),
        )
    feed.commit()
    return changes


def _find_changed_refs(images: DataFrame) -> DataFrame:
    """Return refs with a row in only one image, with their row count as ``weight``. Shuffles hashes, not full rows."""
    row_hash = F.unhex(
        F.sha2(F.to_json(F.struct(*MASTER_COLUMNS), _MICROSECOND_FORMAT_OPTIONS), 256)
    )
    versions = images.groupBy("case_ref", row_hash).agg(
        (F.min("image") == F.max("image")).alias("is_unmatched"),
        F.count("*").alias("copies"),
    )
    refs = versions.groupBy("case_ref").agg(
        F.bool_or("is_unmatched").alias("differs"), F.sum("copies").alias("weight")
    )
    return refs.filter("differs").drop("differs")


def _classify_changes(rows: DataFrame) -> DataFrame:
    attributes = F.struct("procedimiento", "juzgado", "fecha_creacion").alias(
        "attributes"
    )
    presence_flags = (
        elements(rows, "case_ref", "image")
        .unionByName(
            rows.select("case_ref", "image", attributes), allowMissingColumns=True
        )
        .groupBy(*ELEMENT_KEY, "attributes")
        .agg(
            *(
                F.bool_or(F.col("image") == image).alias(image)
                for image in ("before", "after")
            )
        )
    )
    in_before = F.col("before")
    in_after = F.col("after")
    is_state = F.col("kind") == "state"
    is_amount = F.col("kind") == "amount"
    change_type = (
        F.when(~F.bool_or(in_before), "insert")
        .when(~F.bool_or(in_after), "delete")
        .when(F.bool_or(in_before != in_after), "update")
    )
    changes = presence_flags.groupBy("case_ref").agg(
        change_type.alias("change_type"),
        F.count_if(is_state & ~in_before).alias("states_added"),
        F.count_if(is_state & ~in_after).alias("states_removed"),
        F.count_if(is_amount & ~in_before).alias("amounts_added"),
        F.count_if(is_amount & ~in_after).alias("amounts_removed"),
        F.bool_or(F.isnotnull("attributes") & (in_before != in_after)).alias(
            "attributes_changed"
        ),
    )
    return changes.filter(F.isnotnull("change_type"))
