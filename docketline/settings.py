"""Tuning settings, read from the Spark session so they can be set with ``--conf``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting in the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Skew threshold: a case with more rows and array elements than this is split across tasks. Does not affect results.
HOT_CASE_THRESHOLD = Setting("spark.docketline.hotCaseWeight", 100_000)

# Maximum number of hot cases to inline in a filter; above this, they are stored in a table and joined.
MAX_NAMED_HOT_CASES = Setting("spark.docketline.maxNamedHotCases", 1_000)

# Target bucket size: a full write of a keyed table creates at least one bucket per this many stored bytes.
BUCKET_BYTES = Setting("spark.docketline.bucketBytes", 64 << 20)

# A bucket is compacted into one folder once appends push its folder count above this limit.
MAX_BUCKET_FOLDERS = Setting("spark.docketline.maxBucketFolders", 16)
