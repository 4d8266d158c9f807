import random
from itertools import accumulate
from operator import add

from pyspark.sql import functions as F

from docketline.llm.lists import prefix_scan, sort_by_keys


def test_prefix_scan_and_sort_by_keys_across_array_lengths(spark):
    rng, values = random.Random(0), F.col("values")
    arrays = [rng.choices(range(100), k=length) for length in range(70)]
    columns = (
        prefix_scan(values, add),
        prefix_scan(values, F.greatest),
        sort_by_keys(values, lambda value: [-value]),
    )
    actual = (
        spark.createDataFrame([(arr,) for arr in arrays], "values ARRAY<INT>")
        .select(*columns)
        .collect()
    )
    assert actual == [
        (list(accumulate(arr)), list(accumulate(arr, max)), sorted(arr)[::-1])
        for arr in arrays
    ]
