"""Unsupervised anomaly detection for case histories.

Each history is converted to (context, outcome) observations covering three aspects: state transitions
(route), transition durations (pace), and the claim amount and its changes (amounts). The model is the
frequency of each outcome given its context, computed in a single aggregation. A case's score is the
sum of its maximum surprisal, in bits, for each aspect, so being anomalous in several aspects counts
for more than having a long history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketline.functions.arrays import neighbours
from docketline.functions.timelines import ordered_amounts
from docketline.functions.times import DAY, micros_to_unit
from docketline.operators.cases import moves
from docketline.schemas import MASTER_COLUMNS
from docketline.sources.scratch import materialize

ASPECTS = ("route", "pace", "amounts")
_CASE_KEY_COLUMNS = ("case_ref", "case_hash")
_OBSERVATION_COLUMNS = ["aspect", "context", "outcome"]


def extract_observations(master: DataFrame) -> DataFrame:
    """Return case_ref, case_hash, aspect, context and outcome for each observation in each case history.

    ``case_hash`` is a hash of the whole master row and distinguishes different cases that share a ref.
    """
    cases = master.withColumn("case_hash", F.xxhash64(*MASTER_COLUMNS))
    return (
        _transition_observations(cases)
        .unionByName(_amount_observations(cases))
        .filter(F.isnotnull("outcome"))
    )


def fit_surprisal_model(observations: DataFrame) -> DataFrame:
    """Return aspect, context, outcome and ``bits``, the surprisal of the outcome given its context."""
    counts = observations.groupBy(*_OBSERVATION_COLUMNS).count()
    context_total = F.sum("count").over(Window.partitionBy("aspect", "context"))
    return counts.select(
        *_OBSERVATION_COLUMNS,
        F.log2((1 + context_total) / F.col("count")).alias("bits"),
    )


def rank_anomalies(observations: DataFrame, model: DataFrame) -> DataFrame:
    """Return each case's 1-based rank, anomaly score, per-aspect scores and most anomalous observation.

    Different cases that share a ref are ranked separately; exact duplicate rows are ranked once.
    Unseen outcomes are assigned the model's maximum surprisal plus one bit.
    """
    model = materialize(model)
    aspect_bits = {
        f"{aspect}_bits": F.when(F.col("aspect") == aspect, F.col("bits")).otherwise(
            0.0
        )
        for aspect in ASPECTS
    }
    most_anomalous = F.max(F.struct("bits", "context", "outcome"))
    scores = materialize(
        observations.join(model, _OBSERVATION_COLUMNS, "left")
        .withColumn("bits", F.coalesce("bits", model.agg(F.max("bits") + 1).scalar()))
        .groupBy(*_CASE_KEY_COLUMNS)
        .agg(
            F.round(sum(map(F.max, aspect_bits.values())), 2).alias("anomaly_score"),
            *(F.max(bits).alias(name) for name, bits in aspect_bits.items()),
            F.concat_ws(": ", most_anomalous.context, most_anomalous.outcome).alias(
                "finding"
            ),
        )
    )
    return scores.join(_ranks(scores), "anomaly_score").select(
        "anomaly_rank", *scores.columns
    )


def _ranks(scores: DataFrame) -> DataFrame:
    """Return a lookup table from score to rank. Tied scores share a rank.

    Scores are rounded to two decimals and never exceed 200 bits, so the table is small for any number of cases.
    """
    higher_score_count = F.sum("count").over(
        Window.orderBy(F.desc("anomaly_score"))
    ) - F.col("count")
    counts = scores.groupBy("anomaly_score").count()
    return F.broadcast(
        counts.select("anomaly_score", (1 + higher_score_count).alias("anomaly_rank"))
    )


def _transition_observations(master: DataFrame) -> DataFrame:
    """Extract each transition's target state and duration, or the step count for the end-of-history transition."""
    from_state = F.coalesce("from_state", F.lit("the start"))
    pace_context = ["flow", F.lit("days from"), from_state, F.lit("to"), "to_state"]
    route_length = _observation_struct(
        "route", ["flow", F.lit("steps")], _magnitude_band(F.col("step_no") - 1)
    )
    route = _observation_struct(
        "route", ["flow", F.lit("after"), from_state], F.col("to_state")
    )
    pace = _observation_struct(
        "pace", pace_context, _magnitude_band(micros_to_unit("gap", DAY))
    )
    observations = F.array(
        F.when(F.isnull("to_state"), route_length).otherwise(route), pace
    )
    return moves(master, "case_hash", with_ends=True).select(
        *_CASE_KEY_COLUMNS, F.inline(observations)
    )


def _amount_observations(master: DataFrame) -> DataFrame:
    before = F.col("pair.before")
    after = F.col("pair.after")
    observation = (
        F.when(
            after.isNull(),
            _observation_struct(
                "amounts", [F.lit("number of amounts")], _magnitude_band(F.col("index"))
            ),
        )
        .when(
            before.isNull(),
            _observation_struct(
                "amounts", [F.lit("first amount")], _magnitude_band(after)
            ),
        )
        .otherwise(
            _observation_struct(
                "amounts", [F.lit("change of amount")], _magnitude_band(after - before)
            )
        )
    )
    cases = master.select(
        *_CASE_KEY_COLUMNS, ordered_amounts().importe.alias("amounts")
    )
    pairs = cases.select(
        *_CASE_KEY_COLUMNS, F.posexplode(neighbours("amounts")).alias("index", "pair")
    )
    return pairs.select(*_CASE_KEY_COLUMNS, F.inline(F.array(observation)))


def _observation_struct(
    aspect: str, context: list[Column | str], outcome: Column
) -> Column:
    context_label = F.concat_ws(" ", *context)
    return F.struct(
        F.lit(aspect).alias("aspect"),
        context_label.alias("context"),
        outcome.alias("outcome"),
    )


def _magnitude_band(value: Column) -> Column:
    """Bucket a value by sign and nearest power of two, e.g. 'about -256'. Magnitudes below 1 map to 'about 0'."""
    exponent = F.least(F.rint(F.log2(F.abs(value))), F.lit(62.0))
    bucket = F.when(F.abs(value) < 1, 0).otherwise(
        F.signum(value) * F.pow(2.0, exponent)
    )
    return F.concat(F.lit("about "), bucket.cast("bigint").cast("string"))
