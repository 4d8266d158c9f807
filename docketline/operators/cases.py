"""Master table views shared across reports. Every master row counts as a case, including duplicates."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketline.functions.arrays import neighbours
from docketline.functions.columns import with_pushdown_barrier
from docketline.functions.states import FILING, JUDGMENT, flow
from docketline.functions.timelines import (
    AMOUNT,
    STATE,
    first_reached_at,
    latest_columns,
    ordered_states,
)
from docketline.functions.times import MICROSECOND, at, full_periods_between

TRANSITION_KEY = ("flow", "from_state", "to_state")


def moves(master: DataFrame, *keep_cols: str, with_ends: bool = False) -> DataFrame:
    """Return one row per state transition. Consecutive steps are paired within each row to avoid a shuffle.

    Columns: case_ref, ``keep_cols``, flow, step_no (of the later step), from_state, from_ts, to_state, to_ts and gap
    (microseconds). ``with_ends`` adds transitions from null to the first step and from the last step to null.
    """
    cases = master.select(
        "case_ref", *keep_cols, flow(), ordered_states().alias("steps")
    )
    pairs = cases.select(
        "case_ref",
        *keep_cols,
        "flow",
        F.posexplode(neighbours("steps")).alias("index", "pair"),
    )
    return pairs.select(
        "case_ref",
        *keep_cols,
        "flow",
        (F.col("index").cast("bigint") + 1).alias("step_no"),
        F.col("pair.before.estado").alias("from_state"),
        F.col("pair.before.ts").alias("from_ts"),
        F.col("pair.after.estado").alias("to_state"),
        F.col("pair.after.ts").alias("to_ts"),
        full_periods_between("pair.before.ts", "pair.after.ts", MICROSECOND).alias(
            "gap"
        ),
    ).dropna(how="all" if with_ends else "any", subset=["from_state", "to_state"])


def summarise_cases(master: DataFrame) -> DataFrame:
    """Return each case's state and amount counts, latest state and latest amount."""
    lengths = (STATE.length().alias("n_states"), AMOUNT.length().alias("n_amounts"))
    latest_df = master.withColumns({"state": STATE.latest(), "amount": AMOUNT.latest()})
    summary_df = latest_df.select(
        "case_ref",
        "procedimiento",
        "juzgado",
        *lengths,
        *latest_columns("state", "amount"),
    )
    return summary_df.drop("last_importe_ts")


def with_filing_and_judgment(master: DataFrame) -> DataFrame:
    """Add flow, ``filed_ts`` (the earliest filing) and ``judged_ts`` (the first judgment at or after that filing)."""
    with_filed_ts = master.select(
        "*", flow(), with_pushdown_barrier(first_reached_at(FILING)).alias("filed_ts")
    )
    return with_filed_ts.withColumn(
        "judged_ts", first_reached_at(JUDGMENT, when=lambda ts: ts >= F.col("filed_ts"))
    )


def get_filed_cases(master: DataFrame) -> DataFrame:
    """Apply ``with_filing_and_judgment`` and drop cases that were never filed."""
    return with_filing_and_judgment(master).filter(F.isnotnull("filed_ts"))


def with_states_as_of(master: DataFrame, as_of: datetime) -> DataFrame:
    """Filter each case's state history to entries at or before ``as_of``."""
    return master.withColumn(
        "estado", F.filter("estado", lambda state: state.ts <= at(as_of))
    )


def count_cases_per_flow(master: DataFrame) -> DataFrame:
    """Count cases per flow as ``flow_cases``. There are only two flows, so the result has a broadcast hint."""
    return F.broadcast(master.groupBy(flow()).agg(F.count("*").alias("flow_cases")))


def count_rows_per_ref(master: DataFrame) -> DataFrame:
    """Count rows per case_ref as ``master_rows``."""
    return master.groupBy("case_ref").agg(F.count("*").alias("master_rows"))


def shared_refs(master: DataFrame) -> DataFrame:
    """Return the refs that appear in more than one master row."""
    return count_rows_per_ref(master).filter("master_rows > 1")


def filter_unique_refs(df: DataFrame) -> DataFrame:
    """Keep rows whose case_ref occurs exactly once. Duplicate refs are combined map-side before the shuffle."""
    payload = F.struct(*df.drop("case_ref").columns)
    grouped = df.groupBy("case_ref").agg(
        F.count("*").alias("copies"), F.first(payload).alias("sole")
    )
    return grouped.filter("copies = 1").select("case_ref", "sole.*")
