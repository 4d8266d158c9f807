"""Column expressions for the two history arrays: ``estado`` (states) and ``cuantia`` (amounts).

Elements are stored as (value, ts) and processed here as (ts, value), because Spark compares structs field
by field with nulls lowest and NaN highest, which matches timeline order.

A case's *steps* are its distinct states with a non-null name and timestamp. Its *amounts* are its
distinct finite amounts with a non-null timestamp.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketline.functions.arrays import sorted_distinct
from docketline.functions.columns import ColumnOrName, is_finite


@dataclass(frozen=True)
class HistorySpec:
    """Metadata for a history array: its long-format label, column name, value field and JSON key."""

    kind: str
    column: str
    field: str
    json_key: str

    def length(self) -> Column:
        """Return the array length, reading only ``ts`` so that the scan can prune the value field."""
        return F.array_size(f"{self.column}.ts").cast("bigint")

    def time_first(self) -> Column:
        """Return the elements as (ts, value) structs."""
        return F.arrays_zip(f"{self.column}.ts", f"{self.column}.{self.field}")

    def as_stored(self, elements: Column) -> Column:
        """Convert elements to the (value, ts) storage layout."""
        return F.transform(
            elements,
            lambda e: F.struct(e[self.field].alias(self.field), e.ts.alias("ts")),
        )

    def tidied(self) -> Column:
        """Return the history sorted by timestamp and deduplicated, as the merge stores it."""
        return self.as_stored(sorted_distinct(self.time_first()))

    def latest(self) -> Column:
        """Return the maximum element by (ts, value), including incomplete ones, or null for an empty array."""
        return F.array_max(self.time_first())


AMOUNT = HistorySpec("amount", "cuantia", "importe", "Cuantia")
STATE = HistorySpec("state", "estado", "estado", "Estado")
HISTORIES = (AMOUNT, STATE)


def n_elements() -> Column:
    return AMOUNT.length() + STATE.length()


def latest_columns(state_col: str, amount_col: str) -> list[Column]:
    """Flatten a case's latest state and amount structs into four output columns."""
    return [
        F.col(f"{state_col}.estado").alias("last_estado"),
        F.col(f"{state_col}.ts").alias("last_estado_ts"),
        F.col(f"{amount_col}.importe").alias("last_importe"),
        F.col(f"{amount_col}.ts").alias("last_importe_ts"),
    ]


def valid_states() -> Column:
    """Return the case's steps without sorting or deduplicating, which is sufficient for a min or max."""
    return F.filter(
        STATE.time_first(), lambda e: F.isnotnull(e.ts) & F.isnotnull(e.estado)
    )


def valid_amounts() -> Column:
    """Return the case's finite, timestamped amounts without sorting or deduplicating."""
    return F.filter(
        AMOUNT.time_first(), lambda e: F.isnotnull(e.ts) & is_finite(e.importe)
    )


def ordered_states() -> Column:
    return sorted_distinct(valid_states())


def ordered_amounts() -> Column:
    return sorted_distinct(valid_amounts())


def latest_state_element() -> Column:
    return F.array_max(valid_states())


def latest_amount_element() -> Column:
    return F.array_max(valid_amounts())


def latest_as_of(elements: ColumnOrName, as_of: Column) -> Column:
    """Return the latest (ts, value) element at or before ``as_of``."""
    return F.array_max(F.filter(elements, lambda e: e.ts <= as_of))


def first_reached_at(
    *states: str, when: Callable[[Column], Column] | None = None
) -> Column:
    """Return the earliest timestamp of any of ``states``, optionally filtering timestamps with ``when``."""
    timestamps = F.filter("estado", lambda e: e.estado.isin(*states)).ts
    return F.array_min(F.filter(timestamps, when) if when else timestamps)
