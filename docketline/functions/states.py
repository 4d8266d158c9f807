"""Civil procedure state names, flows and the mapping from latest state to case status."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketline.functions.columns import ColumnOrName, as_column

# Procedural states, in case lifecycle order.
FILING = "Demanda"
ANSWER = "Contestación"
PRETRIAL = "Audiencia Previa"
HEARING = "Vista"
TRIAL = "Juicio"
JUDGMENT = "Sentencia"
APPEAL = "Recurso"
OPPOSITION = "Oposición a recurso"
FINAL_JUDGMENT = "Sentencia definitiva"

DECIDED_STATES = (JUDGMENT, FINAL_JUDGMENT)
OPEN_STATES = (FILING, ANSWER, PRETRIAL, HEARING, TRIAL, APPEAL, OPPOSITION)

# Procedure types.
ORAL = "Verbal"
ORDINARY = "Ordinario"


def flow() -> Column:
    """Return the case's procedure type. Anything other than an exact 'Verbal' is treated as ordinary."""
    return (
        F.when(F.col("procedimiento") == ORAL, ORAL).otherwise(ORDINARY).alias("flow")
    )


def is_pending(state: ColumnOrName) -> Column:
    """Check whether a case in this state is awaiting judgment. A null state counts as pending."""
    return F.coalesce(~as_column(state).isin(*DECIDED_STATES), F.lit(True))


def status_of(state: Column) -> Column:
    """Map a case's latest state to 'closed', 'appealable', 'open' or 'unknown'."""
    return (
        F.when(state == FINAL_JUDGMENT, "closed")
        .when(state == JUDGMENT, "appealable")
        .when(state.isNull() | state.isin(*OPEN_STATES), "open")
        .otherwise("unknown")
    )
