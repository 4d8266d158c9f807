"""Standard transition rules for the two civil procedures, used to seed a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from docketline import schemas

# Allowed transitions as (from_state, to_state, probability). None marks the start or end of a case.
STANDARD_RULES = {
    "Verbal": (
        (None, "Demanda", 1.0),
        ("Demanda", "Contestación", 1.0),
        ("Contestación", "Vista", 0.4),
        ("Contestación", "Sentencia", 0.6),
        ("Vista", "Sentencia", 1.0),
        ("Sentencia", "Recurso", 0.2),
        ("Sentencia", None, 0.8),
        ("Recurso", "Oposición a recurso", 1.0),
        ("Oposición a recurso", "Sentencia definitiva", 1.0),
        ("Sentencia definitiva", None, 1.0),
    ),
    "Ordinario": (
        (None, "Demanda", 1.0),
        ("Demanda", "Contestación", 1.0),
        ("Contestación", "Audiencia Previa", 1.0),
        ("Audiencia Previa", "Juicio", 0.2),
        ("Audiencia Previa", "Sentencia", 0.8),
        ("Juicio", "Sentencia", 1.0),
        ("Sentencia", "Recurso", 0.2),
        ("Sentencia", None, 0.8),
        ("Recurso", "Oposición a recurso", 1.0),
        ("Oposición a recurso", "Sentencia definitiva", 1.0),
        ("Sentencia definitiva", None, 1.0),
    ),
}


def standard_transitions(spark: SparkSession) -> DataFrame:
    """Return the standard rules as a DataFrame with the ``procedure_transitions`` schema."""
    rows = [
        (procedure, *rule)
        for procedure, rules in STANDARD_RULES.items()
        for rule in rules
    ]
    return spark.createDataFrame(
        [(rule_id, *row) for rule_id, row in enumerate(rows, 1)], schemas.TRANSITIONS
    )
