"""Parse and serialise cases as JSON Lines, validating bulk loads against the master schema.

Unlike message ingestion, a bulk load does not repair records: each line is accepted as is or rejected.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.functions.columns import with_pushdown_barrier
from docketline.functions.json_values import (
    as_number,
    as_object,
    as_objects,
    as_text,
    as_time,
    with_json,
)
from docketline.operators.messages import as_json
from docketline.schemas import MASTER_COLUMNS

# JSON allows these unescaped, but some readers treat them as line terminators.
_UNICODE_LINE_ENDS = "\x85\u2028\u2029"


class _JsonObjectSchema:
    """Schema mapping each allowed JSON key to its target field and parser.

    Invalid values parse to null, so a field is invalid exactly when its raw value is non-null but parses to null.
    """

    def __init__(self, **field_specs: tuple[str, Callable[[Column], Column]]):
        self._keys = field_specs

    def read(self, raw: Column) -> Column:
        return F.struct(
            *(
                parse(raw[key]).alias(field)
                for key, (field, parse) in self._keys.items()
            )
        )

    def read_list(self, raw: Column) -> Column:
        return F.transform(as_objects(raw), self.read)

    def fits(self, raw: Column, parsed: Column) -> Column:
        """Check that ``raw`` is an object with only known keys, each holding a parseable value or JSON null."""
        field_checks = [
            F.isnotnull(parsed[field]) | F.is_variant_null(raw[key])
            for key, (field, _) in self._keys.items()
        ]
        return F.size(raw).eqNullSafe(
            sum(is_valid.cast("int") for is_valid in field_checks)
        )

    def all_fit(self, raw: Column, parsed: Column) -> Column:
        """Check that every array element matches the schema. Return null if there is no array."""
        return F.array_min(F.zip_with(as_objects(raw), parsed, self.fits))


_AMOUNT_SCHEMA = _JsonObjectSchema(
    importe=("importe", as_number), timestamp=("ts", as_time)
)
_STATE_SCHEMA = _JsonObjectSchema(estado=("estado", as_text), timestamp=("ts", as_time))
_CASE_SCHEMA = _JsonObjectSchema(
    Ref=("case_ref", as_text),
    Procedimiento=("procedimiento", as_text),
    Juzgado=("juzgado", as_text),
    Cuantia=("cuantia", _AMOUNT_SCHEMA.read_list),
    Estado=("estado", _STATE_SCHEMA.read_list),
    FechaCreacion=("fecha_creacion", as_time),
)


def parse_case_files(lines: DataFrame) -> DataFrame:
    """Parse JSON lines, adding ``error`` and, for valid lines, the master columns. Only the ref is required.

    The error is 'malformed' if the line is not a single JSON object, 'no_ref' if Ref is not a non-empty string,
    or 'bad_field' for an unknown key, wrong type, invalid timestamp or null array element at any level.
    """
    raw, parsed = F.col("sent"), F.col("typed")
    elements_valid = _AMOUNT_SCHEMA.all_fit(
        raw["Cuantia"], parsed.cuantia
    ) & _STATE_SCHEMA.all_fit(raw["Estado"], parsed.estado)
    error = (
        F.when(F.isnull(raw), "malformed")
        .when(F.isnull(parsed.case_ref) | (parsed.case_ref == ""), "no_ref")
        .when(~_CASE_SCHEMA.fits(raw, parsed) | ~elements_valid, "bad_field")
    )
    validated_df = (
        with_json(lines, F.col("line_text"))
        .withColumn("sent", as_object(F.col("json")))
        .withColumn("typed", _CASE_SCHEMA.read(raw))
        .withColumn("error", with_pushdown_barrier(error))
    )
    values = {column: parsed[column] for column in MASTER_COLUMNS}
    values |= {
        column: F.coalesce(parsed[column], F.array())
        for column in ("cuantia", "estado")
    }
    case_cols = [
        F.when(F.isnull("error"), value).alias(column)
        for column, value in values.items()
    ]
    return validated_df.select(*lines.columns, "error", *case_cols)


def to_case_files(cases: DataFrame) -> DataFrame:
    """Serialise each case to ``line_text``. Round-trips through ``parse_case_files`` except for non-finite amounts."""
    json_keys = {
        "procedimiento": "Procedimiento",
        "juzgado": "Juzgado",
        "fecha_creacion": "FechaCreacion",
    }
    line = as_json(*(F.col(column).alias(key) for column, key in json_keys.items()))
    for character in _UNICODE_LINE_ENDS:
        line = F.replace(line, F.lit(character), F.lit(f"\\u{ord(character):04x}"))
    return cases.select(line.alias("line_text"))
