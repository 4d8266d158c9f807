"""Regex patterns for PII, and validators that distinguish real identifiers from false positives.

The patterns use possessive quantifiers and only match from the start of a run of their characters. They are
equivalent to the naive patterns, but take linear time and avoid recursion regardless of run length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tie-break order for spans with the same start offset.
KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "address", "name")

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+"


def is_ip_address(span: Column) -> Column:
    return span.rlike(rf"\A(?:(?>{_OCTET}\.)){{3}}{_OCTET}\z")


def is_card_number(span: Column) -> Column:
    """Check that the span has 12 to 19 digits and a valid Luhn checksum."""
    reversed_digits = F.split(F.reverse(_extract_digits(span)), "").cast("array<int>")
    doubled = F.transform(reversed_digits, lambda digit, idx: digit * (1 + idx % 2))
    checksum = F.aggregate(
        doubled,
        F.lit(0),
        lambda acc, value: acc + F.when(value > 9, value - 9).otherwise(value),
    )
    return F.when(
        F.length(_extract_digits(span)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def is_phone_number(span: Column) -> Column:
    return F.length(_extract_digits(span)).between(9, 15)


def is_social_security_number(span: Column) -> Column:
    return ~span.rlike(r"\A(?:000|666|9)|-00-|0000\z")


def is_iban(span: Column) -> Column:
    """Check that the IBAN is 1 mod 97 after moving its first four characters to the end and mapping A-Z to 10-35."""
    rotated = F.regexp_replace(F.replace(span, F.lit(" ")), r"\A(.{4})(.*)", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(values, F.lit(0), update_remainder) == 1


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. The leftmost non-overlapping matches of ``pattern`` are candidates of the given ``kind``."""

    kind: str
    pattern: str
    sign: str = "[0-9]"
    """A cheap prefilter pattern that occurs in every match, so most texts can skip the full search."""
    is_certain: Callable[[Column], Column] = lambda span: F.lit(False)
    """Whether a match counts as PII regardless of the classifier's score."""


FORMATS = (
    PiiFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
        is_certain=lambda span: F.lit(True),
    ),
    PiiFormat(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_certain=is_ip_address
    ),
    PiiFormat("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", is_certain=is_card_number),
    PiiFormat("phone", r"\+[0-9][\x20().0-9-]+[0-9]", is_certain=is_phone_number),
    PiiFormat(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        sign=r"[\[(]at[\])]",
    ),
    PiiFormat(
        "phone",
        r"(?=[(0-9])(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{3,4}\b",
    ),
    PiiFormat("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    PiiFormat("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    PiiFormat(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
    ),
    PiiFormat(
        "address", rf"[0-9](?<![\w.,-][0-9])[0-9]{{0,4}}+(?: {_CAPITALISED}){{2,3}}"
    ),
    PiiFormat(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}\p{{Lu}})\p{{Ll}}{{1,30}}+ {_CAPITALISED}(?! {_CAPITALISED})",
        sign=r" \p{Lu}",
    ),
)
