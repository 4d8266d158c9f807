"""Allow or block URLs using wildcard rules, all evaluated in one pass over each URL.

Each URL is normalized to the canonical string ``.host#path``, and each rule is compiled to a pattern over such
strings. The patterns are packed in precedence order into one bit-parallel automaton (``kernels.shift_and``),
so the lowest accepting bit identifies the winning rule. No shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketline.llm.kernels.shift_and import ShiftAnd, PatternElement, count_states
from docketline.llm.texts import lower_ascii, null_to_empty
from docketline.llm.workers import map_texts

# Limits the masks of each automaton, and so each broadcast, to 32 MB. Larger rule sets use several automata.
MAX_STATES = 1 << 19

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_END_OF_HOST = b"#"
_MATCH_ANY_SEQUENCE = PatternElement(
    bytes(range(256)).replace(_END_OF_HOST, b""), repeats=True
)
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_MATCH_ONE_CHARACTER = (
    PatternElement(_MATCH_ANY_SEQUENCE.allowed.translate(None, _UTF8_CONTINUATIONS)),
    PatternElement(_UTF8_CONTINUATIONS, repeats=True),
)
_MATCH_TYPE = "STRUCT<rule: STRING, verdict: STRING, priority: BIGINT>"


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches a host and its subdomains when the URL's path starts with ``path``.

    In both fields, ``*`` matches any sequence of characters and ``?`` exactly one. A trailing ``$`` in ``path``
    anchors the match to the end of the path.
    """

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""
    priority: int = 0

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def apply_url_rules(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = "allow"
) -> DataFrame:
    """Match each row's ``url`` against the rules and add the columns below, replacing any that already exist.

    ``host`` runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and
    ``path`` from there to the next ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    ``rule``, ``priority`` and ``verdict`` come from the winning rule, or are null, null and ``default`` if none
    matches. The highest priority wins; ties are broken by longest rule, then block over allow, then name.

    Long URLs are not truncated. Duplicate rows get the same result, and empty input gives empty output.
    """
    ranked_rules = sorted(
        set(rules),
        key=lambda rule: (
            -rule.priority,
            -len(rule.name),
            rule.verdict != "block",
            rule.name,
        ),
    )
    host = lower_ascii(F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 1))
    path = F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 2)
    canonical_url = F.concat(F.lit("."), "host", F.lit(_END_OF_HOST.decode()), "path")
    matchers = [
        _Matcher(pages.sparkSession, batch) for batch in _batch_rules(ranked_rules)
    ]
    matches = [map_texts(canonical_url, matcher, _MATCH_TYPE) for matcher in matchers]
    with_matches = pages.withColumns({"host": host, "path": path}).withColumn(
        "rule", F.coalesce(*matches)
    )
    verdict = F.coalesce("rule.verdict", F.lit(default))
    return with_matches.withColumns(
        {
            "rule": F.col("rule.rule"),
            "priority": F.col("rule.priority"),
            "verdict": verdict,
        }
    )


class _Matcher:
    """Maps each canonical URL to the first matching rule in a batch of rules."""

    def __init__(self, spark: SparkSession, rules: list[UrlRule]):
        result_type = pa.struct(
            {"rule": pa.string(), "verdict": pa.string(), "priority": pa.int64()}
        )
        # An unmatched URL gets index -1, which selects the trailing null.
        results = pa.array(
            [*((rule.name, rule.verdict, rule.priority) for rule in rules), None],
            result_type,
        )
        self._shared = spark.sparkContext.broadcast(
            (ShiftAnd(list(map(_compile_rule, rules))), results)
        )

    def __call__(self, urls: pa.Array) -> pa.Array:
        automaton, results = self._shared.value
        return results.take(automaton.first_match(urls) % len(results))


def _batch_rules(rules: list[UrlRule]) -> Iterator[list[UrlRule]]:
    batch, batch_states = [], 0
    for rule in rules:
        rule_states = count_states(_compile_rule(rule))
        if batch and batch_states + rule_states > MAX_STATES:
            yield batch
            batch, batch_states = [], 0
        batch.append(rule)
        batch_states += rule_states
    yield batch


def _compile_rule(rule: UrlRule) -> list[PatternElement]:
    glob = b"*." + rule.host.encode().lower() + _END_OF_HOST + rule.path.encode()
    wildcards = {ord("*"): (_MATCH_ANY_SEQUENCE,), ord("?"): _MATCH_ONE_CHARACTER}
    anchored = glob[:-1] if glob.endswith(b"$") else glob + b"*"
    return [
        element
        for byte in anchored
        for element in wildcards.get(byte) or [PatternElement(bytes([byte]))]
    ]
