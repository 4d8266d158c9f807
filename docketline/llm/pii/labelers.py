"""Noisy labeling functions that vote on a candidate span: 1 for PII, -1 for not PII, 0 to abstain.

Each is a column expression over a match: its ``kind``, its text ``span``, and the text ``before`` and
``after`` it. There are no hand-tuned weights: ``label_model`` learns each function's accuracy per kind.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketline.llm.pii import formats, gazetteers

# Common human-readable formats for each kind of identifier.
_LAYOUT_PATTERNS = {
    "email": r"[\[(]dot[\])]",
    "card": r"\A[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}\z",
    "phone": r"\([0-9]{3}\)|[0-9]{3}-[0-9]{4}\z",
    "iban": r"\A.{4} .{4} ",
}


def votes(match: Column) -> dict[str, Column]:
    raw_votes = _regex_votes(match) | _gazetteer_votes(match) | _context_votes(match)
    return {name: F.zeroifnull(vote) for name, vote in raw_votes.items()}


def traits(match: Column) -> dict[str, Column]:
    """Return binary features that no labeling function votes on. Only the final classifier uses them."""
    span = match["span"]
    before = match["before"]
    after = match["after"]
    features = {
        "is_long": F.length(span) >= 32,
        "is_grouped": span.rlike("[ -]"),
        "is_assigned": before.rlike(r"""[:=][ "']*\z"""),
        "opens_sentence": before.rlike(r"(?:\A|[.!?\n]) *\z"),
        "closes_clause": after.rlike(r"\A(?:[.,;\n]|\z)"),
    }
    return {name: condition.cast("int") for name, condition in features.items()}


def _regex_votes(match: Column) -> dict[str, Column]:
    span = match["span"]
    checks = {
        "ip": formats.is_ip_address(span),
        "card": formats.is_card_number(span),
        # A valid digit count is weak evidence, so this check only votes negative or abstains.
        "phone": F.when(~formats.is_phone_number(span), False),
        "ssn": formats.is_social_security_number(span),
        "iban": formats.is_iban(span),
    }
    is_embedded = match["before"].rlike(r"(?:\w|[0-9][.-])\z") | match["after"].rlike(
        r"\A(?:\w|[.-][0-9])"
    )
    return {
        "validity": _signed_vote(_select_by_kind(match, checks)),
        "layout": _positive_vote(
            _select_by_kind(
                match,
                {kind: span.rlike(regex) for kind, regex in _LAYOUT_PATTERNS.items()},
            )
        ),
        "embedded": -_positive_vote(is_embedded),
        "monotonous": -_positive_vote(
            span.rlike(r"(\w)(?:[ .-]?\1){7}|\A(\p{L}++) \2\z")
        ),
    }


def _gazetteer_votes(match: Column) -> dict[str, Column]:
    span = F.lower(match["span"])
    prefix_checks = {
        kind: span.rlike(rf"\A{_regex_alternation(prefixes)}")
        for kind, prefixes in gazetteers.PREFIXES.items()
    }
    prefix_checks["name"] = F.substring_index(span, " ", 1).isin(gazetteers.GIVEN_NAMES)
    suffix_checks = {
        kind: span.rlike(rf"\P{{L}}{_regex_alternation(words)}\z")
        for kind, words in gazetteers.LAST_WORDS.items()
    }
    has_known_prefix = _select_by_kind(match, prefix_checks)
    # Only the list of card issuers is complete enough for an unknown prefix to count as a negative vote.
    return {
        "beginning": F.when(
            match["kind"] == "card", _signed_vote(has_known_prefix)
        ).otherwise(_positive_vote(has_known_prefix)),
        "last_word": _positive_vote(_select_by_kind(match, suffix_checks)),
        "placeholder": -_positive_vote(span.isin(*gazetteers.PLACEHOLDERS)),
    }


def _context_votes(match: Column) -> dict[str, Column]:
    before = F.lower(match["before"])

    def is_preceded_by(keywords: Iterable[str]) -> Column:
        return before.rlike(
            rf"(?<!\p{{L}}){_regex_alternation(keywords)}(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*\z"
        )

    keyword_checks = {
        kind: is_preceded_by(keywords)
        for kind, keywords in gazetteers.CONTEXT_KEYWORDS.items()
    }
    return {
        "cue": _positive_vote(_select_by_kind(match, keyword_checks)),
        "counter_cue": -_positive_vote(
            is_preceded_by(gazetteers.NEGATIVE_CONTEXT_KEYWORDS)
        ),
    }


def _select_by_kind(match: Column, checks_by_kind: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(
            F.when(match["kind"] == kind, check)
            for kind, check in checks_by_kind.items()
        )
    )


def _positive_vote(condition: Column) -> Column:
    return condition.cast("int")


def _signed_vote(condition: Column) -> Column:
    return 2 * condition.cast("int") - 1


def _regex_alternation(words: Iterable[str]) -> str:
    return "(?:" + "|".join(map(re.escape, words)) + ")"
