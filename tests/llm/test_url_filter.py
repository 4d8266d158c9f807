import random
from fnmatch import fnmatchcase

import pytest

from docketline.llm import url_filter
from docketline.llm.url_filter import UrlRule, apply_url_rules
from tests.llm import made_up
from tests.support import rows_of


def fits(rule: UrlRule, host: str, path: str) -> bool:
    path_glob = rule.path[:-1] if rule.path.endswith("$") else rule.path + "*"
    return (
        fnmatchcase(host, rule.host) or fnmatchcase(host, f"*.{rule.host}")
    ) and fnmatchcase(path, path_glob)


@pytest.mark.parametrize("max_states", [url_filter.MAX_STATES, 700])
def test_wildcard_rules_match_brute_force(monkeypatch, table, max_states):
    monkeypatch.setattr(url_filter, "MAX_STATES", max_states)
    rng = random.Random(0)

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    rules = [
        UrlRule(
            verdict,
            random_string("abñ.*?", 3, 5),
            random_string("/ab😀*?", 0, 4) + random_string("$", 0, 1),
        )
        for verdict in rng.choices(["allow", "block"], k=200)
    ]
    urls = [
        f"http://{random_string('abñ.', 0, 7)}/{random_string('/ab😀', 0, 5)}?a#b"
        for _ in range(1_500)
    ]
    actual = rows_of(
        apply_url_rules(
            table("pages", [{"url": url} for url in urls]), rules, default="unknown"
        )
    )
    for row in actual:
        matching_rules = [
            rule for rule in rules if fits(rule, row["host"], row["path"])
        ]
        best = min(
            matching_rules,
            key=lambda rule: (-len(rule.name), rule.verdict == "allow", rule.name),
            default=None,
        )
        assert (row["rule"], row["verdict"]) == (
            (best.name, best.verdict) if best else (None, "unknown")
        )
    assert len(actual) == len(urls) and len({row["rule"] for row in actual}) > 20


def test_priority_overrides_rule_length_and_block_wins_ties(table):
    rules = [
        UrlRule("allow", "A.net"),
        UrlRule("block", "?.net"),
        UrlRule("allow", "a.net", "/long/", priority=-1),
    ]
    [row] = rows_of(
        apply_url_rules(table("pages", [{"url": "http://a.net/long/"}]), rules)
    )
    assert (row["rule"], row["verdict"]) == ("?.net", "block")


def test_handles_duplicate_rows_extra_columns_and_empty_rules(table):
    pages = made_up.with_clashing_columns(
        table("pages", [{"url": "http://A.net/x"}] * 2)
    )
    pages = pages.withColumnsRenamed({"html": "host", "page_id": "rule"})
    actual = rows_of(apply_url_rules(pages, []))
    expected = {
        "host": "a.net",
        "path": "/x",
        "rule": None,
        "priority": None,
        "verdict": "allow",
    }
    assert actual == [row | expected for row in rows_of(pages)]
