"""Tests for URL rules against a brute-force scan of every rule for every URL. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tabloom.llm import jobs
from tabloom.llm.url_filters import (
    index_rules,
    classify_urls,
    pattern_rules,
    site_rules,
)
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.session import BROADCAST_BYTES_SETTING, overridden
from tests.llm.corpora import collect_multiset, write_table
from tests.support import get_executed_plan

PATTERN_COLUMNS = "verdict string, scope string, pattern string"
# url, host, path, site rule, verdict
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?x=/", "a.net", "", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    (
        "HTTP://WWW.Example.NET/en/A?b#c",
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    (
        "http://x.org/a.net/://example.com/de/",
        "x.org",
        "/a.net/://example.com/de/",
        None,
        "allow",
    ),
    (
        "://É\n.example.com/de/\n#x",
        "É\n.example.com",
        "/de/\n",
        "example.com/de/",
        "block",
    ),
    (
        "http://casino-win.example.org/fr/1",
        "casino-win.example.org",
        "/fr/1",
        "org/fr/",
        "allow",
    ),
    (
        "http://Casino-win.example.org/en/1",
        "casino-win.example.org",
        "/en/1",
        None,
        "block",
    ),
    (
        "http://roads.example.org/casino/",
        "roads.example.org",
        "/casino/",
        None,
        "allow",
    ),
    ("http://example.org/setup.EXE?v=1", "example.org", "/setup.EXE", None, "block"),
    ("http://" + "a." * 20_000 + "net/", "a." * 20_000 + "net", "/", "net/", "block"),
]


def test_url_verdicts_match_known_cases(spark, tmp_path):
    keys = [None, 1, *range(1, len(CASES) - 1)]
    rows = [(key, case[0]) for key, case in zip(keys, CASES)] * 2
    result_df = jobs.url_verdicts(
        spark, write_table(tmp_path, "pages", rows, ["page_id", "url"])
    )
    expected = [(key, *case[1:]) for key, case in zip(keys, CASES)] * 2
    assert collect_multiset(
        result_df, "page_id", "host", "path", "rule", "verdict"
    ) == Counter(expected)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def fits(pattern: str, url: str) -> bool:
    body = "".join(
        {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}.get(c, re.escape(c))
        for c in pattern.strip("|")
    )
    return bool(
        re.search(
            r"\A" * pattern.startswith("|") + body + r"\Z" * pattern.endswith("|"),
            url,
            re.IGNORECASE,
        )
    )


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_indexed_rule_lookup_matches_brute_force(spark, broadcast_limit):
    rng = random.Random(11)
    parts = ["ab", "AB", "c", "d1", "/", "/", ".", "-", "?"]
    urls = ["".join(rng.choices(parts, k=8)) for _ in range(400)]
    bodies = ["".join(rng.choices([*parts, "^", "*"], k=5)) for _ in range(150)]
    anchored = [rng.choice(["{}", "|{}", "{}|"]).format(body) for body in bodies]
    patterns = [(rng.choice(["allow", "block"]), None, pattern) for pattern in anchored]
    rules = pattern_rules(
        create_local_dataframe(
            spark,
            [*patterns, (None, None, "*"), ("block", None, None)],
            PATTERN_COLUMNS,
        )
    )
    with overridden(spark, {BROADCAST_BYTES_SETTING: broadcast_limit}):
        result_df = classify_urls(
            create_local_dataframe(
                spark, enumerate(urls), "page_id bigint, url string"
            ),
            rules,
        )
    matches = [
        [
            (verdict == "allow", rule, verdict)
            for verdict, _, rule in patterns
            if fits(rule, url)
        ]
        for url in urls
    ]
    expected = [
        (key, *max(url_matches, default=(None, None, "allow"))[1:])
        for key, url_matches in enumerate(matches)
    ]
    assert 40 < sum(map(bool, matches)) < 360
    assert collect_multiset(result_df, "page_id", "pattern_rule", "verdict") == Counter(
        expected
    )
    assert ("Broadcast" in get_executed_plan(result_df)) == (broadcast_limit > 0)


def test_longest_matching_site_rule_takes_precedence(spark):
    rng = random.Random(4)

    def generate_address(max_labels: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ba", "b-a"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices(["x", "X", "/"], k=rng.randrange(4)))

    sites = {generate_address(2): rng.choice(["allow", "block"]) for _ in range(25)}
    addresses = [generate_address(4) for _ in range(300)]
    expected = Counter()
    for key, (host, path) in enumerate(addresses):
        host_rules = {
            site: verdict
            for site, verdict in sites.items()
            if f".{host}".endswith(f".{site[0]}")
        }
        matches = [
            (len(h + p), verdict == "allow", h + p, verdict)
            for (h, p), verdict in host_rules.items()
            if path.startswith(p)
        ]
        expected[key, *max(matches, default=(0, True, None, "allow"))[2:]] += 1
    rows = [(*site, verdict) for site, verdict in sites.items()]
    rules = create_local_dataframe(
        spark, rows, "host string, path string, verdict string"
    )
    pages = create_local_dataframe(
        spark,
        enumerate(f"ftp://{h.upper()}{p}" for h, p in addresses),
        "page_id bigint, url string",
    )
    assert (
        collect_multiset(
            classify_urls(pages, site_rules(rules)), "page_id", "site_rule", "verdict"
        )
        == expected
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    urls = create_local_dataframe(
        spark,
        [("http://www.common.org/rare/",), ("http://www.common.org/x",)],
        "url string",
    )
    patterns = [
        ("block", None, pattern)
        for pattern in (".common.org/rare/", "unseen.common.*never", "open")
    ]
    sites = site_rules(
        create_local_dataframe(
            spark,
            [("block", "Other.org", None)],
            "verdict string, host string, path string",
        )
    )
    rules = pattern_rules(
        create_local_dataframe(spark, patterns, PATTERN_COLUMNS)
    ).unionByName(sites)
    token_by_rule = dict(index_rules(rules, urls).select("rule", "token").collect())
    assert token_by_rule == {
        ".common.org/rare/": "rare",
        "unseen.common.*never": "common",
        "open": "",
        "other.org": "other",
    }
