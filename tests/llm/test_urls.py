"""Test URL rules on hand-written cases and against brute-force matching. All URLs are synthetic."""

import random
from collections import Counter

from ridgeline.llm import urls
from ridgeline.llm.queries import SITE_RULES
from ridgeline.llm.urls import KEYWORD_RULES, classify_urls, create_rule_table
from tests.llm.corpora import to_multiset, table

PAGES = "page_id long, url string"
RULES = "pattern string, action string"


def test_classifies_example_urls(spark):
    cases = {
        "FTP://M.Example.NET/en/A?/b#c": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://anexample.net/en/": ("anexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/en/": ("example.net:80", "/en/", None, "allow"),
        "http://exampleXcom/de/": ("examplexcom", "/de/", None, "allow"),
        "://net/\n": ("net", "/\n", "net/", "block"),
        "x://É.com/to://a.net/": ("É.com", "/to://a.net/", None, "allow"),
        "http://free-bets.com": ("free-bets.com", "", "*bets*", "block"),
        "http://free-bets.org/fr/1": ("free-bets.org", "/fr/1", "org/fr/", "allow"),
        "http://alphabets.com/bets": ("alphabets.com", "/bets", None, "allow"),
        "http://a.io/x/y/(old).exe?": (
            "a.io",
            "/x/y/(old).exe",
            "*/*(old).exe",
            "block",
        ),
        "http://a.io/tmpfiles": ("a.io", "/tmpfiles", "*/tmp", "block"),
        f"http://a.net/{'x/' * 100_000}": (
            "a.net",
            f"/{'x/' * 100_000}",
            "net/",
            "block",
        ),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    extra_rules = [
        ("*/*(old).exe", "block"),
        ("*/tmp", "block"),
        ("*/tmp", "allow"),
        (None, "block"),
    ]
    rules_df = table(
        spark,
        [*SITE_RULES, *SITE_RULES, *KEYWORD_RULES, *extra_rules, ("io", None)],
        RULES,
    )
    pages = [*enumerate(cases), (0, "://net/\n"), (None, None), (None, None)]
    expected = Counter((page_id, *cases[url]) for page_id, url in pages)
    assert to_multiset(classify_urls(table(spark, pages, PAGES), rules_df)) == expected


def test_indexed_rule_lookup_matches_brute_force(either):
    rng = random.Random(0)

    def generate_url_parts(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            ["/", *rng.choices("ab/.", k=rng.randrange(max_path_length))]
        )

    rules = {
        generate_url_parts(3, 4): rng.choice(["allow", "block"]) for _ in range(200)
    }
    pages = [generate_url_parts(4, 6) for _ in range(400)] + [("a.b", "/a")] * 200
    expected = Counter()
    for n, (host, path) in enumerate(pages):
        matching_rules = [
            (len(domain + path_prefix), action, domain + path_prefix)
            for (domain, path_prefix), action in rules.items()
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        _, verdict, pattern = max(matching_rules, default=(0, "review", None))
        expected[n, host, path, pattern, verdict] += 1
    classified_df = classify_urls(
        table(
            either,
            [(n, f"http://{host}{path}") for n, (host, path) in enumerate(pages)],
            PAGES,
        ),
        table(
            either,
            [("".join(pattern), action) for pattern, action in rules.items()],
            RULES,
        ),
        default="review",
    )
    assert to_multiset(classified_df) == expected


def find_match_ends(pattern, text, offsets):
    """Return the end offsets of matches starting at any of `offsets`. Wildcards never split a token."""
    boundaries = [
        n
        for n in range(len(text) + 1)
        if not (text[n - 1 : n] + text[n : n + 1]).isalnum()
    ]
    boundaries = {0, len(text), *boundaries}
    for char in pattern:
        if char == "*":
            first_boundary = min(offsets & boundaries, default=len(text) + 1)
            offsets = {n for n in boundaries if n >= first_boundary}
        else:
            offsets = {n + 1 for n in offsets if text[n : n + 1] == char}
    return offsets


def test_wildcard_rules_match_brute_force(spark):
    rng = random.Random(1)

    def generate_url_parts(alphabet, max_length):
        host, path = (
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(2)
        )
        return host, "/" + path.replace("-", "/")

    def rule_matches(host_pattern, path_pattern, host, path):
        label_starts = {0, *(n + 1 for n, char in enumerate(host) if char == ".")}
        return len(host) in find_match_ends(
            host_pattern, host, label_starts
        ) and find_match_ends(path_pattern, path, {0})

    rules = {generate_url_parts("ab.-**", 4) for _ in range(150)}
    pages = [generate_url_parts("ab.-", 6) for _ in range(400)]
    rules = {rule for rule in rules if set("".join(rule)) - set("*/")}
    expected = []
    for page in pages:
        matching_rules = ["".join(rule) for rule in rules if rule_matches(*rule, *page)]
        expected.append(
            max(matching_rules, key=lambda p: ("*" not in p, len(p), p), default=None)
        )
    classified_df = classify_urls(
        table(
            spark,
            [(n, f"x://{host}{path}") for n, (host, path) in enumerate(pages)],
            PAGES,
        ),
        table(spark, [("".join(rule), "block") for rule in rules], RULES),
    )
    assert [
        row.pattern for row in classified_df.orderBy("page_id").collect()
    ] == expected
    assert len(set(expected)) > 20


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules_df = create_rule_table(
        spark, [("shop.com/de/x", "block"), ("*/tmp", "block")]
    )
    tokens_df = table(
        spark,
        [[token] for token in ("com", "com", "de", "shop", "shop")],
        "token string",
    )
    index_df = urls._build_rule_index(urls._compile_rules(rules_df), tokens_df).select(
        "pattern", "token"
    )
    assert dict(index_df.collect()) == {"shop.com/de/x": "de", "*/tmp": ""}


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES), create_rule_table(spark, SITE_RULES)
        ).count()
        == 0
    )
    single_page_df = table(spark, [(1, "http://a.net/")], PAGES)
    assert (
        classify_urls(single_page_df, table(spark, [], RULES)).first().verdict
        == "allow"
    )
