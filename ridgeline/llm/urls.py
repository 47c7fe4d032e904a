"""Allow or block URLs by pattern rules, without a cross join of rules and URLs.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. An equi-join on
URL tokens selects candidate rules, and only those have their regular expressions evaluated.

A pattern is a host followed by a path, such as `example.com/de/`. It matches that host and all its
subdomains if its path is a prefix of the URL's. `*` matches any text within the host or within the
path, but never part of a token: `*bets*` matches `free-bets.com`, not `alphabets.com`.
Tokens are runs of ASCII letters and digits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    contains,
    count,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    when,
)

from ridgeline.llm.corpus import ascii_lower
from ridgeline.operators.columns import create_literal_df, alias_columns
from ridgeline.operators.joins import lookup_join
from ridgeline.runtime.scratch import checkpoint

# Hostname keywords that indicate gambling, adult, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
KEYWORD_RULES = tuple((f"*{word}*", "block") for word in UNWANTED_HOST_WORDS)

_TOKEN = "[A-Za-z0-9]+"
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Added to every URL as the join key for rules that have no literal token.
_WILDCARD_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (pattern, action) pairs."""
    return create_literal_df(spark, rules, "pattern string, action string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, best matching `pattern` and `verdict`.

    `pages` has `page_id` and `url`; `rules`, of any size, has `pattern` and `action`. The host is
    what follows the first "://" up to "/", "?" or "#", with A-Z lowercased; the path follows up to
    "?" or "#". Both are empty for a null URL or one without "://".

    Rules without `*` take precedence, then longer patterns, then "block" over "allow". If no rule
    matches, the pattern is null and the verdict is `default`. Rules containing a null are ignored.
    Each page row yields one output row regardless of its id, so empty input gives empty output.
    Other columns are ignored.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.select("page_id", *alias_columns(host=ascii_lower(host), path=path))
    parsed = parsed.withColumn("address", concat("host", "path"))

    addresses = checkpoint(parsed.select("address").distinct())
    tokens = addresses.withColumn(
        "token", explode(array_append(_extract_tokens("address"), _WILDCARD_TOKEN))
    )
    candidates = lookup_join(
        tokens, _build_rule_index(_compile_rules(rules), tokens), ["token"], "inner"
    )
    is_literal = ~contains("pattern", lit("*"))
    precedence = struct(is_literal, length("pattern"), "action", "pattern")
    best_matches = (
        candidates.filter(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
        .select("address", "winner.pattern", "winner.action")
    )
    return lookup_join(parsed, best_matches, ["address"]).select(
        "page_id",
        "host",
        "path",
        "pattern",
        coalesce("action", lit(default)).alias("verdict"),
    )


def _extract_tokens(text: Column | str) -> Column:
    return array_distinct(regexp_extract_all(text, lit(_TOKEN), 0))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules and add each one's `regex` and the `tokens` a matching URL must contain."""

    def glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
        escaped = regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
        return regexp_replace(
            escaped, r"\*+", f"{_TOKEN_BOUNDARY}{wildcard_regex}{_TOKEN_BOUNDARY}"
        )

    host, path = (
        regexp_extract("pattern", "(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    host = ascii_lower(host)
    regex = concat(
        when(host.startswith("*"), "(?s)^").otherwise(r"(?s)^(?:[^/]*\.)?"),
        glob_to_regex(host, "[^/]*"),
        lit("(?![^/])"),
        glob_to_regex(path, ".*"),
    )
    # Paths match by prefix, so a token at the very end of the pattern's path may be incomplete.
    indexable_text = concat(host, regexp_replace(path, rf"{_TOKEN}\z", ""))
    distinct_rules = rules.select("pattern", "action").dropna().distinct()
    return distinct_rules.withColumns(
        {"regex": regex, "tokens": _extract_tokens(indexable_text)}
    )


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its least frequent `token` in `url_tokens`."""
    rule_tokens = rules.withColumn("token", explode_outer("tokens")).fillna(
        {"token": _WILDCARD_TOKEN}
    )
    token_counts = url_tokens.groupBy("token").agg(count("*").alias("uses"))
    sort_key = struct(coalesce("uses", lit(0)), "token")
    joined = rule_tokens.join(token_counts.hint("merge"), "token", "left")
    return joined.groupBy("pattern", "action", "regex").agg(
        F.min(sort_key)["token"].alias("token")
    )
