"""Filter URLs against any number of pattern rules, using only DataFrame operations.

Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are tokenized and joined to this
inverted index, so only a few candidate regular expressions are evaluated per URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import column, require_columns
from tabloom.operators.joins import broadcast_if_small
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.workspace import materialize

ALLOW, BLOCK = "allow", "block"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Added to every URL as the join key for rules that have no literal token.
CATCH_ALL_TOKEN = ""
# Regex for ^ in a pattern: one non-alphanumeric character, or the start or end of the text.
SEPARATOR = r"(?:[^A-Za-z0-9]|\A|\z)"

# Words that mark a host as serving advertising, gambling, adult content, drug spam or link spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adserver",
    "adservice",
    "adtrack",
    "clicktrack",
    "popunder",
    "bets",
    "betting",
    "casino",
    "casinos",
    "jackpot",
    "poker",
    "roulette",
    "adult",
    "escorts",
    "porn",
    "porno",
    "xxx",
    "cialis",
    "pills",
    "viagra",
    "keygen",
    "spam",
    "warez",
)
# Pages without prose content: downloads, media files, logins, shopping carts and feeds.
BLOCKED_PATHS = (
    "*.apk|",
    "*.exe|",
    "*.gif|",
    "*.jpg|",
    "*.mp3|",
    "*.mp4|",
    "*.png|",
    "*.zip|",
    "/wp-admin/",
    "/wp-login.php|",
    "|/cart/",
    "|/checkout/",
    "/feed/rss^",
)


def site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``verdict``, ``host`` and ``path`` columns, naming each by its host plus path.

    A rule matches its host and all subdomains by path prefix; a null path matches any path. Site rules take
    precedence over pattern rules, and the longest matching one wins. Rows without a host or verdict are ignored.
    """
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    site_pattern = F.concat(
        F.lit("|"), F.translate(F.concat(host, F.lit("^"), path), "*|", "^^")
    )
    return sites.where(F.col("verdict").isNotNull() & (host != "")).select(
        F.concat(host, path).alias("rule"),
        _validate_verdict(),
        F.lit(True).alias("is_site"),
        F.lit("address").alias("scope"),
        F.concat(
            F.lit(r"\A(?:[^/]*\.)?"),
            _escape_regex(host),
            F.lit(r"(?=/|\z)"),
            _escape_regex(path),
        ).alias("regex"),
        _literal_tokens(site_pattern).alias("tokens"),
    )


def pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from ``verdict``, ``scope`` (``host``, ``path`` or the default ``url``) and ``pattern`` columns.

    A pattern may match anywhere in its scope and is case-insensitive for ASCII. As in ad-block lists, ``*`` matches
    any text, ``^`` matches a separator or either end, and a leading or trailing ``|`` is an anchor. Allow rules
    take precedence over block rules. Rows without a pattern or verdict are ignored.
    """
    pattern = F.col("pattern")
    scope = F.coalesce("scope", F.lit("url"))
    body = _escape_regex(F.regexp_replace(pattern, r"\A\||\A\*+|\*+\z|\|\z", ""))
    regex = F.concat(
        F.when(pattern.startswith("|"), r"(?is)\A").otherwise("(?is)"),
        F.replace(
            F.replace(body, F.lit(r"\^"), F.lit(SEPARATOR)), F.lit(r"\*"), F.lit(".*")
        ),
        F.when(pattern.endswith("|"), r"\z").otherwise(""),
    )
    scope_error = F.raise_error(F.concat(F.lit("Unknown scope "), scope))
    return patterns.where(F.col("verdict").isNotNull() & (pattern != "")).select(
        pattern.alias("rule"),
        _validate_verdict(),
        F.lit(False).alias("is_site"),
        F.when(scope.isin("host", "path", "url"), scope)
        .otherwise(scope_error)
        .alias("scope"),
        regex.alias("regex"),
        _literal_tokens(pattern).alias("tokens"),
    )


def default_rules(spark: SparkSession) -> DataFrame:
    """Return a starter set of pattern rules. Combine rule tables with ``unionByName``."""
    rows = [(BLOCK, "host", f"^{word}^") for word in BLOCKED_HOST_WORDS]
    rows += [(BLOCK, "path", pattern) for pattern in BLOCKED_PATHS]
    return pattern_rules(
        create_local_dataframe(
            spark, rows, "verdict string, scope string, pattern string"
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``site_rule``, ``pattern_rule`` and ``verdict`` for each row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the path from there
    to ``?`` or ``#``; both are empty if ``url`` is null or has no ``://``. The two rule columns name the
    highest-priority matching rule of each type, if any. Unmatched URLs are allowed. Ties go to ``allow``, then to
    the rule name that sorts last. Every row is returned regardless of its id, and other columns are ignored.
    """
    require_columns(pages, [id_column, "url"])
    urls = pages.select(
        column(id_column).alias("id"), F.coalesce("url", F.lit("")).alias("url")
    )
    candidates = urls.select("url", _explode_url_tokens()).join(
        broadcast_if_small(index_rules(rules, urls)), "token"
    )
    match_target = (
        F.when(F.col("scope") == "host", _extract_host())
        .when(F.col("scope") == "path", _path())
        .when(F.col("scope") == "address", F.concat(_extract_host(), _path()))
        .otherwise(F.col("url"))
    )
    is_site = F.col("is_site")
    is_allow = (F.col("verdict") == ALLOW).alias("allows")
    specificity = F.when(is_site, F.length("rule")).otherwise(0).alias("strength")
    priority = F.struct(specificity, is_allow, "rule", "verdict")
    best_matches = (
        candidates.where(F.regexp_like(match_target, F.col("regex")))
        .groupBy("url")
        .agg(
            F.max(F.when(is_site, priority)).alias("site"),
            F.max(F.when(~is_site, priority)).alias("other"),
        )
        .select(
            "url",
            "site.rule",
            "other.rule",
            F.coalesce("site.verdict", "other.verdict"),
        )
        .toDF("url", "site_rule", "pattern_rule", "verdict")
    )
    # Materialize first: AQE only splits a skewed URL's partition when both join sides are freshly shuffled.
    return urls.join(
        broadcast_if_small(materialize(best_matches, "url-verdicts")), "url", "left"
    ).select(
        F.col("id").alias(id_column),
        _extract_host().alias("host"),
        _path().alias("path"),
        "site_rule",
        "pattern_rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
    )


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Deduplicate the rules and index each by its ``token`` that is least frequent among the ``url`` values."""
    rule_columns = [name for name in rules.columns if name != "tokens"]
    exploded_rules = rules.select(
        *rule_columns, F.explode_outer("tokens").alias("token")
    )
    rule_tokens = broadcast_if_small(exploded_rules.select("token"))
    frequencies = (
        urls.select(_explode_url_tokens())
        .join(rule_tokens, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    rarest_token = F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"]
    grouped = exploded_rules.join(frequencies, "token", "left").groupBy(*rule_columns)
    return materialize(
        grouped.agg(F.coalesce(rarest_token, F.lit(CATCH_ALL_TOKEN)).alias("token")),
        "url-rule-index",
    )


def _extract_host() -> Column:
    return _lower_ascii(F.regexp_extract("url", "://([^/?#]*)", 1))


def _path() -> Column:
    return F.regexp_extract("url", "://[^/?#]*([^?#]*)", 1)


def _explode_url_tokens() -> Column:
    tokens = F.split(_lower_ascii(F.col("url")), "[^a-z0-9]+")
    return F.explode(F.array_union(tokens, F.array(F.lit(CATCH_ALL_TOKEN)))).alias(
        "token"
    )


def _literal_tokens(pattern: Column) -> Column:
    """Extract the whole tokens every matching URL must contain: those not next to a wildcard or unanchored end."""
    return F.regexp_extract_all(
        _lower_ascii(pattern), F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER_CASE, UPPER_CASE.lower())


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _validate_verdict() -> Column:
    verdict = F.col("verdict")
    verdict_error = F.raise_error(F.concat(F.lit("Unknown verdict "), verdict))
    return (
        F.when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(verdict_error)
        .alias("verdict")
    )
