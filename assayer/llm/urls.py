"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

Each host's bad-page rate is estimated with hierarchical beta-binomial priors. A host's prior comes
from the other hosts in its registered domain, a domain's from the other domains under its suffix,
and a suffix's from all other suffixes. Prior strength is estimated from the variance between
siblings. Only built-in DataFrame operations are used.
"""

import string
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from assayer.operators.joins import lookup_join
from assayer.sizes import store

LEVELS = ("host", "domain", "suffix", "web")
# Bounds on prior strength, as a pseudo-count of pages.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0
# Common multi-label public suffixes.
COMPOUND_SUFFIXES = """
    ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr com.tw
    edu.au gov.au gov.uk ne.jp net.au or.jp org.au org.uk blogspot.com github.io
""".split()
# Keywords for gambling, pharmacy, loan and adult spam.
SPAM_WORDS = """
    adult bets betting casino cialis jackpot payday pills poker porn spam viagra xxx
""".split()


def parse_host_and_path(url: Column) -> list[Column]:
    """Extract the ``host`` and ``path`` columns from a URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path follows, up to ``?`` or ``#``. Both are empty if there is no ``://``.
    """
    pattern, url = "://([^/?#]*)([^?#]*)", coalesce(url, lit(""))
    host, path = (regexp_extract(url, pattern, group) for group in (1, 2))
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [host.alias("host"), path.alias("path")]


def mentions_spam(html: Column, keywords: Sequence[str] = tuple(SPAM_WORDS)) -> Column:
    """Flag pages that contain any of ``keywords``, as a heuristic label for unlabelled pages."""
    lower_html = lower(html)
    # Substring search is much faster and lets most pages skip the regex.
    has_substring = reduce(or_, [lower_html.contains(keyword) for keyword in keywords])
    return has_substring & lower_html.rlike(rf"\b(?:{'|'.join(keywords)})\b")


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small table of ``(action, host, path)`` rules; action is ``allow`` or ``block``."""
    rule_structs = array(*[struct(*map(lit, rule)) for rule in rules])
    data_type = "array<struct<action: string, host: string, path: string>>"
    return spark.range(1, numPartitions=1).select(inline(rule_structs.cast(data_type)))


def _with_ancestors(hosts: DataFrame, compound_suffixes: Sequence[str]) -> DataFrame:
    """Add ``domain``, ``suffix`` and ``web``. An IP is its own domain, with an empty suffix."""
    hostname = regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_ip = hostname.rlike(r"^[\d.]+$|^\[")
    suffix_depth = lit(1)
    for depth in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        has_compound_suffix = substring_index(hostname, ".", -depth).isin(
            *compound_suffixes
        )
        suffix_depth = when(has_compound_suffix, depth).otherwise(suffix_depth)
    parsed = hosts.withColumns(
        {"name": hostname, "is_address": is_ip, "labels": suffix_depth}
    )
    return parsed.selectExpr(
        *hosts.columns,
        "if(is_address, name, substring_index(name, '.', -labels - 1)) as domain",
        "if(is_address, '', substring_index(name, '.', -labels)) as suffix",
        "'' as web",
    )


def _estimate_prior_strength(nodes: DataFrame, parent_col: str) -> float:
    """Estimate the prior's pseudo-count from the overdispersion among sibling nodes."""
    sibling_groups = nodes.filter("pages > 0").groupBy(parent_col)
    moments = sibling_groups.agg(
        F.sum("pages").alias("pages"),
        F.sum("bad").alias("bad"),
        expr("sum(bad * bad / pages) - pow(sum(bad), 2) / sum(pages) as scatter"),
        expr("count(*) - 1 as freedom"),
        expr("sum(pages) - sum(pages * pages) / sum(pages) as weight"),
    )
    num_pages, num_bad, sum_squares, dof, weight = (
        moments.drop(parent_col).groupBy().sum().first()
    )
    if not dof:
        return MIN_STRENGTH
    binomial_var = num_bad / num_pages * (1 - num_bad / num_pages)
    between_var = (sum_squares - dof * binomial_var) / weight
    strength = binomial_var / between_var - 1 if between_var > 0 else MAX_STRENGTH
    return min(max(strength, MIN_STRENGTH), MAX_STRENGTH)


def _with_posteriors(nodes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add each node's beta posterior parameters as ``alpha`` and ``total`` (alpha + beta)."""
    level, *ancestors = levels
    if not ancestors:
        return nodes.selectExpr("*", "bad + 0.5 as alpha", "pages + 1 as total")
    strength = _estimate_prior_strength(nodes, ancestors[0])
    # Downweight counts so that no node contributes more than ``strength`` pages to its parent.
    weight = strength / (strength + col("pages"))
    pages, bad = (col(name) * weight for name in ("pages", "bad"))
    parents = nodes.groupBy(*ancestors).agg(
        F.sum(pages).alias("pages"), F.sum(bad).alias("bad")
    )
    parent_posteriors = _with_posteriors(store(parents), ancestors).selectExpr(
        ancestors[0], "alpha as parent_alpha", "total as parent_total"
    )
    leave_one_out_total = col("parent_total") - pages
    prior_mean = (col("parent_alpha") - bad) / leave_one_out_total
    # Weaken the prior to reflect uncertainty in its mean, which is estimated without this node.
    prior_pages = 1 / (1 / strength + 1 / leave_one_out_total)
    return lookup_join(nodes, store(parent_posteriors), ancestors[:1], [level]).select(
        *nodes.columns,
        (col("bad") + prior_pages * prior_mean).alias("alpha"),
        (col("pages") + prior_pages).alias("total"),
    )


def host_reputation(
    page_labels: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = tuple(COMPOUND_SUFFIXES),
) -> DataFrame:
    """Estimate each host's posterior ``bad_share`` from ``(host, bad)`` page labels.

    ``bad_bound`` is the lower bound at ``confidence`` under a normal approximation of the
    posterior. Pages with a null ``bad`` are not counted; a host with no labels gets its prior.
    """
    counts = page_labels.groupBy("host").agg(
        count("bad").cast("double").alias("pages"),
        count_if("bad").cast("double").alias("bad"),
    )
    hosts = _with_posteriors(store(_with_ancestors(counts, compound_suffixes)), LEVELS)
    mean = col("alpha") / col("total")
    stddev = sqrt(mean * (1 - mean) / (col("total") + 1))
    lower_bound = greatest(mean - NormalDist().inv_cdf(confidence) * stddev, lit(0.0))
    return hosts.select(
        "host", "domain", mean.alias("bad_share"), lower_bound.alias("bad_bound")
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules that match each host, highest precedence first."""
    valid_rules = rules.select("action", lower("host").alias("scope"), "path").dropna()
    valid_rules = store(valid_rules.distinct())
    max_depth = valid_rules.agg(F.max(size(split("scope", r"\.")))).first()[0] or 1
    scopes = array(*[substring_index("host", ".", -n) for n in range(1, max_depth + 1)])
    host_scopes = hosts.select("host", explode(array_distinct(scopes)).alias("scope"))
    name = concat("scope", "path")
    rule = struct(length(name).alias("length"), "action", name.alias("name"), "path")
    matches = lookup_join(
        host_scopes, valid_rules, ["scope"], ["host"], "inner"
    ).groupBy("host")
    return matches.agg(sort_array(collect_list(rule), asc=False).alias("rules"))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    labels: DataFrame | Column,
    *,
    max_bad_share: float = 0.5,
    **kwargs,
) -> DataFrame:
    """Assign an allow or block verdict to each ``(page_id, url)`` row.

    A rule ``(action, host, path)`` matches its host and all subdomains if its path is a prefix of
    the page's path. The longest matching rule applies, and ``block`` wins ties. If none matches, a
    page is blocked when the lower bound on its host's bad-page rate exceeds ``max_bad_share``.
    ``labels`` is either a DataFrame of labelled pages ``(url, bad)`` from any crawl, or a boolean
    expression over ``pages``. ``kwargs`` are forwarded to ``host_reputation``.

    Returns one row per input row: ``page_id``, ``host``, ``path``, the applied ``rule`` or null,
    ``verdict``, ``domain``, ``bad_share`` and ``bad_bound``.

    Null and malformed URLs map to the empty host, which is scored like any other. Rules containing
    nulls are ignored. Long URLs are not truncated. Duplicate pages are counted separately, extra
    columns are ignored, and empty input produces empty output.
    """
    host, path = parse_host_and_path(col("url"))
    if isinstance(labels, DataFrame):
        page_labels = labels.select(host, "bad").union(pages.select(host, lit(None)))
    else:
        page_labels = pages.select(host, labels.alias("bad"))
    reputation = store(host_reputation(page_labels, **kwargs))
    hosts = store(reputation.join(_rules_by_host(reputation, rules), "host", "left"))
    joined = lookup_join(
        pages.select("page_id", host, path), hosts, ["host"], ["page_id", "path"]
    )
    rule = get(F.filter("rules", lambda rule: col("path").startswith(rule.path)), 0)
    reputation_verdict = when(col("bad_bound") > max_bad_share, "block").otherwise(
        "allow"
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["action"], reputation_verdict).alias("verdict"),
        "domain",
        "bad_share",
        "bad_bound",
    )
