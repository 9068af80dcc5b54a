"""URL filtering against allow/block rules and blocklists of any size. Runs entirely in the JVM.

Each URL is expanded into its lookup keys: the canonical URL, plus every combination of parent
domain and path prefix. A blocked Bloom filter built from the list drops nearly all keys before the
shuffle. The remaining candidates go through an exact hash join that removes false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.bloom import BlockedBloomFilter
from pulselake.llm.columns import (
    ascii_lower,
    unique_column_name,
    whole_text,
    with_lookup_match,
)
from pulselake.storage.scratch import Scratch

# Patterns for extracting a URL's host, path and query, and for stripping the parts that do not identify the page.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_HOST_STRIP_PATTERN = r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443))?\z"
_PATH_STRIP_PATTERN = r"/(?=/)|/(?:index\.html?)?\z"
_TRACKING_PARAMETER = r"^(?:utm_[a-z]+|fbclid|gclid|msclkid)=|^\z"


def extract_host(url: Column) -> Column:
    """Extract the lowercased host: the text after the first '://' up to '/', '?' or '#'."""
    return ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to '?' or '#'."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def canonical(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, credentials, 'www.', default ports, repeated and trailing slashes, index pages,
    tracking parameters and fragment, and sorts the remaining query parameters.
    """
    query_params = F.filter(
        F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAMETER),
    )
    return F.concat(
        F.lit("//"),
        F.nullif(
            F.regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, ""), F.lit("")
        ),
        F.regexp_replace(extract_path(url), _PATH_STRIP_PATTERN, ""),
        F.lit("?"),
        F.array_join(F.sort_array(query_params), "&"),
    )


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    blocklist_df: DataFrame | None = None,
    max_filter_bytes: int = 2**26,
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the matching `rule`, and a `verdict` of allow or block.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    rule wins, with ties broken by block over allow, then alphabetically. If no rule matches, a page is
    blocked when its canonical URL is on the blocklist and allowed otherwise.

    A URL that is null or has no '://' gets an empty host and path and is allowed. Duplicate rows get the
    same verdict. Rules and blocklist entries are deduplicated, and those without a host or verdict are ignored.

    Args:
        rules_df: Rows of `host`, `path` and `verdict`. A null path matches every path.
        blocklist_df: Rows of `url`, which need not be normalized.
        max_filter_bytes: Maximum size of each Bloom filter. Only the filters are broadcast.
    """
    scratch = Scratch(pages_df.sparkSession)
    lookup_df = scratch.keep(_build_rule_lookup(rules_df, blocklist_df))
    bloom_filter = BlockedBloomFilter(
        lookup_df, "form", scratch, max_bytes=max_filter_bytes
    )
    precedence = F.struct(
        -F.zeroifnull(F.length("rule")), F.col("verdict") != "block", "rule", "verdict"
    )
    decisions_df = scratch.keep(
        bloom_filter.possible_hits(
            _explode_lookup_keys(pages_df, lookup_df), F.col("form")
        )
        .join(lookup_df.hint("shuffle_hash"), "form")
        .filter(extract_path(F.col("url")).startswith(F.col("path")))
        .groupBy("url")
        .agg(F.min(precedence).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )

    # A second Bloom filter lets pages without a decision skip the join, so their content is not shuffled.
    url = whole_text("url")
    candidate_col = unique_column_name(pages_df, "_possible")
    decision_col = unique_column_name(pages_df, "_decision")
    flagged_df = BlockedBloomFilter(
        decisions_df, "url", scratch, max_bytes=max_filter_bytes
    ).flag(pages_df, url, candidate_col)
    joined_df = with_lookup_match(
        flagged_df.filter(F.col(candidate_col)),
        {"url": url},
        decisions_df,
        decision_col,
    )
    unmatched_df = flagged_df.filter(~F.col(candidate_col)).withColumn(
        decision_col, F.lit(None)
    )
    output_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": F.col(decision_col)["rule"],
        "verdict": F.coalesce(F.col(decision_col)["verdict"], F.lit("allow")),
    }
    return (
        joined_df.union(unmatched_df)
        .withColumns(output_columns)
        .drop(candidate_col, decision_col)
    )


def _build_rule_lookup(
    rules_df: DataFrame, blocklist_df: DataFrame | None
) -> DataFrame:
    """Combine rules and blocklisted URLs into a lookup keyed by `form`. A rule's key ends at its path's last slash."""
    host = ascii_lower(whole_text("host"))
    path = whole_text("path")
    lookup_df = rules_df.filter(
        (host != "") & F.col("verdict").isin("allow", "block")
    ).select(
        F.concat(host, F.regexp_extract(path, "(?s)^.*/", 0)).alias("form"),
        path.alias("path"),
        F.concat(host, path).alias("rule"),
        "verdict",
        (F.regexp_count(host, F.lit(r"\.")) + 1).alias("labels"),
        F.regexp_count(path, F.lit("/")).alias("folders"),
    )
    if blocklist_df is not None:
        canonical_urls_df = blocklist_df.select(
            canonical(whole_text("url")).alias("form")
        ).dropna()
        block_entries_df = canonical_urls_df.selectExpr(
            "form", "'' AS path", "'block' AS verdict"
        )
        lookup_df = lookup_df.unionByName(block_entries_df, allowMissingColumns=True)
    return lookup_df.distinct()


def _explode_lookup_keys(pages_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Explode each `url` into its lookup keys (`form`), capped at its own depth and that of the deepest rule."""
    max_host_depth, max_path_depth = lookup_df.selectExpr(
        "coalesce(max(labels), 1)", "coalesce(max(folders), 0)"
    ).first()
    url = whole_text("url")
    url_parts_df = pages_df.select(
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    host_depths = f"sequence(1, least(regexp_count(host, '[.]') + 1, {max_host_depth}))"
    path_depths = f"sequence(0, least(regexp_count(path, '/'), {max_path_depth}))"
    domains = F.expr(
        f"transform({host_depths}, depth -> substring_index(host, '.', -depth))"
    )
    path_prefixes = F.expr(
        f"transform({path_depths}, depth -> if(depth = 0, '', substring_index(path, '/', depth) || '/'))"
    )
    url_prefixes = F.transform(
        domains,
        lambda domain: F.transform(
            path_prefixes, lambda prefix: F.concat(domain, prefix)
        ),
    )
    lookup_keys = F.array_distinct(
        F.array_append(F.flatten(url_prefixes), canonical(F.col("url")))
    )
    return url_parts_df.select("url", F.explode(lookup_keys).alias("form"))
