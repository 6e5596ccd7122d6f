"""Allow or block pages by URL, using a small set of host and path rules and then a blocklist of any size."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    spark_partition_id,
    split,
    struct,
    translate,
    when,
)

from trophylake.llm.bloom import MAX_BLOCKS, BloomFilter
from trophylake.llm.frames import materialize
from trophylake.operators.joins import salted_lookup
from trophylake.operators.rows import select_once

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|ref|fbclid|gclid|msclkid)(=|\z)"


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``. ``host`` must be lower case."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Removes the scheme, credentials, ``www.``, default ports, trailing dots and slashes, tracking parameters
    and the fragment, and sorts the remaining parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = rtrim(regexp_replace(url_path(url), "//+", "/"), lit("/"))
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return ``(name, verdict)`` of the longest matching rule. Ties prefer the longer host, then a block rule."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )
    matches = (
        when(
            rule.fits(col("host"), col("path")),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_filter_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``is_listed``, ``rule`` and ``verdict`` to rows with a ``url``.

    A page is listed if its canonical URL matches that of a ``url`` in ``blocklist``. The longest matching rule
    takes precedence; if none matches, listed pages are blocked and the others allowed.

    Pages are prefiltered with a size-bounded, blocked Bloom filter of the blocklist. Only possible hits are
    shuffled, into a hash join on the full canonical URL that removes false positives; hot keys are salted.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed; in the blocklist it is ignored.
    Each input row is returned once, including duplicates, and existing columns with the output names are replaced.
    """
    listed_urls = (
        select_once(blocklist, canonical=canonical_url(col("url"))).dropna().distinct()
    )
    listed_urls = materialize(listed_urls.withColumn("is_listed", lit(True)))
    bloom = BloomFilter.of(listed_urls, "canonical", max_blocks=max_filter_blocks)

    keyed_pages = select_once(
        pages, struct("*").alias("page"), canonical=canonical_url(col("url"))
    )
    hits = bloom.possible_hits(keyed_pages, col("canonical")).withColumn(
        "origin", spark_partition_id()
    )
    joined = salted_lookup(
        hits, listed_urls.hint("shuffle_hash"), ["canonical"], "origin", "left"
    ).drop("origin")
    all_pages = joined.unionByName(
        bloom.certain_misses(keyed_pages, col("canonical")), allowMissingColumns=True
    )

    page_columns = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() != "is_listed"
    ]
    rule = _match_longest_rule(rules)
    blocklist_verdict = when(col("is_listed"), BLOCK).otherwise(ALLOW)
    return (
        all_pages.select(*page_columns, col("is_listed").isNotNull().alias("is_listed"))
        .withColumns({"host": url_host(col("url")), "path": url_path(col("url"))})
        .withColumns({"rule": rule[0], "verdict": coalesce(rule[1], blocklist_verdict)})
    )
