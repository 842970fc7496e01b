"""URL filtering by a few site rules and a block list of any length, with DataFrame functions alone.

The list's canonical URLs go into a blocked Bloom filter. Nearly all URLs fail it and are allowed where they lie.
Only the possible hits go on to an exact hash join with the list, which removes the false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    url_decode,
    when,
)

from tillmark.llm.bloom import BITS_PER_KEY, BlockedBloomFilter
from tillmark.llm.columns import ascii_lower, nest_row, unnest_row
from tillmark.operators.joins import left_join_lookup
from tillmark.sources.scratch import Scratch

ALLOW, BLOCK = "allow", "block"

# Query parameters that say how a visitor came, not which page is meant.
TRACKING_PARAMETERS = r"(?i)^(utm_[a-z_]*|fbclid|gclid|msclkid)(=|$)"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# A percent sign that doesn't escape a letter, a digit or one of "-._~", which mean the same unescaped.
_PRESERVED_ESCAPE_PATTERN = r"(?i)%(?![46][1-9A-F]|[57][0-9A]|3[0-9]|2[DE]|5F|7E)"


@dataclass(frozen=True)
class SiteRule:
    """A verdict on the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return concat(lit("."), host).endswith(
            ascii_lower(lit(f".{self.host}"))
        ) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased. Empty if there is no ``://``."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """From the end of :func:`url_host` up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page; null if there is no host.

    It has no scheme, user, ``www.``, default port, fragment, tracking parameter or needless escape. Empty and dot
    segments of the path are resolved, and the other parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$", "")
    segments = F.filter(
        split(_decode_unreserved(url_path(url)), "/"),
        lambda segment: ~segment.isin("", "."),
    )
    path = aggregate(segments, lit(""), _resolve_path_segment)
    parameters = split(_decode_unreserved(_extract_url_part(url, 3)), "&")
    meant = F.filter(
        parameters,
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETERS),
    )
    query = regexp_replace(array_join(sort_array(meant), "&"), r"(?s)^(?=.)", "?")
    return concat(nullif(host, lit("")), path, query)


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[SiteRule] = (),
    url: str = "url",
    id_column: str = "page_id",
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """The pages with ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``.

    ``listed`` says whether the canonical URL is that of a ``url`` in ``block_list``. The longest rule that fits gives
    the verdict, and of equally long ones, one that blocks. Without a rule, a page is blocked if it is listed.

    A URL that is null, empty or lacks ``://`` has an empty host and path and is allowed; in the list it is ignored.
    Every row comes out once, however often it or a list entry is repeated. The id only spreads the pages of a very
    frequent URL over several tasks.
    """
    outputs = ("host", "path", "rule", "verdict", "canonical_url", "listed")
    judged = _with_verdicts(pages, block_list, rules, url, id_column, bits_per_key)
    return unnest_row(judged, **{name: col(name) for name in outputs})


def drop_blocked(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[SiteRule] = (),
    url: str = "url",
    id_column: str = "page_id",
) -> DataFrame:
    """The pages that :func:`judge_urls` allows."""
    return unnest_row(
        _with_verdicts(pages, block_list, rules, url, id_column, BITS_PER_KEY).filter(
            col("verdict") == ALLOW
        )
    )


def _with_verdicts(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[SiteRule],
    url: str,
    id_column: str,
    bits_per_key: float,
) -> DataFrame:
    scratch = Scratch(pages.sparkSession, "block-list")
    listed = scratch.save(
        _with_canonical_url(block_list.select("url"))
        .select("canonical_url")
        .dropna()
        .distinct()
    )
    bloom = BlockedBloomFilter.of(listed, scratch, bits_per_key)

    rows = _with_canonical_url(nest_row(pages, url=col(url), id=col(id_column)))
    rows = bloom.probe(rows, "canonical_url", "possible")
    checked = left_join_lookup(
        rows.filter("possible"),
        listed.withColumn("listed", lit(True)),
        "canonical_url",
        "id",
    )
    rows = checked.unionByName(
        rows.filter("NOT possible"), allowMissingColumns=True
    ).fillna(False, "listed")

    rows = rows.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    fitting = [(rule.fits(col("host"), col("path")), rule) for rule in ranked]
    name = coalesce(
        *(when(fits, rule.name) for fits, rule in fitting), lit(None).cast("string")
    )
    by_list = when(col("listed"), BLOCK).otherwise(ALLOW)
    verdict = coalesce(*(when(fits, rule.verdict) for fits, rule in fitting), by_list)
    return rows.withColumns({"rule": name, "verdict": verdict})


def _with_canonical_url(rows: DataFrame) -> DataFrame:
    # Behind a generator the expression is computed once, instead of being copied into every filter on it.
    return rows.withColumn("canonical_url", explode(array(canonical_url(col("url")))))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _HOST_PATH_QUERY, group
    )


def _decode_unreserved(part: Column) -> Column:
    protected = replace(
        regexp_replace(part, _PRESERVED_ESCAPE_PATTERN, "%25"), lit("+"), lit("%2B")
    )
    return url_decode(protected)


def _resolve_path_segment(path: Column, segment: Column) -> Column:
    parent = regexp_replace(path, r"/[^/]*\z", "")
    return when(segment == "..", parent).otherwise(concat(path, lit("/"), segment))
