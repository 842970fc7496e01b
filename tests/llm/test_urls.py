import pytest
from pyspark.sql.functions import col, lit

from tests.llm import support
from tillmark.llm.bloom import BlockedBloomFilter
from tillmark.llm.urls import SiteRule, canonical_url, drop_blocked, classify_urls
from tillmark.sources.scratch import Scratch

RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("allow", "a.example.org", "/"),
    SiteRule("block", "example.org", "/x/"),
)


def pages(spark, urls):
    return support.make_documents(spark, urls).toDF("page_id", "url")


def test_normalizes_urls_to_canonical_form(spark):
    expected = {
        "HTTPS://user:pw@WWW.Example.COM.:443/a//b/./c/../?z=1&utm_source=x&a=%7e#top": "example.com/a/b?a=~&z=1",
        "http://example.com": "example.com",
        "http://example.com/../?": "example.com",
        "http://example.com:8080/%41%2F+%zz%": "example.com:8080/A%2F+%zz%",
        "http://Ünï.example.com/Päth": "Ünï.example.com/Päth",
        "example.com/a": None,
        "file:///a": None,
        None: None,
    }
    assert (
        dict(
            pages(spark, list(expected))
            .select("url", canonical_url(col("url")))
            .collect()
        )
        == expected
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" + "x" * 500_000
    expected = {
        "http://Blog.Example.NET/en/1?q": (
            "blog.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?a=/en/": ("example.net", "", None, "allow"),
        "http://a.example.org/x/": ("a.example.org", "/x/", "example.org/x/", "block"),
        "https://www.example.com/bad/#x": ("www.example.com", "/bad/", None, "block"),
        "http://example.com/?to=http://example.net/": (
            "example.com",
            "/",
            None,
            "allow",
        ),
        f"http://example.com{long_path}": ("example.com", long_path, None, "allow"),
        **dict.fromkeys(("example.net/", "", None), ("", "", None, "allow")),
    }
    blocklist_df = pages(
        spark,
        ["http://example.com/bad"] * 2 + ["http://blog.example.net/en/1?q", None, ""],
    )
    rows = classify_urls(pages(spark, list(expected)), blocklist_df, RULES).collect()
    assert len(rows) == len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


@pytest.mark.parametrize("bits_per_key", [0.5, 16])
def test_bloom_false_positives_and_url_skew_do_not_affect_verdicts(
    spark, no_broadcast, bits_per_key
):
    df = spark.range(6000).selectExpr(
        "id AS page_id", "concat('http://example.com/', if(id < 4000, id, 0)) AS url"
    )
    classified_df = classify_urls(
        df, df.where("page_id % 5 = 0"), bits_per_key=bits_per_key
    )
    expected = {
        page_id: "block" if page_id % 5 == 0 or page_id >= 4000 else "allow"
        for page_id in range(6000)
    }
    assert sorted(classified_df.select("page_id", "verdict").collect()) == list(
        expected.items()
    )
    assert not any(
        keyword in support.get_physical_plan(classified_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(105_000).selectExpr("string(id) AS key")
    with Scratch(spark, "test") as scratch:
        hits_df = (
            BlockedBloomFilter.of(keys_df.where("key < 5000"), scratch)
            .probe(keys_df, "key", "hit")
            .where("hit")
        )
        assert hits_df.where("key < 5000").count() == 5000
        assert hits_df.where("key >= 5000").count() < 300
        assert BlockedBloomFilter.of(keys_df, scratch, max_blocks=4).blocks.count() == 4


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark):
    df = support.with_conflicting_columns(
        pages(spark, [(None, "http://example.com/")] * 2)
    ).withColumn("host", lit(1))
    assert classify_urls(df.limit(0), df).isEmpty()
    assert drop_blocked(df, df).isEmpty()
    assert drop_blocked(df, df.limit(0)).collect() == df.collect()
    classified_df = classify_urls(df, df)
    assert support.preserves_conflicting_columns(classified_df)
    assert [row.host for row in classified_df.collect()] == ["example.com"] * 2
