"""Test URL rules and path templates on hand-written examples. All hosts are fictional."""

import random
import re

import pytest
from pyspark.sql.functions import col

from sectorcast.llm.url_filter import (
    Rule,
    TreeSettings,
    apply_rules,
    classify_urls,
    run_url_verdicts,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def pages(spark, labelled_urls):
    rows = [
        (page_id, url, label, "extra", "extra")
        for page_id, (url, label) in enumerate(labelled_urls)
    ]
    schema = "page_id long, url string, mark string, host string, rule string"
    return spark.createDataFrame(rows, schema)


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/de/" + "x/" * 50_000
    cases = {
        "X://M.Example.ORG/es/A?x=/en/1": (
            "m.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "x://example.org/en/19#top": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "x://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "x://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://org/": ("org", "/", "org/", "allow"),
        "x://a.org?/": ("a.org", "", None, "allow"),
        "x://b.com:80/de/": ("b.com:80", "/de/", None, "allow"),
        "x://c.com/DE/": ("c.com", "/DE/", None, "allow"),
        "://É.com/fr/\n/y://z": ("É.com", "/fr/\n/y://z", "com/fr/", "allow"),
        f"x://d.com{long_path}": ("d.com", long_path, "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        pages(spark, [(url, None) for url in [*cases, None]])
    ).orderBy("page_id")
    expected = [*cases.values(), cases[None]]
    assert (
        collect_rows(classified_df.select("host", "path", "rule", "verdict"))
        == expected
    )


def test_block_rule_wins_tie_between_equal_length_rules(spark):
    rules = [Rule("block", "net", "/ab"), Rule("allow", "a.net", "/")]
    page_df = pages(spark, [("x://a.net/ab", None)])
    for ordered_rules in (rules, rules[::-1]):
        assert apply_rules(page_df, ordered_rules).first().ruling == "block"
    with pytest.raises(ValueError):
        apply_rules(pages(spark, []), [Rule("maybe", "net", "/")])


def test_labels_propagate_through_wildcards_and_merged_branches(spark):
    topic_labels = {"casino": "block", "news": "allow"}
    labelled_urls = [
        (f"x://mixed.net/{language}/{topic}/{n}", label)
        for language in ("en", "de")
        for topic, label in topic_labels.items()
        for n in range(12)
    ]
    labelled_urls += [
        (f"x://mixed.net/cheap/{a}{b}/buy", "block") for a in "abcde" for b in "abcdef"
    ]
    labelled_urls += [(f"x://small.net/a/b/c/{n}", "block") for n in range(3)]
    cases = {
        "mixed.net/de/casino/777": ("/{de..en}/casino/{n}", "block"),
        "mixed.net/en/news/777/": ("/{de..en}/news/{n}", "allow"),
        "mixed.net/cheap/unseen/buy": ("/cheap/*/buy", "block"),
        "other.net/de/casino/0123456789abcdef0123.html": (
            "/de/casino/{id}.html",
            "allow",
        ),
        "other.net/a/b/c/d/e/f/g/h": ("/a/b/c/d/e/f/**", "allow"),
        "other.net": ("/", "allow"),
        "small.net/a/b/c/9": ("/a/b/c/{n}", "allow"),
    }
    pages_df = pages(spark, [(f"x://{url}", None) for url in cases] + labelled_urls)
    classified_rows = (
        classify_urls(pages_df, rules=(), label=col("mark"))
        .orderBy("page_id")
        .head(len(cases))
    )
    assert [(row.template, row.verdict) for row in classified_rows] == list(
        cases.values()
    )
    # The three labels count once regardless of depth, smoothed by 3 pseudo-counts at a 0.1 prior.
    assert classified_rows[-1].purity == pytest.approx((3 + 0.3) / (3 + 3))
    assert classify_urls(pages_df.limit(0)).isEmpty()


def test_distinguishes_labels_that_differ_only_in_deep_path_segments(spark):
    topic_labels = {"casino": "block", "news": "allow"}
    base_urls = ["x://deep.net/a/b/c/d/e/f", "x://deeper.net" + "/x" * 5_000]
    prefix_labels = {
        f"{base_url}/{topic}": label
        for base_url in base_urls
        for topic, label in topic_labels.items()
    }
    labelled_urls = [
        (f"{prefix}/{n}", label)
        for prefix, label in prefix_labels.items()
        for n in range(12)
    ]
    labelled_urls += [
        ("x://torn.net" + "/y" * 5_000, label) for label in topic_labels.values()
    ]
    pages_df = pages(
        spark, [(f"{prefix}/777", None) for prefix in prefix_labels] + labelled_urls
    )
    classified_rows = (
        classify_urls(pages_df, rules=(), label=col("mark"))
        .orderBy("page_id")
        .head(len(prefix_labels))
    )
    assert [row.verdict for row in classified_rows] == list(prefix_labels.values())
    assert all(row.template == row.path.replace("777", "**") for row in classified_rows)


def test_collapsing_path_suffixes_preserves_verdicts(spark):
    rng, labelled_urls = random.Random(1), []
    for host in range(60):
        weights = rng.choice([(1, 0, 1), (0, 1, 1), (4, 1, 2), (1, 1, 20)])
        for label in rng.choices(
            ["block", "allow", None], weights, k=rng.randint(5, 40)
        ):
            path = "/".join(rng.choices("aaab", k=rng.randint(host % 4, 3)))
            labelled_urls.append((f"x://h{host}.net/{path}", label))
    collapsed_df, full_depth_df = (
        classify_urls(
            pages(spark, labelled_urls), (), col("mark"), TreeSettings(max_depth=depth)
        )
        for depth in (0, 9)
    )
    assert_same_rows(
        collapsed_df.select("page_id", "verdict"),
        full_depth_df.select("page_id", "verdict"),
    )
    assert not collapsed_df.where(col("template").endswith("**")).isEmpty()


def test_job_classifies_every_page_without_python_udfs(spark, sample_dir):
    result_df = run_url_verdicts(spark, sample_dir)
    valid_df = result_df.where(
        "verdict IN ('allow', 'block') AND purity BETWEEN 0 AND 1"
    )
    assert valid_df.count() == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
