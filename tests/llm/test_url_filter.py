"""Test that URL rules take precedence over learned per-host templates. All sites are fictional."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.recipe import URL_RULES
from tallyhouse.llm.url_filter import (
    ALLOW,
    Rule,
    find_matching_rule,
    fit_templates,
    extract_host,
    classify_urls,
    extract_path,
    generate_weak_labels,
)
from tallyhouse.sources.inputs import create_small_dataframe
from tests.llm.samples import with_conflicting_columns
from tests.rows import collect_by_key, evaluate, values


def examples(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "url string, bad boolean")
    )


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, url string")
    )


@pytest.fixture(scope="module")
def tree(spark):
    slugs = [first + second for first in "abcd" for second in "vwxyz"]
    rows = [
        (f"http://mixed.test/{segment}/{slug}", segment == "ads")
        for segment in ("ads", "news")
        for slug in slugs
    ]
    rows += [(f"http://mixed.test/unlabelled/{slug}", None) for slug in slugs]
    rows += [
        (f"http://spam.test/{segment}/p{page_number}.html", True)
        for segment in ("de", "en")
        for page_number in range(6)
    ]
    rows += [
        ("http://once.test/a", True),
        ("http://deep.test" + "/x" * 5000, False),
        (None, None),
    ]
    return fit_templates(examples(spark, rows), max_depth=2)


def test_parses_urls_and_selects_longest_matching_rule(spark):
    cases = {
        "HTTP://User@WWW.Example.NET/en/A?b=://c#d": (
            "user@www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.com/de/1": ("badexample.com", "/de/1", None),
        "://É.org/fr/#x": ("É.org", "/fr/", "org/fr/"),
        "http://a.net?next=/": ("a.net", "", None),
        "http://a.net:80/": ("a.net:80", "/", None),
        "a.net/": ("", "", None),
        None: ("", "", None),
    }
    host = extract_host(F.col("value"))
    path = extract_path(F.col("value"))
    rule = find_matching_rule(host, path, URL_RULES)["name"]
    assert evaluate(spark, F.struct(host, path, rule), cases) == [*cases.values()]


def test_weak_labels_use_rules_and_fall_back_to_keywords(spark):
    rows = [
        ("://a.org/fr/", "poker"),
        ("://a.net/", None),
        ("://b/", "<b>Poker"),
        ("://c/", "pokers"),
        (None, None),
    ]
    labelled_df = generate_weak_labels(
        create_small_dataframe(spark, rows, "url string, html string"),
        URL_RULES,
        ["poker"],
    )
    assert [is_bad for _, is_bad in labelled_df.collect()] == [
        False,
        True,
        True,
        False,
        None,
    ]


def test_merges_only_variable_segments_and_similar_branches(tree):
    assert collect_by_key(
        tree.templates.rows,
        F.concat("host", "template"),
        "urls",
        "labelled",
        "bad",
        "purity",
    ) == {
        "mixed.test/ads/{*}": (20, 20, 20, 21 / 22),
        "mixed.test/news/{*}": (20, 20, 0, 1 / 22),
        "mixed.test/unlabelled/{*}": (20, 0, 0, 1 / 2),
        "spam.test/{*}/p{n}.html": (12, 12, 12, 13 / 14),
        "once.test/{*}": (1, 1, 1, 2 / 3),
        "deep.test/{*}/{*}/{*}": (1, 1, 0, 1 / 3),
        "/": (1, 0, 0, 1 / 2),
    }


def test_classifies_unseen_urls_by_template_unless_a_rule_matches(spark, tree):
    cases = [
        (1, "https://mixed.test/ads/never-seen?x", "block"),
        (1, "https://mixed.test/ads/never-seen?x", "block"),
        (2, "https://mixed.test/ads/charity", "allow"),
        (3, "https://mixed.test/news/never-seen", "allow"),
        (4, "https://spam.test/fr/p987.html", "block"),
        (5, "https://once.test/a", "allow"),
        (6, "https://other.test/ads/av", "allow"),
        (7, "", "allow"),
        (None, None, "allow"),
    ]
    classified_df = classify_urls(
        pages(spark, (case[:2] for case in cases)),
        tree,
        [Rule(ALLOW, "mixed.test", "/ads/charity")],
    )
    assert values(classified_df, "page_id", "verdict") == Counter(
        case[::2] for case in cases
    )


def test_handles_empty_inputs(spark):
    empty_tree = fit_templates(examples(spark, []))
    assert values(
        classify_urls(pages(spark, [(1, "http://a.test/")]), empty_tree),
        "verdict",
        "purity",
    ) == {("allow", None): 1}
    assert classify_urls(pages(spark, []), empty_tree).count() == 0
