"""Test URL rules and path templates on synthetic URLs against hand-computed results."""

import re

from orderloom.llm import queries, url_filter
from orderloom.llm.url_filter import ALLOW, BLOCK, Rule, TreeConfig
from orderloom.runtime.workspace import create_small_df
from tests.llm.texts import sorted_rows
from tests.support import read_table_rows


def pages(spark, rows):
    schema = "page_id bigint, url string, is_bad boolean, host string, template string"
    return create_small_df(
        spark, [(*row, "extra", "extra") for row in rows], schema
    ).repartition(3)


def test_parses_urls_and_applies_rules(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/x": ("example.net", "/EN/x", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?to=/x": ("example.net", "", None, ALLOW),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://planet/": ("planet", "/", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "x://É.example.com/de/a://b": (
            "É.example.com",
            "/de/a://b",
            "example.com/de/",
            BLOCK,
        ),
        "http://example.com/de": ("example.com", "/de", None, ALLOW),
        "http://w.org/fr/a\nb": ("w.org", "/fr/a\nb", "org/fr/", ALLOW),
        "http://w.org" + "/ab12" * 20_000: ("w.org", "/ab12" * 20_000, None, ALLOW),
        "example.net/x": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    rows += [rows[1], (None, "http://net/", None)]
    results = url_filter.classify_urls(
        pages(spark, rows), queries.URL_RULES, TreeConfig(depth=1)
    ).collect()
    assert sorted_rows(row[:5] for row in results) == sorted_rows(
        (page_id, *cases[url]) for page_id, url, _ in rows
    )


def test_templates_are_generalised_merged_and_blocked_by_purity(spark):
    # URL pattern -> (page count, labelled count, bad label count, expected template, expected verdict).
    cases = {
        "a.com/tag/#": (1500, 20, 20, "/{tag,...}/{n}", BLOCK),
        "a.com/search/#": (8, 6, 6, "/{tag,...}/{n}", BLOCK),
        "a.com/en/#.html": (50, 50, 5, "/{en,...}/{n}.html", ALLOW),
        "a.com/de/#.html": (20, 20, 3, "/{en,...}/{n}.html", ALLOW),
        "a.com/forum/#.html": (40, 40, 18, "/forum/{n}.html", ALLOW),
        "a.com/unseen/#": (9, 0, 0, "/unseen/{n}", ALLOW),
        "a.com/thin/#": (9, 2, 2, "/thin/{n}", ALLOW),
        "b.com/tag/#": (9, 9, 0, "/tag/{n}", ALLOW),
        "b.com/user#/ads": (12, 10, 10, "/*/ads", BLOCK),
        "b.com/user#/posts": (12, 10, 1, "/*/posts", ALLOW),
        "b.com/file/deadbeef#/more/below": (4, 0, 0, "/file/{id}/**", ALLOW),
        "c.com/spared/#": (9, 9, 9, "/spared/{n}", ALLOW),
    }
    rows, expected = [], []
    for pattern, (n_pages, n_labelled, n_bad, template, verdict) in cases.items():
        for i in range(n_pages):
            expected.append((len(rows), template, verdict))
            url = "https://" + pattern.replace("#", str(i))
            rows.append((len(rows), url, i < n_bad if i < n_labelled else None))

    rules = [Rule("c.com", "/spared/", ALLOW)]
    results = url_filter.classify_urls(
        pages(spark, rows), rules, TreeConfig(depth=2)
    ).collect()
    assert (
        sorted((row.page_id, row.template, row.verdict) for row in results) == expected
    )
    first_row = min(results)
    assert (first_row.labelled, first_row.purity) == (26, (26 + 2 * 74 / 176) / 28)


def test_empty_input_returns_no_rows(spark):
    assert not url_filter.classify_urls(pages(spark, [])).collect()


def test_url_verdicts_classifies_every_page(spark, sample_tables):
    urls = {
        row["page_id"]: row["url"] for row in read_table_rows(sample_tables, "pages")
    }
    results = queries.url_verdicts(spark, sample_tables).collect()
    assert sorted(row.page_id for row in results) == sorted(urls)
    assert any(row.labelled for row in results)
    for row in results:
        assert re.match(f"https?://{row.host}{row.path}([?#]|$)", urls[row.page_id])
        assert row.verdict in (ALLOW, BLOCK)
