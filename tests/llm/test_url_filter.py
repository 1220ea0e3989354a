import pytest

from casemill.llm.url_examples import BLOCKED_TOPICS, ALLOWED_TOPICS, build_seed_labels
from casemill.llm.url_filter import classify_urls, train_url_model
from tests.llm.corpus import make_doc_rows, get_executed_plan

PAGES_SCHEMA = "page_id bigint, url string"
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


@pytest.fixture(scope="module")
def model(spark, table):
    invalid_labels = table(
        "url string, blocked boolean", [(None, True), ("http://a.example/", None)]
    )
    return train_url_model(build_seed_labels(spark).union(invalid_labels))


def test_longest_matching_rule_takes_precedence(table, model):
    # All URLs are fictitious.
    cases = {
        "HTTP://WWW.Example.NET/en/A?b#c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://news.example.com/de/1": (
            "news.example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "http://casino.example.org/fr/": (
            "casino.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "http://casino.example.org/fr": ("casino.example.org", "/fr", None, "block"),
        "http://library.example.net?/en/": ("library.example.net", "", None, "allow"),
        "http://library.example.net:80/": (
            "library.example.net:80",
            "/",
            None,
            "allow",
        ),
        "a://ÉCOLE.org/fr/x\n://y#z": ("École.org", "/fr/x\n://y", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified = classify_urls(table(PAGES_SCHEMA, make_doc_rows(cases)), model, RULES)
    assert [tuple(row)[1:5] for row in classified.sort("page_id").collect()] == list(
        cases.values()
    )
    assert "Exchange" not in get_executed_plan(classified)


def test_classifies_unseen_urls_by_topic(table, model):
    url_templates = [
        "https://my{}24.invalid/index.php",
        "http://eu.best-{}.invalid/a/b",
    ]
    rows = [
        (int(t in BLOCKED_TOPICS), url.format(t))
        for t in BLOCKED_TOPICS + ALLOWED_TOPICS
        for url in url_templates
    ]
    classified = classify_urls(table(PAGES_SCHEMA, rows), model).collect()
    for label, verdict in enumerate(["allow", "block"]):
        is_correct = [
            row.verdict == verdict for row in classified if row.page_id == label
        ]
        assert sum(is_correct) / len(is_correct) > 0.8


def test_preserves_row_count_for_edge_case_inputs(table, model):
    long_url = "http://casino.example/" + "é" * 300_000
    rows = [
        (None, long_url, "x", "y"),
        (1, "http://poker.example/", "x", "y"),
        (1, "http://poker.example/", "x", "y"),
    ]
    pages = table(f"{PAGES_SCHEMA}, host string, features string", rows)
    assert [row.verdict for row in classify_urls(pages, model).collect()] == [
        "block"
    ] * 3
    assert classify_urls(pages.limit(0), model, RULES).count() == 0


def test_rejects_invalid_labels_and_rules(table, model):
    with pytest.raises(ValueError, match="both"):
        train_url_model(
            table("url string, blocked boolean", [("http://a.example/", True)])
        )
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(table(PAGES_SCHEMA, []), model, {"net/": "maybe"})
