import pytest

from gridcast.llm.url_filter import fit_url_classifier, judge_urls, page_verdicts


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up urls.
    rows = [(f"http://{name}{k}.example.net/x/{k}", int(name == "casino-win")) for name in ("casino-win", "garden") for k in range(20)]
    return spark.createDataFrame(rows + [(None, 1), ("no url", 0), ("http://a.b/", None)], "url string, blocked int")


def test_rules_and_classifier(spark, labelled):
    rules = spark.createDataFrame([("allow", "org/"), ("block", "example.org/es/"), ("allow", "www.example.org/es/a"), ("block", "com/de/")], "action string, rule string")
    cases = {
        "https://WWW.Example.org/en/1?x=/es/": ("www.example.org", "/en/1", "org/", "allow"),
        "https://example.org/es/9#t": ("example.org", "/es/9", "example.org/es/", "block"),
        "https://www.example.org/es/abc": ("www.example.org", "/es/abc", "www.example.org/es/a", "allow"),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "https://garden.example.com": ("garden.example.com", "", None, "allow"),
        "https://garden.example.org?q": ("garden.example.org", "", None, "allow"),
        "x://garden7.com/de/://casino-win": ("garden7.com", "/de/://casino-win", "com/de/", "block"),
        "http://casino-win77.example.net/x/1": ("casino-win77.example.net", "/x/1", None, "block"),
        "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(u, 1, "x") for u in cases] * 2, "url string, rule int, _end string")
    got = judge_urls(pages, rules, fit_url_classifier(labelled)).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"]), r


def test_all_pages_without_python_workers(spark, sf001, labelled):
    judged = page_verdicts(spark, sf001, labelled)
    assert judged.count() == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert "Python" not in judged._jdf.queryExecution().toString() and "Arrow" not in judged._jdf.queryExecution().toString()
    assert judged.limit(0).columns == ["page_id", "host", "path", "rule", "verdict", "block_score"]
