import time

from pyspark.sql import functions as F

from fraudmart.llm.url_filter import ALLOW, BLOCK, Rule, best_bound, judge_urls, mean_ratio

RULES = [Rule(ALLOW, "com"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"), Rule(BLOCK, "net", "/es/")]
SCHEMA = "page_id long, url string, host string, score string"


def judged(spark, urls):
    pages = spark.createDataFrame([(i, u, "h", None) for i, u in enumerate(urls)], SCHEMA)
    return {r.page_id: r for r in judge_urls(pages, RULES).collect()}


def test_hosts_paths_and_longest_rules(spark):
    cases = [
        ("http://A.Example.COM/en/x?q=/y#z", "a.example.com", "/en/x", "example.com/en/", BLOCK),
        ("https://m.www.example.com/en/", "m.www.example.com", "/en/", "www.example.com/en/", ALLOW),
        ("https://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("x://y.net/es/a://b", "y.net", "/es/a://b", "net/es/", BLOCK),
        ("http://example.com?en/", "example.com", "", None, None),
        ("http://example.com#", "example.com", "", None, None),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
        ("", "", "", None, None),
        ("http://é.com/" + "long/" * 20_000, "é.com", "/" + "long/" * 20_000, "com/", ALLOW),
    ]
    found = judged(spark, [c[0] for c in cases])
    assert len(found) == len(cases)
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in (ALLOW, BLOCK)


def test_models_tell_urls_without_a_rule_apart(spark):
    urls = [f"http://garden{i}.com/flower/{i}" for i in range(200)] + [f"http://casino{i}.net/es/win/{i}" for i in range(200)]
    urls += [f"http://garden{i}.org/flower/{i}" for i in range(50)] + [f"http://casino{i}.org/win/{i}" for i in range(50)]
    found = judged(spark, urls)
    assert all(found[i].verdict == ALLOW and found[i].rule is None for i in range(400, 450))
    assert all(found[i].verdict == BLOCK and found[i].rule is None for i in range(450, 500))


def test_bound_separates_the_kinds():
    assert best_bound([(-10, 0, 5), (0, 1, 4), (30, 6, 0), (40, 2, 0)]) == 15 / 200
    assert best_bound([(3, 5, 0)]) == best_bound([]) == 0


def test_repeated_rows_are_all_judged(spark):
    rows = [(1, "http://a.com/x", "h", None)] * 3 + [(1, "http://b.org/", "h", None), (None, None, "h", None), (None, None, "h", None)]
    found = judge_urls(spark.createDataFrame(rows, SCHEMA).repartition(2), RULES).collect()
    assert sorted(r.host for r in found) == ["", "", "a.com", "a.com", "a.com", "b.org"]


def test_no_pages(spark):
    assert judged(spark, []) == {}


def test_mean_ratio_matches_looking_up_each_triple(spark):
    ratios = {"012": 0.5, "VVV": -2.25, "0V0": 1e-3, "V01": 7.0}
    rows = [["012", "012", "VVV"], ["0V0", "V01", "111"], ["VVV"], []]
    found = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, t array<string>")
    scores = dict(found.select("i", mean_ratio(F.col("t"), ratios)).collect())
    assert scores == {i: sum(ratios.get(t, 0.0) for t in r) / len(r) if r else 0.0 for i, r in enumerate(rows)}
    assert spark.range(1).select(mean_ratio(F.lit(None).cast("array<string>"), ratios)).first()[0] == 0.0


def test_time_is_in_proportion_to_the_length_of_a_url(spark):
    start = time.monotonic()
    assert judged(spark, ["http://a.org/" + "long/" * 200_000, "http://b.com/x"])[0].host == "a.org"
    assert time.monotonic() - start < 60
