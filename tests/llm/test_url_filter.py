import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from casemill.llm import jobs
from casemill.llm.link_graph import personalized_pagerank
from casemill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    build_rule_table,
)
from tests.llm.corpora import row_multiset
from tests.support import write_input_tables, collect_sorted_tuples

# All URLs and pages in this module are synthetic.
URLS = [
    "https://a.example.com/en/1?x=/fr/",
    "HTTP://WWW.Example.COM/en/2#top",
    "https://deep.www.example.com/en/",
    "https://www.example.com/EN/",
    "https://badexample.com/en/",
    "https://example.com/en",
    "https://example.com",
    "https://example.com?next=/en/",
    "https://example.com:8080/en/",
    "https://example.com./en/",
    "ftp://NET/es/ü 😀\n",
    "https://ÉX.net/fr/a://b/c",
    "https://x.net/de/",
    "https://" + "a." * 20_000 + "net/es/" + "b/" * 20_000,
    "file:///es/",
    "example.com/en/",
    "",
    None,
]


def reference_match_url(url, rules=jobs.URL_RULES):
    """Return ``(host, path, rule, verdict)``; the last two are None if no rule matches."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matches = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    best = max(
        matches,
        key=lambda r: (len(r.host + r.path), r.verdict, len(r.host)),
        default=None,
    )
    return host, path, best and best.host + best.path, best and best.verdict


def solve_stationary_scores(edges, seeds, damping=0.85):
    """Compute personalized PageRank scores by solving the linear system directly."""
    hosts = sorted({*seeds, *(host for edge in edges for host in edge)})
    restart = np.isin(hosts, list(seeds)) / len(set(seeds))
    adjacency = np.array(
        [[(a, b) in edges and a != b for a in hosts] for b in hosts], float
    )
    transitions = np.where(
        adjacency.any(axis=0),
        adjacency / np.maximum(adjacency.sum(axis=0), 1),
        restart[:, None],
    )
    scores = np.linalg.solve(
        np.eye(len(hosts)) - damping * transitions, (1 - damping) * restart
    )
    return {host: x * len(set(seeds)) for host, x in zip(hosts, scores) if x > 1e-15}


def make_pages(spark, rows):
    extra_columns = (
        "host path targets verdict rule domain prefix trust score source".split()
    )
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def test_applies_longest_matching_rule_to_edge_case_urls(spark, either_size):
    extra_rules = [
        UrlRule(ALLOW, "x.net"),
        UrlRule(BLOCK, "net", "/d"),
        UrlRule(ALLOW, "net", "/es/"),
    ]
    rules = [*jobs.URL_RULES, *extra_rules, extra_rules[0]]
    rows = [(n, url, None) for n, url in enumerate(URLS)] + [(None, URLS[0], "")] * 2
    result = classify_urls(
        make_pages(spark, rows), build_rule_table(spark, rules), min_distrust=2
    )
    expected = [(page_id, *reference_match_url(url, rules)) for page_id, url, _ in rows]
    assert row_multiset(
        result, "page_id", "host", "path", "rule", "verdict"
    ) == Counter((*row[:4], row[4] or ALLOW) for row in expected)


def test_pagerank_matches_direct_solution_on_graph_with_hub(spark, as_if_large):
    rng = Random(1)
    hosts = [f"h{n}" for n in range(40)]
    edges = [tuple(rng.choices(hosts, k=2)) for _ in range(70)] + [
        ("h0", b) for b in hosts[9:]
    ]
    seeds = ["h0", "h1", "h1", "alone"]
    result = personalized_pagerank(
        spark.createDataFrame(
            [*edges, *edges[:5], ("h1", None)], "source string, target string"
        ),
        spark.createDataFrame(zip([*seeds, None]), "host string"),
        damping=0.5,
        tolerance=1e-6,
    )
    assert dict(collect_sorted_tuples(result)) == pytest.approx(
        solve_stationary_scores(edges, seeds, 0.5), abs=3e-6
    )


def test_unmatched_hosts_are_classified_by_link_graph(spark):
    def make_links(*hosts):
        return "".join(f'<a href="https://{host}/page">' for host in hosts)

    html_by_host = {
        "good.com": make_links("news.org", "victim.org"),
        "bad.net": make_links("victim.org"),
        "farm.org": "<a " * 50_000
        + "<A class=x\nHREF = //BAD.net>"
        + make_links("farm.org"),
        "feeder.org": make_links("farm.org"),
        "news.org": make_links("good.com", "farm.org"),
        "victim.org": '<a href="/bad.net">',
        "careful.org": f"<!-- {make_links('bad.net')} --><script>'{make_links('bad.net')}'</script>"
        '<a href="//bad.net" rel="ugc nofollow"><a data-href="//bad.net"><abbr href="//bad.net">',
    }
    rows = [
        (n, f"http://{host}/es/", html)
        for n, (host, html) in enumerate(html_by_host.items())
    ]
    rows += [
        (7, "http://bad.net/fr/", ""),
        (8, "http://bad.net/en/", ""),
        (9, None, make_links("bad.net")),
    ]
    result = classify_urls(
        make_pages(spark, rows), build_rule_table(spark, jobs.URL_RULES), 0.01, 0.5
    ).toArrow()
    assert [row[0] for row in collect_sorted_tuples(result) if row[4] == BLOCK] == [
        1,
        2,
        3,
        7,
        8,
    ]

    edges = {("good.com", "victim.org"), ("bad.net", "victim.org")}
    edges |= {
        ("good.com", "news.org"),
        ("news.org", "good.com"),
        ("farm.org", "bad.net"),
    }
    edges |= {("feeder.org", "farm.org"), ("news.org", "farm.org")}
    expected = {
        "trust": solve_stationary_scores(edges, ["good.com"], 0.5),
        "distrust": solve_stationary_scores(
            {(b, a) for a, b in edges}, ["bad.net"], 0.5
        ),
    }
    for column, scores in expected.items():
        nonzero_scores = {
            host: score
            for host, score in collect_sorted_tuples(result.select(["host", column]))
            if score
        }
        assert nonzero_scores == pytest.approx(scores, abs=1e-4)


def test_loads_and_validates_rule_table(spark, tmp_path):
    rules = {"verdict": [BLOCK, ALLOW], "host": ["X.com", None], "path": [None, "/"]}
    data_dir = write_input_tables(
        tmp_path, pages=[(1, "a://x.com", None)], url_rules=pa.table(rules)
    )
    assert collect_sorted_tuples(jobs.url_verdicts(spark, data_dir)) == [
        (1, "x.com", "", "x.com", BLOCK, 0, 1)
    ]
    write_input_tables(
        tmp_path,
        url_rules=pa.table({"verdict": ["deny"], "host": ["y"], "path": ["/"]}),
    )
    with pytest.raises(Exception, match="allow or block"):
        jobs.url_verdicts(spark, data_dir)


def test_empty_pages_and_empty_rules(spark):
    assert classify_urls(
        make_pages(spark, []), build_rule_table(spark, jobs.URL_RULES)
    ).isEmpty()
    result = classify_urls(
        make_pages(spark, [(1, URLS[0], "<a href=//b>")]), build_rule_table(spark, [])
    )
    assert collect_sorted_tuples(result.select("rule", "verdict")) == [(None, ALLOW)]
