"""Test URL rules against reference SQL, and host reputation on synthetic sites with known rates."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm import queries
from foldwise.llm.urls import (
    SHARED_HOSTS,
    HostReputation,
    _extract_host_levels,
    beta_lower_bound,
    classify_urls,
)
from foldwise.session import create_local_dataframe
from tests.helpers import read_pandas, collect_rows, to_pandas
from tests.llm.texts import save_and_reload, with_conflicting_columns


def _make_host_outcomes(spark, counts: dict[str, tuple[int, int]]):
    """Build labelled URLs from (bad, total) page counts per host, plus a few invalid rows."""
    rows = [
        (f"http://{host}/{n}", n < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for n in range(n_pages)
    ]
    invalid_rows = [(None, True), ("no scheme", True), ("http://unlabelled.org/", None)]
    return with_conflicting_columns(
        create_local_dataframe(spark, rows + invalid_rows, "url string, bad boolean")
    )


def _judged(spark, reputation, urls, rules=()) -> list:
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, enumerate(urls), "page_id int, url string")
    )
    return classify_urls(pages_df, reputation, rules).orderBy("page_id").collect()


def test_sample_page_verdicts_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.register("pages", read_pandas(folder, "pages"))
        expected = connection.sql(
            f"{queries.URL_RULE_MATCHES_SQL} ORDER BY page_id"
        ).df()
    actual = to_pandas(queries.url_verdicts(spark, folder), "page_id")
    rule_matches = actual[expected.columns].assign(
        verdict=actual.verdict.where(actual.rule.notna(), None)
    )
    assert rule_matches.values.tolist() == expected.values.tolist()
    assert (
        actual.bad_rate.between(0.05, 0.6).all()
        and actual.verdict.isin(["allow", "block"]).all()
    )


def test_parses_urls_and_applies_longest_rule_without_reputation_data(spark):
    cases = [
        (
            "X://WWW.Example.com/en/a?b",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "x://awww.example.com/en/#/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("x://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("x://a.com?u=y://b.net/es/", "a.com", "", None, "allow"),
        ("x://É.net/ES/", "É.net", "/ES/", None, "allow"),
        (
            f"://net/fr/\n{'a' * 10**5}",
            "net",
            f"/fr/\n{'a' * 10**5}",
            "net/fr/",
            "block",
        ),
        ("a.net/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    reputation = HostReputation.fit(_make_host_outcomes(spark, {}))
    actual = _judged(spark, reputation, [url for url, *_ in cases], queries.URL_RULES)
    assert [row[1:5] for row in actual] == [case[1:] for case in cases]
    assert _judged(spark, reputation, []) == []


def test_host_rates_shrink_toward_and_fall_back_to_parent_domain(
    spark, either_join, tmp_path
):
    counts = {f"h{n}.site{n % 20}.org": (n % 3, 30) for n in range(60)}
    counts |= {f"h{n}.spam.org": (27, 30) for n in range(60)}
    counts |= {f"www.shop{n}.junk": (9, 10) for n in range(30)}
    counts |= {"unlucky.site1.org": (1, 1), "hacked.site2.org": (900, 1000)}
    counts |= {"ok.spam.org": (0, 900)}
    expected = {
        "unlucky.site1.org": "allow",
        "hacked.site2.org": "block",
        "me@hacked.site2.org.:8080": "block",
        "new.site2.org": "allow",
        "new.spam.org": "block",
        "ok.spam.org": "allow",
        "new.unknown.junk": "block",
        "new.unknown.org": "allow",
        "new.unknown.test": "allow",
    }
    reputation = save_and_reload(
        HostReputation.fit(_make_host_outcomes(spark, counts)), tmp_path
    )
    actual = _judged(spark, reputation, [f"https://{host}/" for host in expected])
    assert {row.host: row.verdict for row in actual} == expected
    assert actual[0].bad_rate < 0.5


def test_fit_recovers_prior_and_outperforms_raw_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 8, 800)
    page_counts = rng.integers(1, 25, 800)
    hosts = [f"h{n}.site.org" for n in range(800)]
    bad_counts = rng.binomial(page_counts, true_rates)
    reputation = HostReputation.fit(
        _make_host_outcomes(
            spark, dict(zip(hosts, zip(bad_counts.tolist(), page_counts)))
        )
    )
    assert reputation.dispersions["site"] == pytest.approx(1 / 11, rel=0.2)
    actual = _judged(spark, reputation, [f"http://{host}" for host in hosts])
    posterior_means, lower_bounds = np.array([row[-2:] for row in actual]).T
    assert ((posterior_means - true_rates) ** 2).mean() < 0.5 * (
        (bad_counts / page_counts - true_rates) ** 2
    ).mean()
    assert (true_rates >= lower_bounds).mean() == pytest.approx(0.95, abs=0.03)


def test_beta_lower_bound_approximates_sampled_quantile(spark):
    shapes = [
        (a, b) for a in (0.01, 0.5, 1.0, 4.0, 50.0, 1e6) for b in (0.5, 1.0, 9.0, 1e5)
    ]
    df = create_local_dataframe(spark, shapes, "a double, b double")
    actual = [
        bound
        for (bound,) in collect_rows(df.select(beta_lower_bound(df.a, df.b, 0.95)))
    ]
    samples = (np.random.default_rng(0).beta(a, b, 100_000) for a, b in shapes)
    np.testing.assert_allclose(
        actual, [np.quantile(sample, 0.05) for sample in samples], atol=0.02
    )


def test_extracts_suffix_and_registered_domain(spark):
    expected = {
        "a.b.example.com": ("com", "example.com"),
        "www.shop.co.uk": ("co.uk", "shop.co.uk"),
        "docs.me.github.io": ("github.io", "me.github.io"),
        "10.0.0.1:80": ("ip", "10.0.0.1"),
        "localhost": ("localhost", "localhost"),
    }
    hosts_df = create_local_dataframe(spark, zip(expected), "host string")
    domains_df = hosts_df.select(
        *_extract_host_levels(F.col("host"), SHARED_HOSTS)
    ).drop("site")
    assert collect_rows(domains_df) == list(expected.values())
