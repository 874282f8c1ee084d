import datetime as dt
import random
from urllib.parse import urlsplit

from dwellmark.llm.url_lists import ACTIONS, apply_url_rules, build_validity_intervals
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, collect_sorted_rows


def make_entries_df(spark, rows):
    schema = "pattern string, action string, category string, listed_at long, expires_at long"
    return spark.createDataFrame(rows, schema)


def make_captures_df(spark, rows, time_type="long"):
    return spark.createDataFrame(rows, f"url string, fetched_at {time_type}")


def expected_verdict_from_log(url, fetched_at, rule_log):
    url_parts, latest_rules = urlsplit(url), {}
    for entry in sorted(
        rule_log,
        key=lambda entry: (
            entry[3],
            ACTIONS.index(entry[1]),
            entry[4] or 2**62,
            entry[2],
        ),
    ):
        host, slash, path = entry[0].partition("/")
        matches_url = f".{url_parts.hostname}".endswith(
            f".{host}"
        ) and f"{url_parts.path}/".startswith(f"{slash}{path}/")
        if matches_url and entry[3] <= fetched_at:
            latest_rules[len(host), len(path)] = entry
    active_rules = [
        entry
        for _, entry in sorted(latest_rules.items())
        if entry[1] != "remove" and fetched_at < (entry[4] or 2**62)
    ]
    return (
        (*active_rules[-1][:3], active_rules[-1][1] != "block")
        if active_rules
        else (None, None, None, True)
    )


def test_validity_intervals_end_at_next_entry_or_expiry(spark):
    rule_log = [
        ("*.Example.org", "block", "spam", 10, None),
        ("example.org.", "remove", None, 20, None),
        ("example.org", "allow", "vetted", 10**6, None),
        ("example.org", "BLOCK", "malware", 10**6, 10**6 + 5),
        ("https://example.org/docs/", "allow", None, 15, None),
        ("example.org/old", "block", "spam", 30, 30),
        (None, "block", "x", 1, None),
        ("", "block", "x", 1, None),
        ("a.b", "?", "x", 1, None),
        ("a.b", None, "x", 1, None),
        ("a.b", "block", "x", None, None),
    ]
    intervals_df = build_validity_intervals(make_entries_df(spark, rule_log + rule_log))
    expected = [
        ("example.org", "block", "spam", 10, 20),
        ("example.org", "block", "malware", 10**6, 10**6 + 5),
        ("example.org/docs", "allow", None, 15, None),
    ]
    assert_rows(
        intervals_df.selectExpr(
            *intervals_df.columns[:3], "bigint(valid_from)", "bigint(valid_to)"
        ),
        expected,
    )


def test_results_match_rule_log_replay_as_of_fetch_time(spark):
    hosts = ["a.org", "www.a.org", "x.www.a.org", "ba.org", "org"]
    paths = ["", "/en", "/en/1", "/eng"]
    rng = random.Random(4)
    timestamps = [
        rng.choice((-1, 1, 1)) * rng.randrange(1, 10**digits)
        for digits in range(1, 11)
        for _ in range(12)
    ]
    rule_log = [
        (
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            rng.choice("pq"),
            *rng.sample([*timestamps], 2),
        )
        for _ in range(600)
    ]
    rule_log = [
        entry if i % 3 else (*entry[:4], None) for i, entry in enumerate(rule_log)
    ]
    rows = [
        (
            f"https://{rng.choice(hosts)}{rng.choice(paths)}?q=/en",
            rng.choice(timestamps) + rng.choice((-1, 0, 1)),
        )
        for _ in range(1500)
    ]
    result = apply_url_rules(
        make_captures_df(spark, rows), make_entries_df(spark, rule_log)
    )
    assert_rows(
        result.drop("valid_from"),
        [(*row, *expected_verdict_from_log(*row, rule_log)) for row in rows],
    )


def test_preserves_rows_and_columns_for_edge_case_captures(spark):
    rules_df = make_entries_df(
        spark,
        [("bad.org", "block", "spam", 0, None), ("[::1]", "block", "local", 0, None)],
    )
    # Synthetic URLs with fake credentials and obfuscated hosts.
    blocked_urls = [
        "HTTP://user:pw@WWW.Bad.ORG.:8080/x",
        " bad.org ",
        "//bad.org#a",
        "http://bad.org\\@good.org",
        "http://[::1]:80/",
        "http://" + "a." * 50_000 + "bad.org" + "/b" * 50_000,
        *["http://bad.org/"] * 500,
    ]
    allowed_urls = [
        None,
        "",
        "not a url",
        "http://notbad.org",
        "http://bad.org@good.org",
        "http://good.org/bad.org?bad.org",
    ]
    expected = [
        (url, 5, url in allowed_urls) for url in blocked_urls + allowed_urls
    ] + [("bad.org", None, True), ("bad.org", -1, True)]
    captures_df = with_conflicting_columns(
        make_captures_df(spark, [row[:2] for row in expected])
    )
    result = apply_url_rules(captures_df, rules_df)
    assert result.columns == [*captures_df.columns, "valid_from"]
    assert_rows(
        result,
        [(*row, "mine", "mine") for row in expected],
        "url",
        "fetched_at",
        "kept",
        "capture",
        "salt",
    )


def test_timestamp_ntz_is_treated_as_utc_with_microsecond_precision(spark):
    noon = dt.datetime(1970, 1, 1, 12)
    microsecond = dt.timedelta(microseconds=1)
    captures_df = make_captures_df(
        spark,
        [("bad.org/early", noon - microsecond), ("bad.org/on-time", noon)],
        "timestamp_ntz",
    )
    result = apply_url_rules(
        captures_df,
        make_entries_df(spark, [("bad.org", "block", None, 43_200, None)]).drop(
            "expires_at"
        ),
    )
    assert_rows(
        result, [("bad.org/early", True), ("bad.org/on-time", False)], "url", "kept"
    )


def test_long_rule_history_for_one_host_avoids_join_explosion(spark):
    action_expr = "if(id % 2 = 0, 'block', 'remove') AS action"
    rule_exprs = (
        "'a.org' AS pattern",
        action_expr,
        "'x' AS category",
        "id * 60 AS listed_at",
    )
    captures_df = spark.range(100_000).selectExpr(
        "'http://a.org/' AS url", "id * 60 + 1 AS fetched_at"
    )
    result = apply_url_rules(captures_df, spark.range(100_000).selectExpr(*rule_exprs))
    assert_rows(
        result.groupBy("kept", result.fetched_at % 120).count(),
        [(False, 1, 50_000), (True, 61, 50_000)],
    )


def test_empty_rules_keep_all_rows_and_empty_captures_return_no_rows(spark):
    assert_rows(
        apply_url_rules(
            make_captures_df(spark, [("a.org", 1)]), make_entries_df(spark, [])
        ),
        [(True,)],
        "kept",
    )
    assert (
        collect_sorted_rows(
            apply_url_rules(
                make_captures_df(spark, []),
                make_entries_df(spark, [("a.org", "block", "x", 0, None)]),
            )
        )
        == []
    )
