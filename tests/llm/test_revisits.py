"""Test resolution of server-not-modified WARC revisit records. All records are synthetic."""

import random

from pyspark.sql import functions as F

from tests.helpers import collect_row_counts, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tiergate.llm.revisits import resolve_revisits
from tiergate.llm.warc import canonical_url, parse_records

URL = "http://example.com/a"
REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit"


def record(record_type, name, minute, status, headers=(), body=b"", url=URL, extra=()):
    block = "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + body
    lines = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {name}",
        f"Content-Length: {len(block)}",
        *extra,
    ]
    lines += [f"WARC-Target-URI: {url}"] if url else []
    lines += (
        [f"WARC-Date: 2026-03-08T07:{minute:02d}:00Z"] if minute is not None else []
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def response(name, minute, *headers, status=200, **options):
    return record(
        "response", name, minute, status, headers, **{"body": name.encode()} | options
    )


def revisit(name, minute, *headers, profile="server-not-modified", extra=(), **options):
    extra = (f"WARC-Profile: {REVISIT_PROFILE_PREFIX}/{profile}", *extra)
    return record("revisit", name, minute, 304, headers, extra=extra, **options)


def parse_raw_records(spark, records):
    return parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record binary")
    )


def collect_revisit_outcomes(spark, *records):
    resolved_df = resolve_revisits(parse_raw_records(spark, records))
    return sorted(
        collect_rows(resolved_df, "record_id", "original_id", "outcome", "payload")
    )


def test_canonical_url_normalizes_and_is_idempotent(spark):
    expected = {
        "HTTP://Example.COM:80": "http://example.com/",
        "<https://example.com.:443/A/b/#top>": "https://example.com/A/b/",
        "https://example.com:80/x": "https://example.com:80/x",
        "http://u:P@[::1]:8080/a/./b/../c/..": "http://u:P@[::1]:8080/a/",
        "http://example.com/../%7eme/%2f%41%zz": "http://example.com/~me/%2FA%zz",
        "http://example.com/?b=2&utm_source=x&&a=1&gclid": "http://example.com/?a=1&b=2",
        "http://www.example.com//a?utm_medium=m": "http://www.example.com//a",
        " dns:example.com ": "dns:example.com",
        " ": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    normalized = canonical_url(F.col("url"))
    actual = collect_rows(
        urls_df.select(
            "url", normalized.alias("once"), canonical_url(normalized).alias("twice")
        )
    )
    assert actual == [
        (url, canonical, canonical) for url, canonical in expected.items()
    ]


def test_parses_records_as_bytes_and_returns_nulls_when_malformed(spark):
    body = b"\xff\r\n\r\n\x00"
    records = [
        response("r", 0, "X-Note: é:", "\tfolded", "X-Note:2", body=body),
        b"WARC/1.0\nWARC-Type: Resource\nWARC-Date: soon\nContent-Length: x\n\nplain",
        b"\xfe no record",
        None,
    ]
    actual = collect_rows(
        parse_raw_records(spark, records),
        "record_type",
        "http_status",
        "http_headers",
        "payload",
    )
    expected_headers = [
        {"name": "x-note", "value": "é: folded"},
        {"name": "x-note", "value": "2"},
    ]
    assert actual == [
        ("response", 200, expected_headers, body),
        ("resource", None, [], b"plain"),
        (None, None, [], b"\xfe no record"),
        (None, None, [], None),
    ]


def test_resolves_to_latest_prior_complete_response(spark):
    assert collect_revisit_outcomes(
        spark,
        revisit("before any", 0),
        response("old", 1),
        *(response(name, 2) for name in ("tie a", "tie b")),
        response("error", 3, status=503),
        response("cut", 4, extra=["WARC-Truncated: length"]),
        response("elsewhere", 4, url=f"{URL}/"),
        revisit("respelled", 5, url="HTTP://EXAMPLE.com:80/a?utm_source=feed#top"),
        revisit("same payload", 5, profile="identical-payload-digest"),
        response("same time", 5),
    ) == [
        ("before any", None, "no_original", None),
        ("respelled", "tie b", "unvalidated", b"tie b"),
    ]


def test_validates_etag_last_modified_and_payload_digest(spark):
    monday, friday = (
        f"Last-Modified: {day}" for day in ("Mon, 02 Mar 2026", "Fri, 06 Mar 2026")
    )
    cases = [
        (['ETag: "1"'], ['etag: "1"'], "validated"),
        (['ETag: "1"'], ['ETag: W/"1"'], "validated"),
        (['ETag: W/"1"'], ['ETag: W/"1"'], "validated"),
        (['ETag: W/"1"'], ['ETag: "1"'], "etag_mismatch"),
        (['ETag: "1"', monday], ['ETag: "2"', monday], "etag_mismatch"),
        (['ETag: "1"', monday], ['ETag: "1"', friday], "validated"),
        (['ETag: "1"', monday], [monday], "validated"),
        ([monday], [friday], "last_modified_mismatch"),
        ([monday], ['ETag: "1"'], "unvalidated"),
    ]
    records = [
        make_record(str(i), minute, *headers, url=f"{URL}/{i}")
        for i, (original_headers, revisit_headers, _) in enumerate(cases)
        for make_record, minute, headers in (
            (response, 1, original_headers),
            (revisit, 2, revisit_headers),
        )
    ]
    records += [
        response("9", 1, extra=["WARC-Payload-Digest: sha1:AAAA"]),
        revisit("9", 2, extra=["WARC-Payload-Digest: sha1:BBBB"]),
    ]
    actual = collect_revisit_outcomes(spark, *records)
    assert [row[2] for row in actual] == [
        *(case[2] for case in cases),
        "digest_mismatch",
    ]
    assert all(
        (payload is None) == ("mismatch" in outcome)
        for _, _, outcome, payload in actual
    )


def test_only_permitted_headers_are_updated(spark):
    original_headers = [
        "Content-Type: text/html",
        "Cache-Control: a",
        "Cache-Control: b",
        "Vary: x",
    ]
    revisit_headers = [
        "Content-Type: text/plain",
        "Content-Length: 0",
        "CACHE-CONTROL: c",
        "Age: 3",
    ]
    resolved_df = resolve_revisits(
        parse_raw_records(
            spark,
            [response("r", 1, *original_headers), revisit("v", 2, *revisit_headers)],
        )
    )
    assert list(map(tuple, resolved_df.first().http_headers)) == [
        ("content-type", "text/html"),
        ("vary", "x"),
        ("cache-control", "c"),
        ("age", "3"),
    ]


def test_handles_nulls_duplicates_and_empty_or_large_payloads(spark):
    large_payload = b"x" * 3_000_000
    assert collect_revisit_outcomes(
        spark,
        *[response("long", 1, body=large_payload), revisit("twice", 2)] * 2,
        response("empty", 3, body=b""),
        revisit("of empty", 4),
        response("no url", 1, url=None),
        revisit("no url", 2, url=None),
        response("no time", None, url=f"{URL}2"),
        revisit("after no time", 2, url=f"{URL}2"),
        revisit("no time", None),
        None,
    ) == [
        ("after no time", None, "no_original", None),
        ("no time", None, "no_original", None),
        ("no url", None, "no_original", None),
        ("of empty", "empty", "unvalidated", b""),
        *[("twice", "long", "unvalidated", large_payload)] * 2,
    ]


def test_resolution_matches_brute_force_with_skewed_urls(spark, either_size):
    rng = random.Random(1)
    captures = [
        (
            rng.random() < 0.1,
            f"{URL}{max(0, rng.randint(-10, 10))}",
            rng.randrange(60),
            f"{n:03d}",
        )
        for n in range(400)
    ]
    records = [
        (response if is_response else revisit)(n, ts, url=url)
        for is_response, url, ts, n in captures
    ]

    def find_original_payload(url, minute):
        prior_responses = [
            (ts, n)
            for is_response, capture_url, ts, n in captures
            if is_response and capture_url == url and ts < minute
        ]
        return max(prior_responses)[1].encode() if prior_responses else None

    resolved_df = resolve_revisits(
        with_conflicting_columns(parse_raw_records(spark, records))
    )
    expected = {
        (name, find_original_payload(url, ts)): 1
        for is_response, url, ts, name in captures
        if not is_response
    }
    assert collect_row_counts(resolved_df, "record_id", "payload") == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_revisit_outcomes(spark) == []
