"""Tests for WARC revisit resolution. All records, including the corrupted ones, are synthetic test data."""

import random

from pyspark.sql import functions as F

from tests.helpers import create_df, collect_sorted_rows
from wardloom.llm.revisits import canonical_url, parse_records, resolve_revisits

PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
BINARY_PAYLOAD = b"\xff\xfe\r\n\r\n\x00\xc3" * 20_000


def build_warc_record(
    record_id, path, second, status, *headers, payload=b"", fields=()
):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + payload
    )
    warc_header = [
        "WARC/1.1",
        *(["WARC-Type: revisit", PROFILE] if status == 304 else ["warc-type:response"]),
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: <http://example.com/{path}>",
        f"WARC-Date: 2024-01-01T00:{second // 60:02}:{second % 60:02}Z",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_header, "", ""]).encode() + block + b"\r\n\r\n"


def parse_and_resolve(spark, records):
    parsed_df = parse_records(
        create_df(spark, "record binary", [(record,) for record in records])
    )
    return resolve_revisits(
        parsed_df.withColumns(
            dict.fromkeys(["identity", "role", "stored", "outcome"], F.lit(0))
        )
    )


def test_equivalent_urls_have_same_canonical_key(spark):
    expected = {
        " HTTPS://user@WWW.Example.COM.:443?b=2&utm_source=x&a=1#top": "example.com/?a=1&b=2",
        "http://example.com:80/Path/ ": "example.com/Path/",
        "http://example.com:443/?": "example.com:443/",
        **{
            f"http://h{path}": "h/~a"
            for path in [
                "/~a",
                "/%7Ea",
                "/%7e%61",
                "/x/../~a",
                "/./x/y/%2E%2e/../../~a",
            ]
        },
        "http://h/a%2fb%c3%a9%zz%25/..a//b/..?%71=%3d%": "h/a%2Fb%C3%A9%zz%25/..a//?q=%3D%",
        **dict.fromkeys(["dns:example.com", "http://", "", None]),
    }
    urls = create_df(spark, "url string", [(url,) for url in expected])
    assert dict(urls.select("url", canonical_url(F.col("url"))).collect()) == expected


def test_fields_match_by_full_name_case_insensitively_in_warc_header_only(spark):
    fields = [
        "X-WARC-Profile: no",
        "warc-PAYLOAD-digest:\tsha1:\r\n  A ",
        "WARC-Payload-Digest: B",
        "WARC-Truncated:",
    ]
    records = [
        (build_warc_record("a", "İ", 1, 200, fields=fields),),
        (build_warc_record("b", "", 1, 200, "WARC-Truncated: length"),),
    ]
    parsed_df = parse_records(create_df(spark, "record binary", records))
    assert collect_sorted_rows(
        parsed_df, "record_id", "url", "profile", "payload_digest", "is_truncated"
    ) == [
        ("a", "http://example.com/İ", None, "sha1: A", True),
        ("b", "http://example.com/", None, None, False),
    ]


def test_response_timestamp_tie_break_is_independent_of_input_order(spark):
    tied = [
        build_warc_record(
            "same", "page", 1, 200, f"X-Version: {n}", payload=b"%d" % (n // 2)
        )
        for n in range(6)
    ]
    records = [*tied, build_warc_record("again", "page", 2, 304)]
    (forward,), (backward,) = (
        parse_and_resolve(spark, records).collect(),
        parse_and_resolve(spark, records[::-1]).collect(),
    )
    assert (
        forward == backward
        and int(forward.payload) == int(forward.headers[0].value) // 2
    )


def test_cache_validators_determine_outcome_and_only_allowed_headers_are_merged(spark):
    strong = 'ETag: "a"'
    weak = 'etag: W/"a"'
    other = 'ETag: "b"'
    modified = "Last-Modified: Monday"
    cases = {
        "strong": ([strong], [strong], "resolved"),
        "weak": ([strong], [weak], "resolved"),
        "stronger": ([weak], [strong], "validator_mismatch"),
        "etag-first": ([strong, modified], [other, modified], "validator_mismatch"),
        "date": ([strong, modified], [modified], "resolved"),
        "other-date": ([modified], ["Last-Modified: Friday"], "validator_mismatch"),
        "one-sided": ([strong], [modified], "unverifiable"),
        "neither": ([], [], "resolved"),
    }
    records = [
        build_warc_record("old", name, 1, 200, *stored_headers)
        for name, (stored_headers, _, _) in cases.items()
    ]
    records += [
        build_warc_record(name, f"{name}#x", 2, 304, *revisit_headers)
        for name, (_, revisit_headers, _) in cases.items()
    ]
    stored_headers = [
        "Content-Length: 9",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Folded: one\r\n two",
        "X-Hop: kept",
    ]
    revisit_headers = [
        "content-length: 0",
        "SET-COOKIE: c",
        "Connection: close, X-Hop",
        "X-Hop: no",
        "Age: 1",
    ]
    records += [
        build_warc_record(
            "full", "merged", 1, 200, *stored_headers, payload=BINARY_PAYLOAD
        )
    ] * 2
    records += [build_warc_record("merged", "merged", 5, 304, *revisit_headers)] * 2
    records += [
        build_warc_record("error", "merged", 2, 503),
        build_warc_record("cut", "merged", 3, 200, payload=b"0123456789")[:-8],
        build_warc_record(
            "flagged", "merged", 4, 200, fields=["WARC-Truncated: length"]
        ),
        build_warc_record("simultaneous", "merged", 1, 304),
        build_warc_record(
            "old", "digest", 1, 200, strong, fields=["WARC-Payload-Digest: sha1:A"]
        ),
        build_warc_record(
            "digest", "digest", 2, 304, strong, fields=["WARC-Payload-Digest: sha1:B"]
        ),
        build_warc_record("undated", "merged", 9999, 304),
        *[
            None,
            b"",
            b"\xff not a record",
            b"WARC/1.1\r\nContent-Length: -2147483648\r\n\r\nHTTP/1.1 200 OK",
        ],
    ]
    rows = parse_and_resolve(spark, records).collect()
    expected = {name: outcome for name, (_, _, outcome) in cases.items()}
    expected |= {
        "merged": "resolved",
        "simultaneous": "no_earlier_response",
        "undated": "malformed",
    }
    assert {row.record_id: row.outcome for row in rows} == expected | {
        "digest": "validator_mismatch"
    }
    assert all(
        (row.payload is None) == (row.headers is None) == (row.outcome != "resolved")
        for row in rows
    )
    expected_headers = [
        ("Content-Length", "9"),
        ("X-Folded", "one two"),
        ("X-Hop", "kept"),
        ("SET-COOKIE", "c"),
        ("Age", "1"),
    ]
    merged = [
        (row.response_id, row.headers, row.payload)
        for row in rows
        if row.record_id == "merged"
    ]
    assert merged == [("full", expected_headers, BINARY_PAYLOAD)] * 2


def test_skewed_url_resolves_to_latest_preceding_response(spark, as_if_huge):
    rng = random.Random(0)
    captures = [
        (rng.choice("aaab"), second, rng.choices([200, 304], [1, 30])[0])
        for second in range(300)
    ]
    records = [
        build_warc_record(second, path, second, status, payload=b"%d" % second)
        for path, second, status in captures
    ]
    latest_payloads, expected = {}, {}
    for path, second, status in captures:
        if status == 200:
            latest_payloads[path] = b"%d" % second
        else:
            expected[str(second)] = latest_payloads.get(path)
    assert collect_sorted_rows(
        parse_and_resolve(spark, rng.sample(records, 300)), "record_id", "payload"
    ) == sorted(expected.items())


def test_empty_input_returns_no_rows(spark):
    assert parse_and_resolve(spark, []).count() == 0
