"""Resolve "not modified" revisit records in a web archive to their original responses.

When a server returns 304, a crawler stores a ``revisit`` record with headers but no payload (WARC 1.1, section 6.7.3).
The payload comes from the latest earlier complete response for the URL, provided the validators match, and its
headers are updated following the HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.operators.joins import Salting
from wardloom.operators.temporal import asof_join
from wardloom.sources.scratch import materialize

# Hop-by-hop headers, and headers that describe the stored payload. A 304 updates neither.
HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "digest",
)
_TRACKING_PARAMETER = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"
_ESCAPE = "%[0-9A-Fa-f]{2}"
_URL_PARTS = (
    r"(?is)^\s*(https?)://(?:[^/?#]*@)?([^/?#\s]+)([^?#]*?)(?:\?([^#]*?))?(?:#.*|\s*)$"
)
# Rows with headers or payloads are wide, so skewed URLs are split into smaller slices than usual.
_SLICE_ROWS = 1000
_BLANK_LINE = "\r\n\r\n"


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the uncompressed WARC record in each row's binary ``record`` column.

    Returns the WARC fields ``record_id``, ``warc_type``, ``url``, ``date``, ``profile``, ``payload_digest`` and
    ``is_truncated``, plus the HTTP ``status``, ``headers`` (an array of name/value structs) and ``payload``. A record
    shorter than its declared length is flagged as truncated. Missing or malformed fields are null, as are all parsed
    fields of a null or empty record. There is no record size limit, duplicates are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    # Casting the bytes to string locates the blank-line separators without decoding the payload.
    warc_header, all_headers = (
        F.substring_index(F.col("record").cast("string"), _BLANK_LINE, count)
        for count in (1, 2)
    )
    headers_df = raw_df.select(
        "record",
        _unfold_headers(F.make_valid_utf8(warc_header)).alias("warc_head"),
        (F.octet_length(warc_header) + len(_BLANK_LINE)).alias("block_at"),
        (F.octet_length(all_headers) + len(_BLANK_LINE)).alias("payload_at"),
    ).selectExpr(
        "*",
        "make_valid_utf8(string(substring(record, block_at + 1, payload_at - block_at))) AS http_head",
    )
    header = F.col("warc_head")
    record_size = F.octet_length("record")
    content_length = _extract_header_value(header, "content-length").try_cast("int")
    block_end = F.when(content_length >= 0, F.try_add(content_length, "block_at"))
    status = F.regexp_extract("http_head", r"^HTTP/[0-9.]+ ([0-9]{3})\b", 1).try_cast(
        "int"
    )
    payload = F.substring(
        "record", F.col("payload_at") + 1, block_end - F.col("payload_at")
    )
    return headers_df.select(
        _extract_header_value(header, "warc-record-id").alias("record_id"),
        _extract_header_value(header, "warc-type").alias("warc_type"),
        F.btrim(_extract_header_value(header, "warc-target-uri"), F.lit("<>")).alias(
            "url"
        ),
        _extract_header_value(header, "warc-date").try_cast("timestamp").alias("date"),
        _extract_header_value(header, "warc-profile").alias("profile"),
        _extract_header_value(header, "warc-payload-digest").alias("payload_digest"),
        (
            _extract_header_value(header, "warc-truncated").isNotNull()
            | ~(block_end <= record_size).eqNullSafe(True)
        ).alias("is_truncated"),
        status.alias("status"),
        F.when(status.isNotNull(), _parse_headers(F.col("http_head"))).alias("headers"),
        F.when(status.isNotNull(), payload).alias("payload"),
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical archive key for an HTTP or HTTPS URL, or null for any other value.

    Strips the scheme, user info, ``www.``, default port, fragment and tracking parameters. Lowercases the host,
    defaults an empty path to ``/``, sorts the remaining parameters, and normalizes percent-encoding and dot segments.
    """
    scheme, authority, path, query = (
        F.regexp_extract(url, _URL_PARTS, group) for group in range(1, 5)
    )
    is_normalized = ~url.contains("%") & ~url.contains("/.")
    path = (
        F.when(~is_normalized, _remove_dot_segments(_normalize_percent_encoding(path)))
        .when(path == "", "/")
        .otherwise(path)
    )
    query = F.when(is_normalized, query).otherwise(_normalize_percent_encoding(query))
    strip_pattern = F.when(F.lower(scheme) == "https", r"^www\.|\.?(:443)?$").otherwise(
        r"^www\.|\.?(:80)?$"
    )
    host = F.nullif(
        F.regexp_replace(F.lower(authority), strip_pattern, F.lit("")), F.lit("")
    )
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    query = F.concat(
        F.lit("?"), F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    )
    return F.concat(host, path, F.ifnull(query, F.lit("")))


def _normalize_percent_encoding(url_part: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes (RFC 3986, section 6.2.2)."""

    def normalize_escape(token: Column) -> Column:
        decoded = F.unhex(token.substr(2, 2)).cast("string")
        escape = F.when(decoded.rlike(r"[\w.~-]"), decoded).otherwise(
            F.upper(token.substr(1, 3))
        )
        return F.when(
            token.rlike(f"^{_ESCAPE}"), F.concat(escape, F.substr(token, F.lit(4)))
        ).otherwise(token)

    return F.array_join(
        F.transform(F.split(url_part, f"(?={_ESCAPE})"), normalize_escape), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*+\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    relative_path = F.regexp_replace(
        F.substr(path, F.lit(2)), r"(?<![^/])\.\.?\z", "$0/"
    )
    return F.aggregate(F.split(relative_path, "/"), F.lit(""), apply_segment)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit in ``records_df``, which has the output schema of ``parse_records``.

    Returns one row per revisit with its ``record_id``, ``url``, ``canonical_url``, ``date`` and ``outcome``, plus the
    ``response_id`` and ``response_date`` of the latest strictly earlier, complete 200 response. The outcome is one of:

    - ``resolved``: the only outcome that populates ``headers`` (merged) and ``payload`` (from that response).
    - ``validator_mismatch``: the payload digests or ETags differ, falling back to Last-Modified if an ETag is missing.
    - ``unverifiable``: validators exist, but the records have none in common. Two records with no validators match.
    - ``no_earlier_response``, or ``malformed`` if the revisit has a null date or no valid HTTP(S) URL.

    Responses with a null URL, date or payload are skipped. Ties on date are broken by a hash of the record.
    Duplicate revisits are preserved, responses are deduplicated, and empty input produces empty output.
    """
    warc_type = F.lower("warc_type")
    is_not_modified = F.coalesce(
        F.col("profile").endswith("/server-not-modified"), F.col("status") == 304
    )
    is_complete = ~F.col("is_truncated").eqNullSafe(True) & F.isnotnull("payload")
    role = F.when((warc_type == "revisit") & is_not_modified, warc_type).when(
        (warc_type == "response") & is_complete, warc_type
    )
    # The as-of join shuffles only headers. Payloads are joined back later, on a key that avoids reparsing the headers.
    record_key = F.concat_ws(" ", "record_id", F.xxhash64("url", "date", "payload"))
    key_cols = (
        role.alias("role"),
        record_key.alias("identity"),
        canonical_url(F.col("url")).alias("canonical_url"),
    )
    index_df = materialize(
        records_df.select(
            "record_id", "url", "date", "status", "headers", "payload_digest", *key_cols
        )
    )
    index_df = index_df.withColumn(
        "digest", F.xxhash64("identity", "headers", "payload_digest")
    )
    stored_response = F.struct(
        "identity", "record_id", "date", "headers", "payload_digest"
    ).alias("stored")
    matched_df = asof_join(
        index_df.filter("role = 'revisit'").drop("identity"),
        index_df.filter("role = 'response' AND status = 200").select(
            "canonical_url", "date", "digest", stored_response
        ),
        "canonical_url",
        row_id="digest",
        row_time="date",
        history_time="date",
        preference=F.col("digest"),
        values=["stored"],
        strict=True,
        min_slice_rows=_SLICE_ROWS,
    )
    is_resolved = F.col("outcome") == "resolved"
    classified_df = matched_df.withColumn("outcome", _classify_outcome()).select(
        "record_id",
        "url",
        "canonical_url",
        "date",
        "outcome",
        F.col("stored.record_id").alias("response_id"),
        F.col("stored.date").alias("response_date"),
        F.when(
            is_resolved, _merge_headers(F.col("stored.headers"), F.col("headers"))
        ).alias("headers"),
        F.when(is_resolved, F.col("stored.identity")).alias("identity"),
        "digest",
    )
    payloads_df = records_df.filter(warc_type == "response").select(
        record_key.alias("identity"), "payload"
    )
    return _join_payloads(materialize(classified_df), payloads_df).drop("digest")


def _join_payloads(revisits_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
    """Left join payloads on ``identity``, salting skewed keys. Payload deduplication reuses the join's shuffle."""
    (salting,) = Salting.for_each(revisits_df, [["identity"]], _SLICE_ROWS)
    replicated_df = salting.replicate(payloads_df).dropDuplicates(salting.join_keys)
    return (
        salting.scatter(revisits_df)
        .join(replicated_df, salting.join_keys, "left")
        .drop(*salting.join_keys)
    )


def _unfold_headers(header_block: Column) -> Column:
    return F.regexp_replace(header_block, r"\r\n[ \t]+", " ")


def _extract_header_value(unfolded_block: Column, name: str) -> Column:
    """Return the first value of header ``name``. Unlike searching ``_parse_headers`` output, this supports codegen."""
    return F.btrim(
        F.get(
            F.regexp_extract_all(unfolded_block, F.lit(rf"\n(?i){name}:([^\r\n]*)")), 0
        ),
        F.lit(" \t"),
    )


def _parse_headers(header_block: Column) -> Column:
    """Parse a header block into name/value structs, skipping the start line and unfolding continuation lines."""
    lines = F.regexp_extract_all(
        _unfold_headers(header_block), F.lit(r"\n([^:\r\n]+:[^\r\n]*)")
    )

    def parse_line(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        return F.struct(
            name.alias("name"),
            F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t")).alias("value"),
        )

    return F.transform(lines, parse_line)


def _values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _get_first_header(headers: Column, name: str) -> Column:
    return F.get(_values(headers, name), 0)


def _classify_outcome() -> Column:
    (etag, stored_etag), (modified, stored_modified) = (
        (
            _get_first_header(F.col("headers"), name),
            _get_first_header(F.col("stored.headers"), name),
        )
        for name in ("etag", "last-modified")
    )
    # A strong ETag must match exactly; a weak ETag also matches its strong form.
    same_etag = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    digest = F.lower("payload_digest")
    stored_digest = F.lower("stored.payload_digest")
    same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        stored_digest, ":", 1
    )
    same_digest = F.when(same_algorithm, digest == stored_digest)
    no_validators = F.coalesce(etag, stored_etag, modified, stored_modified).isNull()
    is_match = F.coalesce(
        F.when(~same_digest, False),
        same_etag,
        modified == stored_modified,
        same_digest,
        F.when(no_validators, True),
    )
    return (
        F.when(F.isnull("canonical_url") | F.isnull("date"), "malformed")
        .when(F.isnull("stored"), "no_earlier_response")
        .otherwise(
            F.ifnull(
                F.get(F.lit(["validator_mismatch", "resolved"]), is_match.cast("int")),
                F.lit("unverifiable"),
            )
        )
    )


def _merge_headers(stored: Column, incoming: Column) -> Column:
    """Return the stored headers that the 304 does not override, followed by the 304's permitted header updates."""
    stored, incoming = F.ifnull(stored, F.array()), F.ifnull(incoming, F.array())
    connection_options = F.split(
        F.lower(F.array_join(_values(incoming, "connection"), ",")), r"\s*,\s*"
    )
    excluded_names = F.concat(
        F.lit([*HOP_HEADERS, *PAYLOAD_HEADERS]), connection_options
    )
    allowed_names = F.array_except(
        F.transform(incoming, lambda header: F.lower(header["name"])), excluded_names
    )

    def merge(updated_names: Column) -> Column:
        def is_updated(header: Column) -> Column:
            return F.array_contains(updated_names, F.lower(header["name"])).eqNullSafe(
                True
            )

        return F.concat(
            F.filter(stored, lambda header: ~is_updated(header)),
            F.filter(incoming, is_updated),
        )

    # Binding the names to a lambda argument evaluates them once per row instead of once per header.
    return F.transform(F.array(allowed_names), merge)[0]
