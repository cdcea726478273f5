"""Resolve "304 Not Modified" revisit records to the full responses they refer to.

A revisit refers to the latest earlier full response for its canonical URL. The as-of join shuffles
only headers, and skewed URLs with many captures are split into time ranges. Payloads are joined
afterwards. Validation and header updates follow HTTP caching rules (RFC 9111, 3.2 and 4.3.4).
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.llm.execution import materialize_to_storage
from tiergate.llm.warc import canonical_url, header
from tiergate.operators.lookup import lookup
from tiergate.operators.ordered import with_previous

# A 304 may update freshness and validation headers, but never those describing the payload format.
PERMITTED_HEADERS = (
    *("age", "cache-control", "content-location", "date"),
    *("etag", "expires", "last-modified", "vary"),
)

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
_ACCEPTED_OUTCOMES = ("validated", "unvalidated")


def resolve_revisits(
    records: DataFrame, permitted_headers: Collection[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, the output of ``parse_records``.

    The original is the latest untruncated response with status 200 captured strictly earlier; ties
    go to the greatest record id. Each row has ``record_id``, ``url``, ``canonical_url``,
    ``captured_at``, ``original_id``, ``original_captured_at`` and ``outcome``:

    - ``validated``: the ETags match or, if either is missing, the Last-Modified dates match;
    - ``unvalidated``: the records share no validator, so the match relies on capture time alone;
    - ``digest_mismatch``, ``etag_mismatch``, ``last_modified_mismatch``: the server confirmed a
      different version from the archived one; there is no fallback to older responses;
    - ``no_original``: no such response exists, or the revisit has no URL or timestamp.

    Rows with the first two outcomes get the original's ``payload`` (even if null, empty or large)
    and its ``http_headers``, with permitted headers updated from the revisit. Other rows get nulls.
    Duplicate revisits are preserved, duplicate responses cause no fan-out, and empty input returns
    an empty result.
    """
    revisit_headers = F.col("http_headers")
    stored_headers = F.col("original.http_headers")
    revisits = _with_originals(materialize_to_storage(_select_captures(records)))
    classified = materialize_to_storage(
        revisits.withColumn(
            "outcome", _validation_outcome(revisit_headers, stored_headers)
        )
    )
    is_accepted = F.col("outcome").isin(*_ACCEPTED_OUTCOMES)
    resolved = classified.select(
        *("record_id", "url", "canonical_url", "captured_at"),
        F.col("original.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_captured_at"),
        "outcome",
        F.when(
            is_accepted,
            _merge_headers(stored_headers, revisit_headers, permitted_headers),
        ).alias("http_headers"),
        F.when(is_accepted, F.col("original.payload_key")).alias("payload_key"),
    )
    payloads = records.filter(_is_full_response()).select(_payload_key(), "payload")
    unique_payloads = payloads.dropDuplicates(["payload_key"])
    has_payload = F.isnotnull("payload_key")
    with_payloads = lookup(
        resolved.filter(has_payload), unique_payloads, ["payload_key"]
    )
    combined = with_payloads.unionByName(
        resolved.filter(~has_payload), allowMissingColumns=True
    )
    return combined.drop("payload_key")


def _is_full_response() -> Column:
    is_complete = header(F.col("warc_headers"), "warc-truncated").isNull()
    return (
        (F.col("record_type") == "response")
        & (F.col("http_status") == 200)
        & is_complete
    )


def _is_not_modified() -> Column:
    matches_profile = header(F.col("warc_headers"), "warc-profile").contains(
        _NOT_MODIFIED_PROFILE
    )
    return (F.col("record_type") == "revisit") & F.coalesce(
        matches_profile, F.col("http_status") == 304
    )


def _payload_key() -> Column:
    return F.unhex(F.sha2("payload", 256)).alias("payload_key")


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses and not-modified revisits, without their payloads."""
    return records.filter(_is_full_response() | _is_not_modified()).select(
        *("record_id", "url", "captured_at", "http_headers"),
        canonical_url(F.col("url")).alias("canonical_url"),
        (F.col("record_type") == "response").alias("is_response"),
        header(F.col("warc_headers"), "warc-payload-digest").alias("digest"),
        _payload_key(),
    )


def _with_originals(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to its ``original``. Revisits sort first on timestamp ties."""
    is_candidate = (
        F.col("is_response") & F.isnotnull("canonical_url") & F.isnotnull("captured_at")
    )
    response = F.struct(
        "record_id", "captured_at", "http_headers", "digest", "payload_key"
    )
    order_by = ["captured_at", "is_response", "record_id", "payload_key"]
    joined = with_previous(
        captures,
        ["canonical_url"],
        order_by,
        F.when(is_candidate, response),
        "original",
    )
    return joined.filter(~F.col("is_response")).drop("is_response", "payload_key")


def _validation_outcome(revisit_headers: Column, stored_headers: Column) -> Column:
    """Classify a revisit. A comparison is null, and skipped, if either record lacks the field."""
    etag = header(revisit_headers, "etag")
    stored_etag = header(stored_headers, "etag")
    # A weak ETag matches a weak or strong stored ETag; a strong ETag matches only a strong one.
    same_etag = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    same_date = header(revisit_headers, "last-modified") == header(
        stored_headers, "last-modified"
    )
    digest = F.lower("digest")
    stored_digest = F.lower("original.digest")
    same_digest_format = (F.length(digest) == F.length(stored_digest)) & (
        F.substring_index(digest, ":", 1) == F.substring_index(stored_digest, ":", 1)
    )
    return (
        F.when(F.isnull("original"), "no_original")
        .when(same_digest_format & (digest != stored_digest), "digest_mismatch")
        .when(same_etag, "validated")
        .when(~same_etag, "etag_mismatch")
        .when(same_date, "validated")
        .when(~same_date, "last_modified_mismatch")
        .otherwise("unvalidated")
    )


def _merge_headers(
    stored_headers: Column, revisit_headers: Column, permitted: Collection[str]
) -> Column:
    names = [name.lower() for name in permitted]
    updates = F.filter(
        F.coalesce(revisit_headers, F.array()), lambda entry: entry["name"].isin(names)
    )
    unchanged = F.filter(
        stored_headers, lambda entry: ~F.array_contains(updates["name"], entry["name"])
    )
    return F.concat(F.coalesce(unchanged, F.array()), updates)
