"""Column expressions for parsing WARC records (ISO 28500) and canonicalising their URLs.

Headers are arrays of ``name`` and ``value`` structs, which preserves their order and duplicate
names. Header names are lowercased.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.llm.expressions import let

# Query parameters used only for tracking: campaign tags and click ids.
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"

# Scheme, user, host, port, path and query of an absolute URL (based on RFC 3986, appendix B).
_URL_PATTERN = (
    r"(?s)^([A-Za-z][\w+.-]*)://([^/?#]*@)?([^/?#]*?)\.?(?::0*(\d*))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(#.*)?$"
)
_DEFAULT_PORTS = ("http:80", "https:443")
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[de]|3\d|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header with the given lowercase name, or null if absent."""
    return F.get(F.filter(headers, lambda entry: entry["name"] == name), 0)["value"]


def canonical_url(url: Column) -> Column:
    """Normalise equivalent URLs to one canonical form; return null for null or blank input.

    Lowercases the scheme and host. Removes default ports, fragments, dot segments, unnecessary
    escapes and tracking parameters, and sorts the remaining parameters. Preserves anything that may
    identify a different resource: the scheme, ``www``, path case and a trailing slash. Text that is
    not an absolute URL is only trimmed and has its percent-encoding normalised.
    """

    def canonicalise(text: Column) -> Column:
        scheme, user, host, port, path, query = (
            F.regexp_extract(text, _URL_PATTERN, n) for n in range(1, 7)
        )
        is_default_port = F.concat_ws(":", F.lower(scheme), port).isin(*_DEFAULT_PORTS)
        params = F.filter(
            F.split(query, "&"),
            lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER_PATTERN),
        )
        canonical = F.concat(
            *(F.lower(scheme), F.lit("://"), user, F.lower(host)),
            F.when(is_default_port, "").otherwise(_prefix_if_nonempty(":", port)),
            _remove_dot_segments(path),
            _prefix_if_nonempty("?", F.array_join(F.sort_array(params), "&")),
        )
        return F.when(text.rlike(_URL_PATTERN), canonical).when(text != "", text)

    return let(
        _normalise_percent_encoding(F.btrim(url, F.lit(" \t\r\n<>"))), canonicalise
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary WARC ``record`` column, dropping all other input columns.

    The result has ``record_id``, ``record_type``, ``url``, ``captured_at``, ``warc_headers``,
    ``http_status``, ``http_headers`` and ``payload``. Missing or malformed fields become null or an
    empty array, so each input row yields one output row. A non-HTTP block is treated entirely as
    payload.
    """
    warc = records.select(F.inline(F.array(_parse_message(F.col("record"), "WARC/"))))
    content_length = header(F.col("headers"), "content-length").try_cast("int")
    block = F.substring("body", 1, F.coalesce(content_length, F.length("body"))).alias(
        "block"
    )
    http = warc.select(F.col("headers").alias("warc_headers"), block).select(
        "warc_headers", F.inline(F.array(_parse_message(F.col("block"), "HTTP/")))
    )
    warc_headers = F.col("warc_headers")
    status = F.regexp_extract("first_line", r"^\S+ +(\d{3})\b", 1)
    return http.select(
        header(warc_headers, "warc-record-id").alias("record_id"),
        F.lower(header(warc_headers, "warc-type")).alias("record_type"),
        header(warc_headers, "warc-target-uri").alias("url"),
        header(warc_headers, "warc-date").try_cast("timestamp").alias("captured_at"),
        warc_headers,
        status.try_cast("int").alias("http_status"),
        F.col("headers").alias("http_headers"),
        F.col("body").alias("payload"),
    )


def _parse_message(message: Column, protocol: str) -> Column:
    """Parse ``first_line``, ``headers`` and ``body``; the headers end at the first empty line."""
    # Latin-1 has one character per byte, so character offsets equal byte offsets.
    pattern = rf"(?s)^{protocol}.*?(\n\r?\n|\z)"
    head_length = F.length(
        F.regexp_extract(F.decode(message, "ISO-8859-1"), pattern, 0)
    )

    def parse_header(line: Column) -> Column:
        name = F.lower(F.trim(F.substring_index(line, ":", 1)))
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t\r"))
        return F.struct(name.alias("name"), value.alias("value"))

    def split_message(body_offset: Column) -> Column:
        head = F.make_valid_utf8(F.substring(message, 1, body_offset).cast("string"))
        lines = F.split(
            F.regexp_replace(F.coalesce(head, F.lit("")), r"\r?\n[ \t]+", " "), "\n"
        )
        header_lines = F.filter(
            lines, lambda line, index: (index > 0) & line.contains(":")
        )
        return F.struct(
            F.substring_index(head, "\n", 1).alias("first_line"),
            F.transform(header_lines, parse_header).alias("headers"),
            F.substr(message, body_offset + 1).alias("body"),
        )

    return let(head_length, split_message)


def _prefix_if_nonempty(prefix: str, value: Column) -> Column:
    return F.regexp_replace(value, r"(?s)^(?=.)", prefix)


def _normalise_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded letters, digits and ``-._~``, and uppercase all other escapes."""

    def normalise_escape(piece: Column) -> Column:
        escape = F.left(piece, F.lit(3))
        rest = F.substr(piece, F.lit(4))
        decoded = F.unhex(F.substring(piece, 2, 2)).cast("string")
        return (
            F.when(piece.rlike(_UNRESERVED_ESCAPE_PATTERN), F.concat(decoded, rest))
            .when(piece.rlike(r"^%\p{XDigit}{2}"), F.concat(F.upper(escape), rest))
            .otherwise(piece)
        )

    return F.array_join(F.transform(F.split(url, "(?=%)"), normalise_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*$", "")
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == ".", acc).when(segment == "..", parent).otherwise(child)
        )

    normalised_path = F.regexp_replace(path, r"(/\.\.?)$", "$1/")
    return F.aggregate(
        F.split(F.substr(normalised_path, F.lit(2)), "/"), F.lit(""), resolve_segment
    )
