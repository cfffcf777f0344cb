"""Encoding and decoding WARC 1.1 records, each gzipped separately to allow byte-range reads."""

import zlib
from collections.abc import Mapping

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_HEADERS = {
    "WARC-Type": "revisit",
    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
}


def encode_record(
    headers: Mapping[str, str], payload: bytes, refers_to: str | None, level: int
) -> bytes:
    """Encode a response record, or a revisit with only the HTTP headers if ``refers_to`` is set."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d" % len(payload) + _BLANK_LINE
    if refers_to is None:
        type_headers, block = {"WARC-Type": "response"}, block + payload
    else:
        type_headers = {**_REVISIT_HEADERS, "WARC-Refers-To": refers_to}
    content_headers = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**type_headers, **headers, **content_headers}.items()
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def decode_record(gzip_member: bytes | memoryview) -> tuple[dict[str, str], bytes]:
    """Return the WARC headers and HTTP payload, raising an error if the record is corrupt."""
    header_bytes, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
        _BLANK_LINE
    )
    version, *lines = header_bytes.decode().split("\r\n")
    headers = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("Content-Length", 0))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("The bytes are not one whole WARC record")
    return headers, body[:length].partition(_BLANK_LINE)[2]
