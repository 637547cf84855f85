"""Serialise and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import uuid
from dataclasses import dataclass
from urllib.parse import quote

GZIP_LEVEL = 3
END_OF_FIELDS = b"\r\n\r\n"
URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class CrawlMetadata:
    """The record id namespace and capture date shared by all records in an archive."""

    namespace: uuid.UUID
    date: str

    def info_record(self, file_name: str) -> bytes:
        headers = {
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        block = b"software: quotemill\r\nformat: WARC File Format 1.1\r\n"
        return self._record("warcinfo", file_name, headers, block)

    def page_record(
        self,
        page_id: int,
        url: str | None,
        payload: bytes,
        digest: str,
        refers_to: int | None,
    ) -> bytes:
        """Build a response record, or a revisit record (HTTP headers only) if ``refers_to`` is set."""
        headers = {
            "WARC-Target-URI": quote(url, URL_PUNCTUATION) if url else "about:blank",
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Page-ID": page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        head = _format_head("HTTP/1.1 200 OK", http_headers)
        if refers_to is None:
            return self._record("response", page_id, headers, head + payload)
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(refers_to),
            "Refers-To-Page-ID": refers_to,
        }
        return self._record("revisit", page_id, headers, head)

    def _record_id(self, key: object) -> str:
        return f"<{uuid.uuid5(self.namespace, str(key)).urn}>"

    def _record(
        self, record_type: str, key: object, headers: dict, block: bytes
    ) -> bytes:
        base_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(key),
            "WARC-Date": self.date,
        }
        head = _format_head(
            "WARC/1.1", {**base_headers, **headers, "Content-Length": len(block)}
        )
        return gzip.compress(head + block + END_OF_FIELDS, GZIP_LEVEL, mtime=0)


def parse_page_record(member: bytes) -> dict:
    """Parse a response or revisit record. Raises ``ValueError`` on a length or digest mismatch."""
    headers, body = _parse_head(gzip.decompress(member))
    size = int(headers["Content-Length"])
    http_headers, payload = _parse_head(body[:size])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = headers["WARC-Type"] == "response"
    if body[size:] != END_OF_FIELDS or (
        is_response and hashlib.sha1(payload).digest() != digest
    ):
        raise ValueError(f"The record {headers['WARC-Record-ID']} is damaged")
    return {
        "page_id": int(headers["Page-ID"]),
        "target_uri": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": None if is_response else int(headers["Refers-To-Page-ID"]),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }


def _format_head(start_line: str, headers: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + END_OF_FIELDS


def _parse_head(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(END_OF_FIELDS)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
