"""WARC 1.1 record serialisation, index keys, and I/O for the multi-member gzip files that store both."""

import base64
import hashlib
import re
import string
import uuid
import zlib
from contextlib import AbstractContextManager, suppress
from typing import NamedTuple
from urllib.parse import quote, urlsplit

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_DEFAULT_PORTS = {"http": 80, "https": 443}
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3


class Capture(NamedTuple):
    """A record's identifiers, derived deterministically from the page so that any task can reference the record."""

    page_id: int | None
    uri: str
    record_id: str

    @classmethod
    def of(cls, page_id: int | None, url: str | None, digest: str) -> "Capture":
        uri = target_uri(url)
        return cls(
            page_id,
            uri,
            uuid.uuid5(uuid.NAMESPACE_URL, f"{uri} {page_id} {digest}").urn,
        )

    @property
    def index_key(self) -> str:
        return f"{url_key(self.uri)} {self.record_id}"


def target_uri(url: str | None) -> str:
    """Percent-encode the URL to visible ASCII so that it cannot corrupt a header or an index line."""
    return quote(url or "about:blank", safe=string.punctuation)


def url_key(url: str | None) -> str:
    """A key under which a site's pages sort together: ``https://www.Example.org/a#b`` is ``org,example)/a``."""
    uri = target_uri(url).lower()
    with suppress(ValueError):
        parts = urlsplit(uri)
        if parts.hostname:
            host = ",".join(
                reversed(parts.hostname.removeprefix("www.").strip(".").split("."))
            )
            port = (
                ""
                if parts.port in (None, _DEFAULT_PORTS.get(parts.scheme))
                else f":{parts.port}"
            )
            query = (
                "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
            )
            return f"{host}{port}){parts.path or '/'}{query}"
    return uri


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(
    capture: Capture, date: str, payload: bytes, digest: str, original: Capture | None
) -> bytes:
    """Serialise a response record or, if ``original`` is given, a revisit record with only the HTTP header."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{capture.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: capture.page_id,
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{original.record_id}>"
        fields["WARC-Refers-To-Target-URI"] = original.uri
        fields["WARC-Refers-To-Date"] = date
    else:
        block += payload
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields and the payload that follows its HTTP header."""
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise ValueError(f"Malformed WARC record {fields.get('WARC-Record-ID')}.")
    return fields, rest[:length].partition(_BLANK_LINE)[2]


class MemberWriter(AbstractContextManager):
    """Write gzip members to a new file in ``directory``. The name is random so that task retries never collide."""

    def __init__(self, directory: str, suffix: str):
        self.name = f"{uuid.uuid4().hex[:20]}{suffix}"
        self._folder = directory
        self._stream: NativeFile | None = None

    def append(self, content: bytes) -> tuple[int, int]:
        """Append one gzip member and return its offset and length."""
        if self._stream is None:
            filesystem, path = _resolve_filesystem(self._folder)
            filesystem.create_dir(path)
            self._stream = filesystem.open_output_stream(
                f"{path}/{self.name}", compression=None, buffer_size=2**20
            )
        return self._stream.tell(), self._stream.write(
            zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        )

    def __exit__(self, *_) -> None:
        if self._stream is not None:
            self._stream.close()


class MemberReader(AbstractContextManager):
    """Read individual gzip members by byte range from files in ``directory``, keeping the last used file open."""

    def __init__(self, directory: str):
        self._filesystem, self._path = _resolve_filesystem(directory)
        self._name: str | None = None
        self._file: NativeFile | None = None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self._name:
            self.__exit__()
            self._name, self._file = name, self._filesystem.open_input_file(
                f"{self._path}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def __exit__(self, *_) -> None:
        if self._file is not None:
            self._file.close()


def _resolve_filesystem(directory: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", directory), safe=":/@"))
