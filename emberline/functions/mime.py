"""Extract body text from MIME messages. Spark has no built-in for this, so it runs as a Python Arrow UDF.

Only the Content-Type and Content-Transfer-Encoding headers are parsed. Parts are located by searching
for the boundary, so attachments are skipped without being decoded or read line by line.
"""

import binascii
import codecs
import re
from collections.abc import Callable, Iterator
from email.message import Message

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_HEADER_END = re.compile(rb"\n\r?\n")
_CONTENT_HEADER = re.compile(
    rb"(?i)\n(content-type|content-transfer-encoding)[ \t]*:(.*(?:\n[ \t].*)*)"
)
_QUOTED_OR_COMMENT = re.compile(r'("[^"]*")|\([^()]*\)')
_NOT_BASE64 = re.compile(rb"[^A-Za-z0-9+/=]+")
# Decoders such as UTF-7 can produce lone surrogates, which are invalid in Spark strings.
_SURROGATE = re.compile(r"[\ud800-\udfff]")
_IDENTITY_TRANSFER_ENCODINGS = ("", "7bit", "8bit", "binary")
# Python codecs that are not character sets.
_NON_CHARSET_CODECS = "charmap idna mbcs oem palmos punycode raw-unicode-escape unicode-escape utf-8-sig".split()


def extract_body_text(raw_message: bytes | None) -> str | None:
    """Decode the body of a text message, or concatenate the top-level text parts of a multipart message in order.

    Return None for other content types, a missing boundary, or an unknown charset or transfer encoding.
    """
    if raw_message is None:
        return None
    try:
        headers, content = _split_entity(raw_message)
        if headers.get_content_maintype() == "text":
            return _decode(headers, content)
        if headers.get_content_maintype() == "multipart":
            parts = map(_split_entity, _parts(content, headers.get_boundary()))
            return "".join(
                _decode(*part)
                for part in parts
                if part[0].get_content_maintype() == "text"
            )
    except (LookupError, ValueError):
        return None
    return None


def _split_entity(entity: bytes) -> tuple[Message, bytes]:
    raw_headers, *content = _HEADER_END.split(b"\n" + entity, maxsplit=1)
    headers = Message()
    for name, value in _CONTENT_HEADER.findall(raw_headers):
        unfolded = value.translate(None, b"\r\n").decode("latin-1")
        headers[name.decode()] = _QUOTED_OR_COMMENT.sub(r"\1", unfolded).strip()
    return headers, b"".join(content)


def _parts(content: bytes, boundary: str | None) -> Iterator[bytes]:
    if not boundary:
        raise ValueError("multipart without a boundary")
    content = b"\n" + content
    delimiter = (
        rb"\n--" + re.escape(boundary.encode("latin-1")) + rb"(--)?[ \t\r]*(?=\n|\Z)"
    )
    start = None
    for match in re.finditer(delimiter, content):
        if start is not None:
            yield content[start : match.start()].removesuffix(b"\r")
        if match[1]:
            return
        start = match.end() + 1
    if start is None:
        raise ValueError("the boundary never appears")
    yield content[start:]


def _decode(headers: Message, content: bytes) -> str:
    encoding = headers.get("content-transfer-encoding", "").lower()
    if encoding == "base64":
        chunks = _NOT_BASE64.sub(b"", content).split(b"=")
        # A truncated message may end in a single base64 character, which does not encode a full byte.
        content = b"".join(
            binascii.a2b_base64((chunk[:-1] if len(chunk) % 4 == 1 else chunk) + b"==")
            for chunk in chunks
        )
    elif encoding == "quoted-printable":
        content = binascii.a2b_qp(content)
    elif encoding not in _IDENTITY_TRANSFER_ENCODINGS:
        raise LookupError(f"unknown transfer encoding: {encoding}")
    charset = codecs.lookup(headers.get_content_charset() or "ascii").name
    if charset in _NON_CHARSET_CODECS:
        raise LookupError(f"unknown charset: {charset}")
    # Messages that declare ASCII or no charset often contain Latin-1.
    text = content.decode("latin-1" if charset == "ascii" else charset, "replace")
    return _SURROGATE.sub("�", text)


def mail_body_udf() -> Callable[[Column | str], Column]:
    """Return an Arrow UDF that applies ``extract_body_text`` to a binary column."""

    @arrow_udf("string")
    def mail_body(messages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_body_text(message.as_py()) for message in messages], pa.string()
        )

    return mail_body
