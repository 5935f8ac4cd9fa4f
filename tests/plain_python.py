"""Unoptimized standard-library reference implementations used to validate the Spark text transformations."""

import email
import math
import re
import struct
from collections import Counter
from hashlib import md5
from html.parser import HTMLParser

from emberline.functions.html_text import BLOCK_ELEMENTS


def split_hash_fraction(*keys) -> float:
    return (
        int(md5(":".join(map(str, (1234, *keys))).encode()).hexdigest()[:8], 16) / 2**32
    )


class _TextCollector(HTMLParser):
    def __init__(self):
        super().__init__()
        self.pieces = []

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCK_ELEMENTS:
            self.pieces.append(" ")

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.pieces.append(data)


def html_to_text(html: str | None) -> str:
    collector = _TextCollector()
    # The HTML spec treats <title> content as text, but older versions of HTMLParser parse tags inside it.
    collector.feed(
        re.sub(
            "(?<=<title>).*?(?=</title>)",
            lambda match: match[0].replace("<", "&lt;"),
            html or "",
        )
    )
    collector.close()
    return re.sub("[ \t\r\n\f\xa0]+", " ", "".join(collector.pieces)).strip(" ")


def mail_body(raw_bytes: bytes | None) -> str | None:
    if raw_bytes is None:
        return None
    message = email.message_from_bytes(raw_bytes)
    if message.get_content_maintype() == "multipart" and message.is_multipart():
        parts = [
            part
            for part in message.get_payload()
            if part.get_content_maintype() == "text"
        ]
    elif message.get_content_maintype() == "text":
        parts = [message]
    else:
        return None
    charsets = [
        part.get_content_charset("us-ascii").replace("us-ascii", "latin-1")
        for part in parts
    ]
    try:
        return "".join(
            part.get_payload(decode=True).decode(charset, "replace")
            for part, charset in zip(parts, charsets)
        )
    except LookupError:
        return None


def hash_bucket(token: str, num_buckets: int) -> int:
    """Return the token's 32-bit MurmurHash3 (seed 42) modulo ``num_buckets``, which must be a power of two."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    def mix_block(block: int) -> int:
        return rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593 % 2**32

    data, state = token.encode(), 42
    aligned_length = len(data) // 4 * 4
    for (block,) in struct.iter_unpack("<I", data[:aligned_length]):
        state = (rotate_left(state ^ mix_block(block), 13) * 5 + 0xE6546B64) % 2**32
    state ^= mix_block(int.from_bytes(data[aligned_length:], "little")) ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state % num_buckets


class SpamFilter:
    """Naive Bayes classifier with add-one smoothing, trained on the hashed tokens of ``(label, text)`` examples."""

    def __init__(self, examples: list[tuple[int, str]]):
        class_counts = Counter(label for label, _ in examples)
        self.log_prior = {
            label: math.log((n + 1) / (len(examples) + len(class_counts)))
            for label, n in class_counts.items()
        }
        self.counts = {label: Counter() for label in class_counts}
        for label, text in examples:
            self.counts[label].update(self._buckets(text))
        self._totals = {label: counts.total() for label, counts in self.counts.items()}

    def log_weight(self, label: int, index: int) -> float:
        return math.log((self.counts[label][index] + 1) / (self._totals[label] + 2048))

    def scores(self, text: str) -> dict[int, float]:
        buckets = self._buckets(text)
        return {
            label: prior + sum(self.log_weight(label, index) for index in buckets)
            for label, prior in sorted(self.log_prior.items())
        }

    def predict(self, text: str) -> tuple[int, float]:
        return max(self.scores(text).items(), key=lambda item: item[1])

    @staticmethod
    def _buckets(text: str) -> list[int]:
        return [hash_bucket(token, 2048) for token in text.lower().split(" ")]
