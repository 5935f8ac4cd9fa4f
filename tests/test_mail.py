"""Tests for mail decoding and the spam filter, checked against a pure Python reference. All messages are synthetic."""

import math
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.functions.mime import extract_body_text
from tests import plain_python
from tests.odd_tables import make_message, make_multipart_message
from tests.plain_python import SpamFilter, split_hash_fraction
from tests.support import assert_same_rows

UTF8 = "Content-Type: text/plain; charset=utf-8"
BODIES = {
    "no type": (make_message(b"caf\xe9\n"), "café\n"),
    "mailbox line": (
        b"From ann@mail.example Thu Feb 15\n" + make_message(b"From here on"),
        "From here on",
    ),
    "line ends stay": (
        make_message(b"a\r\n\r\nb\r\n", line_end="\r\n"),
        "a\r\n\r\nb\r\n",
    ),
    "ascii as latin-1": (
        make_message(b"\xe4", "Content-Type: text/plain; charset=US-ASCII (old)"),
        "ä",
    ),
    "folded and odd case": (
        make_message(b"\xd6", "content-TYPE: TEXT/Html;", '\tCHARSET="KOI8-R"'),
        "ж",
    ),
    "invalid bytes": (make_message(b"a\xffb", UTF8), "a�b"),
    "base64": (
        make_message(b"w6Rw\nZmVs", UTF8, "Content-Transfer-Encoding: BASE64 "),
        "äpfel",
    ),
    "joined base64": (
        make_message(b"YQ==\nYmM=\n", "Content-Transfer-Encoding: base64"),
        "abc",
    ),
    "cut base64": (make_message(b"YWJjZ", "Content-Transfer-Encoding: base64"), "abc"),
    "quoted-printable": (
        make_message(
            b"=C3=A4_=\r\nb", UTF8, "Content-Transfer-Encoding: Quoted-Printable"
        ),
        "ä_b",
    ),
    "header in the body": (
        make_message(b"Content-Type: image/png\n\nx"),
        "Content-Type: image/png\n\nx",
    ),
    "empty file": (b"", ""),
    "only headers": (b"Subject: cut of", ""),
    "parts": (
        make_multipart_message(b"\nA\n", b"Content-Type: text/html\n\n<p>B"),
        "A\n<p>B",
    ),
    "crlf parts": (
        make_multipart_message(b"\r\nA\r\n", b"\r\nB", line_end="\r\n"),
        "A\r\nB",
    ),
    "empty part": (
        make_multipart_message(b"", b"Content-Type: text/plain\n", b"\nA"),
        "A",
    ),
    "attachment": (
        make_multipart_message(b"\nA", b"Content-Type: image/png; charset=none\n\nB"),
        "A",
    ),
    "nested": (
        make_multipart_message(
            b"Content-Type: multipart/mixed; boundary=cut2\n\n--cut2\n\nA\n--cut2--"
        ),
        "",
    ),
    "not closed": (make_multipart_message(b"\nA", b"\nB\n", closed=False), "AB\n"),
    "null": (None, None),
    "other type": (make_message(b"%PDF", "Content-Type: application/pdf"), None),
    "boundary never appears": (
        make_message(b"text", "Content-Type: multipart/mixed; boundary=x"),
        None,
    ),
    "no boundary": (make_message(b"text", "Content-Type: multipart/mixed"), None),
    "unknown charset": (
        make_multipart_message(
            b"\nA", b"Content-Type: text/plain; charset=x-none\n\nB"
        ),
        None,
    ),
    "unknown charset, no text": (
        make_message(b"", "Content-Type: text/plain; charset=x-none"),
        None,
    ),
    "codec that is no charset": (
        make_message(b"00", "Content-Type: text/plain; charset=hex"),
        None,
    ),
    **{
        f"python's {codec}": (
            make_message(b"text-", f"Content-Type: text/plain; charset={codec}"),
            None,
        )
        for codec in (
            "unicode_escape",
            "raw-unicode-escape",
            "punycode",
            "charmap",
            "idna",
        )
    },
    "unknown encoding": (
        make_message(b"text", "Content-Transfer-Encoding: 9bit"),
        None,
    ),
}


@pytest.mark.parametrize(("raw", "body"), BODIES.values(), ids=BODIES)
def test_extracts_body_text(raw, body):
    assert extract_body_text(raw) == body


@settings(max_examples=1000)
@given(
    st.sampled_from([raw for raw, _ in BODIES.values() if raw]),
    st.integers(0, 200),
    st.binary(max_size=4),
)
def test_corrupted_message_never_raises(raw, offset, replacement):
    for corrupted in (raw[:offset], raw[:offset] + replacement + raw[offset + 1 :]):
        (extract_body_text(corrupted) or "").encode()


class ReferenceMailbox:
    """Reference implementation that decodes and labels an archive's mail without Spark."""

    def __init__(self, archive):
        self.rows = archive.rows
        self.bodies = {
            name: plain_python.mail_body(raw)
            for name, raw in archive.sql("FROM mail_messages")
        }
        self.texts = {
            name: plain_python.html_to_text(body) for name, body in self.bodies.items()
        }
        self.manifest = archive.sql(
            "SELECT file_name, TRY_CAST(label AS DOUBLE) FROM mail_labels"
        )
        self.labelled = [
            (name, label, self.texts[name])
            for name, label in self.manifest
            if self.texts.get(name)
        ]
        self.examples = [
            (name, int(label), text)
            for name, label, text in self.labelled
            if label in (0, 1)
        ]

    def train(self, below: float = 1.0) -> SpamFilter:
        return SpamFilter(
            [
                (label, text)
                for name, label, text in self.examples
                if split_hash_fraction(name) < below
            ]
        )


@pytest.fixture
def mailbox(archive):
    return ReferenceMailbox(archive)


def test_bodies_texts_and_labels_match_reference(mailbox):
    assert_same_rows(mailbox.rows("ingest_mail"), mailbox.bodies.items())
    assert_same_rows(mailbox.rows("sql_read_mail"), mailbox.texts.items())
    assert_same_rows(mailbox.rows("labelled_mail"), mailbox.labelled)


def test_manifest_audit_reports_first_applicable_reason(mailbox):
    def build_audit_row(name: str) -> tuple:
        labels = [
            label for listed_name, label in mailbox.manifest if listed_name == name
        ]
        reasons = {
            "missing": name not in mailbox.bodies,
            "unreadable": mailbox.bodies.get(name) is None,
            "empty": not mailbox.texts.get(name),
            "unlisted": not labels,
            "bad_label": not {0, 1} & set(labels),
            "conflict": {0, 1} <= set(labels),
        }
        return (
            name,
            len(labels),
            next((reason for reason, applies in reasons.items() if applies), "ok"),
        )

    file_names = {
        name for name, _ in mailbox.manifest if name is not None
    } | mailbox.bodies.keys()
    assert_same_rows(
        mailbox.rows("mail_manifest_audit"), map(build_audit_row, file_names)
    )


def test_holdout_predictions_and_report_match_reference(mailbox):
    model = mailbox.train(below=0.75)
    predictions = [
        (name, label, model.predict(text)[0])
        for name, label, text in mailbox.examples
        if split_hash_fraction(name) >= 0.75
    ]
    expected_results = [
        (*row, "OK" if row[1] == row[2] else "WRONG") for row in predictions
    ]
    assert_same_rows(mailbox.rows("spam_holdout_predictions"), expected_results)

    confusion = Counter(row[1:] for row in predictions)
    accuracy = (
        (confusion[0, 0] + confusion[1, 1]) / len(predictions) if predictions else None
    )
    precision = [
        confusion[pred, pred] / max(confusion[0, pred] + confusion[1, pred], 1)
        for pred in (0, 1)
    ]
    expected_report = [
        (*cell, confusion[cell], precision[cell[1]], accuracy)
        for cell in product((0, 1), repeat=2)
    ]
    assert_same_rows(mailbox.rows("spam_filter_job"), expected_report)


def test_model_trained_on_all_examples_matches_reference(mailbox):
    model = mailbox.train()
    expected_weights = [
        (
            label,
            index,
            model.counts[label][index],
            log_prior,
            model.log_weight(label, index),
        )
        for (label, log_prior), index in product(model.log_prior.items(), range(2048))
    ]
    assert_same_rows(mailbox.rows("spam_model_weights"), expected_weights)

    predictions = {
        name: model.predict(text) for name, text in mailbox.texts.items() if text
    }
    unlabelled = predictions.keys() - {name for name, _, _ in mailbox.examples}
    assert_same_rows(
        mailbox.rows("spam_score_unlabelled"),
        [(name, *predictions[name]) for name in unlabelled],
    )

    expected_classes = dict.fromkeys(mailbox.texts, "no_text")
    expected_classes |= {
        name: "not_spam" if label else "spam"
        for name, (label, _) in predictions.items()
    }
    assert_same_rows(mailbox.rows("stream_spam_scoring"), expected_classes.items())


def test_threshold_metrics_count_examples_at_or_above_threshold(mailbox):
    model = mailbox.train(below=0.75)
    margins = {0: [], 1: []}
    for name, label, text in mailbox.examples:
        if split_hash_fraction(name) >= 0.75:
            scores = model.scores(text)
            margins[label].append(math.floor(scores[0] - scores[1]))
    concordance = [
        (spam > ham) + (spam == ham) / 2 for spam, ham in product(*margins.values())
    ]
    expected = []
    for threshold in {*margins[0], *margins[1]}:
        tp, fp = (
            sum(margin >= threshold for margin in class_margins)
            for class_margins in margins.values()
        )
        rates = (tp / (tp + fp), tp / len(margins[0]), fp / len(margins[1]))
        expected.append(
            (threshold, tp, fp, *rates, sum(concordance) / len(concordance))
        )
    assert_same_rows(mailbox.rows("spam_threshold_job"), expected)
