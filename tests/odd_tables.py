"""Build a small archive of edge-case test data. All addresses, messages and malformed lines are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")

TEXTS = [
    "",
    "   ",
    " a  b ",
    "\ttabbed\fform\x0bfeed",
    "The QUICK, brown fox! the Fox",
    "Don't e-mail a café 42 x",
    "It's a",
    '"" null \\N NULL a,b "quoted" back\\slash end\\ \\" #hash (x,1) \'single\'',
    "no break em 　 line separator next\u0085line",
    "🙂 ｚ für Für é Жук",
    "go go go",
    "long " + "x" * 30_000 + " " * 5_000 + "tail",
]


def make_log_line(
    address: str = "192.0.2.1",
    time: str = "05/Feb/2024:09:30:00 +0100",
    request: str = "GET /a HTTP/1.1",
    status: str = "200",
    size: str = "10",
) -> str:
    return f'{address} - u1 [{time}] "{request}" {status} {size}'


def make_message(body: bytes, *headers: str, line_end: str = "\n") -> bytes:
    lines = [
        "From: <sender@mail.example>",
        "Subject: never part of the text",
        *headers,
        "",
        "",
    ]
    return line_end.join(lines).encode() + body


def make_multipart_message(
    *parts: bytes, closed: bool = True, line_end: str = "\n"
) -> bytes:
    delimiter = f"{line_end}--cut".encode()
    body = b"preamble" + b"".join(
        delimiter + line_end.encode() + part for part in parts
    )
    body += delimiter + f"--{line_end}epilogue".encode() if closed else b""
    return make_message(
        body, "Content-Type: multipart/mixed;", ' boundary="cut"', line_end=line_end
    )


def _make_lines(lines: list[str]) -> dict:
    return {
        "line_id": pa.array(range(10**10, 10**10 + 3 * len(lines), 3), pa.int64()),
        "line": lines,
    }


def _make_text_lines() -> dict:
    paths = [
        "a.txt",
        "_b c.txt",
        ".txt",
        "d:e[1].txt",
        "f.TXT",
        "g.txt.bak",
        "h",
        "year=1/i.txt",
        "j.txt/k.txt",
    ]
    columns = _make_lines(TEXTS * len(paths))
    return {
        "line_id": columns["line_id"],
        "file_path": [path for path in paths for _ in TEXTS],
    } | columns


def _make_access_log(rng: random.Random) -> dict:
    sizes = [
        "-",
        "12abc",
        "0",
        "007",
        "5000000000",
        str(2**53 + 1),
        str(2**63),
        "0" * 30 + "5",
        '3 "-" "agent"',
    ]
    timestamps = [
        "05/Feb/2024:0:10:00 +0530",
        "05/Feb/2024:23:59:59 -0800",
        "29/Feb/2024:12:00:00 +1800",
        "31/Dec/1969:23:30:00 -0000",
        "30/Feb/2024:09:30:00 +0100",
        "05/feb/2024:09:30:00 +0100",
        "5/Feb/2024:09:30:00 +0100",
        "05/Feb/2024:24:00:00 +0100",
        "05/Feb/2024:09:30:60 +0100",
        "05/Feb/2024:09:30:00 +1801",
        "05/Feb/2024:09:30:00 +0160",
        "05/Feb/2024:09:30:00\t+0100",
        "05/Feb/2024:09:30:00",
    ]
    requests = [
        "GET /",
        "GET /a b HTTP/1.1",
        'get /"q",\\?x=ü HTTP/1.0"',
        "GET /🙂 H",
        "GET /ｚ H",
        '" null \\N',
    ]
    lines = [
        *(make_log_line(size=size) for size in sizes),
        *(make_log_line(time=timestamp) for timestamp in timestamps),
        *(make_log_line(request=request) for request in requests),
        *(make_log_line(status="099", size=str(2**63 - 1)) for _ in range(2)),
        *(
            make_log_line(address="#a]", status=status)
            for status in ("20", "404", "2000")
        ),
        *(
            "",
            " " + make_log_line(),
            make_log_line()[:40],
            make_log_line() + make_log_line(),
        ),
    ]
    for address, count in {
        "ten": 10,
        "eleven": 11,
        "at-limit": 250,
        "over-limit": 251,
    }.items():
        lines += [
            make_log_line(address, request=f"POST /p{rng.randrange(40)} HTTP/2")
            for _ in range(count)
        ]
    start = datetime(2024, 2, 5, tzinfo=UTC)
    rows = [
        (
            index - 20,
            rng.choice(["web1", "web2", "", None]),
            start + timedelta(hours=rng.randrange(99)),
            line,
        )
        for index, line in enumerate(lines)
    ]
    return dict(
        zip(
            ["line_id", "web_host", "shipped_at", "line"],
            map(list, zip(*rows, *rows[:30], rows[1])),
        )
    )


def _make_purchase_lines(rng: random.Random) -> dict:
    orders = [
        {
            "productCategory": rng.choice(
                ["toys", "toys", "Toys", " toys", "", "ｚ", "🙂", None]
            ),
            "paymentType": rng.choice(["cash", "cash", "card", "gift\tcard", None]),
            "buyingLocation": rng.choice(
                ["online", "online", "Brück", "toys", f"stall {index}"]
            ),
            "orderTotal": rng.choice(
                [0, 3, -2.5, 10.25, 1e300, 10**25, "n/a", "12", None, True, [1]]
            ),
        }
        for index in range(150)
    ]
    edge_case_lines = [
        *(
            "",
            " \t",
            "not json",
            "null",
            "7",
            '"text"',
            "{}",
            '{"orderTotal": 1',
            '[{"inArray": 1}]',
        ),
        *(
            '{"orderTotal": 1} trailing',
            '{"a": 1}{"glued": 2}',
            '{"a": 1},{"listed": 2}',
            "{'single': 1}",
        ),
        ' { "productCategory" : 7 , "paymentType" : { "a" : [ 1 , true ] } , "buyingLocation" : false } ',
        '{"ProductCategory": "other case", "hollow": {}, "none": null, "list": [], "flag": true, "a.b": "1"}',
        '{"whole": 1, "mixed": 1, "fraction": 1, "exponent": 1e2, "huge": 9223372036854775808, "kinds": {}}',
        '{"whole": -9223372036854775808, "mixed": "1", "fraction": 2.0, "kinds": [], "hollow": null}',
    ]
    return _make_lines(
        [json.dumps(order, ensure_ascii=rng.random() < 0.5) for order in orders]
        + edge_case_lines
    )


def _make_lens_samples(rng: random.Random) -> dict:
    features = {
        f"f{index}": rng.choices([0, 1, 3, -1, None], [40, 40, 2, 1, 1], k=120)
        for index in range(9)
    }
    labels = rng.choices([1, 3, -2, 11, None], [40, 30, 15, 1, 15], k=120)
    columns = {
        name: pa.array(values, pa.int32())
        for name, values in {**features, "label": labels}.items()
    }
    return {"sample_id": pa.array(range(120), pa.int64()), **columns}


def _make_snippets(rng: random.Random) -> dict:
    classes = ["NO", "NO", "YES", "MAYBE", "yes", "?", "", " NO", None]
    rows = [
        (str(index), rng.choice([*TEXTS, None]), rng.choice(classes))
        for index in range(90)
    ]
    rows += [
        (None, None, None),
        ("", "", ""),
        (None, "no id", "YES"),
        ("#1", 'a\t"b', "NO"),
        (" ", " ", " "),
    ]
    return dict(
        zip(
            ["passage", "snippet_text", "class_name"], map(list, zip(*rows, *rows[::4]))
        )
    )


def _make_mail_tables(rng: random.Random) -> tuple[dict, dict]:
    vocabulary = {
        "0": "Win cash <b>prize</b> now &euro;100",
        "1": "meeting notes agenda now <p>lunch",
    }
    messages, manifest = {}, []
    for index in range(60):
        label = rng.choice("011")
        name = rng.choice(
            ["m{}.eml", "_m{}", ".m{}", "m {}.eml", "m+{}%41", "mü:{}*", 'm"{}']
        ).format(index)
        messages[name] = make_message(
            " ".join(rng.choices(vocabulary[label].split(), k=8)).encode()
        )
        label_variants = [
            [label],
            [label],
            [label, label],
            [f" {label}.0 "],
            ["0", "1"],
            ["spam", None],
            ["-1"],
            [],
        ]
        manifest += [(name, raw_label) for raw_label in rng.choice(label_variants)]
    edge_case_messages = {
        "null": None,
        "empty": b"",
        "only-markup": make_message(b"<ann@mail.example>\n"),
        "pdf": make_message(b"%PDF", "Content-Type: application/pdf"),
        "charset": make_message(
            b"text", "Content-Type: text/plain; charset=x-no-such-set"
        ),
        "parts": make_multipart_message(
            b"\nplain", b"Content-Type: text/html\n\n<p>rich</p>", line_end="\r\n"
        ),
    }
    manifest += [(name, "0") for name in (*edge_case_messages, "absent", "PARTS", None)]
    messages |= edge_case_messages
    return (
        {"file_name": list(messages), "raw_bytes": list(messages.values())},
        dict(zip(["file_name", "label"], map(list, zip(*manifest)))),
    )


def _make_cover_samples(rng: random.Random) -> dict:
    num_rows = 160
    continuous_features = {
        f"f{index}": [round(rng.gauss(0, 50), 1) for _ in range(num_rows)]
        for index in range(10)
    }
    binary_features = {
        f"f{index}": rng.choices([0.0, 1.0], [12, 1], k=num_rows)
        for index in range(10, 54)
    }
    columns = continuous_features | binary_features
    for row_idx, value in enumerate([None, NAN, INF, -INF, -9999.0, 1e-300, -0.0] * 2):
        columns[f"f{4 * row_idx}"][row_idx] = value
    labels = [
        1.0 + (a > 0) + 5 * (b > 0)
        for a, b in zip(continuous_features["f1"], continuous_features["f2"])
    ]
    labels[20:32] = [None] * 8 + [0.0, 8.0, 2.5, NAN]
    return {
        "sample_id": pa.array(range(num_rows), pa.int64()),
        **columns,
        "label": labels,
    }


def _make_rating_lines(rng: random.Random) -> dict:
    user_ids = [23, 23, 23, 101, -7, 2**31 - 1, *range(1, 9)]
    valid_lines = [
        f"{rng.choice(user_ids)}::{rng.randrange(1, 25)}::{rng.choice([1, 2.5, 4, 5])}::{rng.randrange(3)}"
        for _ in range(260)
    ]
    edge_case_lines = [
        *(
            "1::2::3.5::4::",
            "1::2::3.5::4::::",
            "+01::002:: .5e1 ::-4",
            "50::99::4.::9223372036854775807",
        ),
        *(
            "",
            "::::",
            "1::2::3",
            "1::2::3::4::5",
            "1::2::3::4:::",
            "1:::2::3::4",
            "user::movie::stars::time",
        ),
        *(
            " 1::2::3::4",
            "2147483648::2::3::4",
            "1::2.0::3::4",
            "1::٢::3::4",
            "::2::3::4",
            "1::2::::4",
        ),
        *(
            "1::2::NaN::4",
            "1::2::1e999::4",
            "1::2::3d::4",
            "1::2::3::9223372036854775808",
            "1::2::3::4 ",
        ),
    ]
    return _make_lines(valid_lines + edge_case_lines + valid_lines[:10])


def _make_movie_lines() -> dict:
    valid_lines = [
        f"{movie_id}::Film {movie_id} ({1990 + movie_id % 3})::Drama|Comedy"
        for movie_id in range(1, 20)
    ]
    edge_case_lines = [
        *(
            "1::Up (Again) (1999)::Drama",
            "2::Up(1999)::Drama|",
            "3::Up (1999) ::|Drama||Drama|drama",
            "4::::|",
        ),
        *(
            "5:: (0042)::Crime::",
            "+06::A: B (1999) ::Жанр",
            "7::Up (1999)::",
            "8::A::B (2000)::Drama",
        ),
        *(
            "x::Bad id (2000)::Drama",
            " 9::Padded (2000)::Drama",
            "2147483648::Large::Drama",
            "",
            valid_lines[9],
        ),
    ]
    return _make_lines(valid_lines + edge_case_lines)


def write(folder: Path, with_rows: bool = True) -> str:
    """Write the archive as Parquet and return its path. If ``with_rows`` is false, write only the schemas."""
    rng = random.Random(7)
    messages, manifest = _make_mail_tables(rng)
    documents = [*TEXTS, *TEXTS[:6], None, " "]
    pages = [
        None,
        "",
        "<p>a</p><P>b<b>c</b>",
        "1 < 2 &amp;lt; <ann@mail.example>",
        "<script>'</p>'</script>x",
    ]
    tables = {
        "text_lines": _make_text_lines(),
        "access_log": _make_access_log(rng),
        "purchase_lines": _make_purchase_lines(rng),
        "lens_samples": _make_lens_samples(rng),
        "snippets": _make_snippets(rng),
        "mail_messages": messages,
        "mail_labels": manifest,
        "cover_samples": _make_cover_samples(rng),
        "rating_lines": _make_rating_lines(rng),
        "movie_lines": _make_movie_lines(),
        "documents": {
            "doc_id": list(range(len(documents))),
            "text": documents,
            "lang": [
                *rng.choices(["en", "EN", None], k=len(documents) - 2),
                "mute",
                "mute",
            ],
        },
        "pages": {"page_id": list(range(len(pages))), "html": pages},
    }
    for name, columns in tables.items():
        table = pa.table(columns)
        pq.write_table(
            table if with_rows else table.slice(0, 0), folder / f"{name}.parquet"
        )
    return str(folder)
