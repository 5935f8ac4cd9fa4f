"""Tests for strict JSON parsing and the full-schema orders view. All lines, valid or malformed, are synthetic."""

import json

from hypothesis import given
from hypothesis import strategies as st

from emberline.jobs import json_inspect, order_sql
from emberline.operators.purchases import to_purchases
from tests.support import assert_same_rows, make_lines_df

VALID_JSON_CASES = {
    '{"paymentType":"a","orderTotal":{"x":1,"x":2}}': ("a", None),
    '{"paymentType": 1.50, "orderTotal": -0.5e1}': ("1.50", -5.0),
    '{"paymentType": 1e2, "orderTotal": "1:"}': ("1e2", None),
    '{"paymentType": 0.12345678901234567890123456789}': (
        "0.12345678901234567890123456789",
        None,
    ),
    r'{"paymentType": [ 1.0, "2:", ":\"", {"3:" : 1E+2, "": ""} ]}': (
        r'[1.0,"2:",":\"",{"3:":1E+2,"":""}]',
        None,
    ),
    r'{"paymentType": ":é 7:", "PAYMENTTYPE": "b"}': (":é 7:", None),
    '{"paymentType": "", "note": "'
    + "\\\\ 1," * 100_000
    + '", "list": ['
    + "1," * 100_000
    + "1]}": ("", None),
}
MALFORMED_JSON_CASES = [
    '{"paymentType":"a"}],"x":[1',
    '{"paymentType":"a"}],"items":[{},{}',
    r'{},{"\u0000":"guard"}]}',
    r'{}],"items":[{"\u0000":"guard"},{}',
    *(
        "{1:2}",
        '{"a":1.}',
        '{"a":-}',
        '{"a":1 2}',
        '{"a":+1}',
        '{"a":"b":1}',
        '{"a":true1}',
        '"a"',
        "[]",
    ),
]
TOKENS = [
    *'{}[],:" ',
    '"a"',
    '"a":',
    '"a":',
    "1",
    "-",
    ".5",
    "e1",
    "0",
    "true",
    "null",
    "\\",
    "{}",
]


def test_parses_valid_lines_and_drops_malformed_lines(spark):
    purchases_df = to_purchases(
        make_lines_df(spark, [*VALID_JSON_CASES, *MALFORMED_JSON_CASES]).repartition(2)
    )
    expected = [
        (line_id, *values) for line_id, values in enumerate(VALID_JSON_CASES.values())
    ]
    assert_same_rows(
        purchases_df.select("line_id", "payment_type", "order_total"), expected
    )


@given(
    st.lists(
        st.lists(st.sampled_from(TOKENS), max_size=5).map("".join),
        min_size=150,
        max_size=200,
    )
)
def test_validation_matches_stdlib_parser(spark, values):
    def is_json_object(line: str) -> bool:
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    lines = [
        f'{{"{key}":{value}}}' for value in values for key in ("paymentType", "other")
    ]
    expected = [
        (line_id,) for line_id, line in enumerate(lines) if is_json_object(line)
    ]
    assert_same_rows(
        to_purchases(make_lines_df(spark, lines)).select("line_id"), expected
    )


def test_duplicate_nested_key_does_not_drop_fields(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"only":1,"n":{"k":1,"k":2}}\n{"broken":1}],"x":[1'
    )
    fields_df = json_inspect.run(spark, str(tmp_path)).select("field", "data_type")
    assert_same_rows(fields_df, [("only", "bigint"), ("n", "struct")])


def test_all_fields_are_queryable_with_sql(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        """{"orderId": 9007199254740993, "shipping": {"mode": 1, "mode": "air", "to": {"zip": 1}}, "a.b": [{"n": 1.5}]}
        {"orderId": 2.0, "OrderId": 3, "shipping": "none", "giftWrap": "true", "coupons": {"a": 1}, "mixed": [1.0]}
        {"orderId": 4, "shipping": {"mode": 5, "MODE": "x"}, "giftWrap": true, "coupons": [1, null], "mixed": "m"}
        broken"""
    )
    query = """SELECT orderId, `OrderId (2)`, shipping.mode, shipping.to.zip, `a.b`[0].n, giftWrap, coupons, mixed
                   FROM buyings"""
    expected = [
        (9007199254740993, None, "air", 1, 1.5, None, None, None),
        (None, 3, None, None, None, None, None, "[1.0]"),
        (4, None, None, None, None, True, [1, None], "m"),
        (None,) * 8,
    ]
    assert_same_rows(order_sql.run(spark, str(tmp_path), query), expected)
