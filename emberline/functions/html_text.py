"""Extract plain text from HTML using built-in Spark expressions.

A single left-to-right scan matches tags, comments and scripts following the HTML standard's
tokenizer rules. No DOM is built, so unclosed elements are tolerated. The scan never backtracks, so
it runs in linear time in the length of the page.
"""

import json
from functools import cache
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import expr

from emberline.functions.sql_text import quote_identifier, sql_string

# Elements whose start and end tags act as word boundaries. Other tags are removed without adding a space.
BLOCK_ELEMENTS = (
    "html head title body p div br hr h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th "
    "pre blockquote form nav header footer section article aside main"
).split()

_SPACE = r"\t\n\f\r "
_NAME_END = rf"(?=[{_SPACE}/>])"
_VALUE = rf"""(?:"[^"]*+"?+|'[^']*+'?+|[^{_SPACE}>]*+)"""
_ATTRIBUTE = rf"[^{_SPACE}/>][^{_SPACE}/>=]*+(?:[{_SPACE}]*+=[{_SPACE}]*+{_VALUE})?+"
_TAG_END = rf"(?:[{_SPACE}/]++|{_ATTRIBUTE})*+>?+"
_SCRIPT_END = rf"</script{_NAME_END}"
# After "<!--", a script may contain a nested script element whose end tag does not close the outer one.
_ESCAPED_CHAR = rf"(?:(?!-->|{_SCRIPT_END}).)"
_ESCAPED_SCRIPT = rf"<!(?=--)(?:<script{_NAME_END}{_ESCAPED_CHAR}*+(?:{_SCRIPT_END})?+|{_ESCAPED_CHAR})*+"
# Mark each <title> after the last </title> as unclosed, to avoid rescanning the page for an end tag each time.
# The skipped prefix of the page is also marked, so a marker at the very start is ignored.
_UNCLOSED_TITLE = rf"(?is)\A.*</title{_NAME_END}|<title{_NAME_END}"
_UNCLOSED = "\x00\x04"

# Patterns that can follow "<". Some elements contain text even if it looks like markup. Groups 2 and 3
# capture text that may contain entities; groups 5 and 6 capture raw text.
_MARKUP_PATTERNS = (
    r"!--(?:-?>|.*?(?:--!?>|\z))",
    rf"script{_NAME_END}{_TAG_END}(?:[^<]++|{_ESCAPED_SCRIPT}|(?!{_SCRIPT_END})<)*+",
    rf"style{_NAME_END}{_TAG_END}(?:[^<]++|<(?!/style{_NAME_END}))*+",
    rf"title(?<!.\x00\x04<title){_NAME_END}{_TAG_END}((?:[^<]++|<(?!/title{_NAME_END}))*+)(?=</)",
    rf"textarea{_NAME_END}{_TAG_END}((?:[^<]++|<(?!/textarea{_NAME_END}))*+)",
    rf"(xmp|iframe|noembed|noframes){_NAME_END}{_TAG_END}((?:[^<]++|<(?!/\4{_NAME_END}))*+)",
    rf"plaintext{_NAME_END}{_TAG_END}(.*+)",
    rf"/?[a-z][^{_SPACE}/>]*+{_TAG_END}",
    r"(?:[!?]|/(?=.))[^>]*+>?+",
)
# Group 1 captures the "<" of a block element's tag and is empty for all other markup.
_MARKUP = rf"(?is)<(?:(?=/?(?:{'|'.join(BLOCK_ELEMENTS)}){_NAME_END})(?<=(<)))?+(?:{'|'.join(_MARKUP_PATTERNS)})"
# Replace markup with a marker first, so the text on either side cannot combine into an entity.
# Raw text is enclosed in its marker. Markers start with U+0000, so any U+0000 in the input is escaped beforehand.
_MARKER = "\x00$1\x01$5$6\x00\x02$2$3"
_MARKER_REPLACEMENTS = {
    "\x00<\x01": " ",
    "\x00\x01": "",
    "\x00\x02": "",
    _UNCLOSED: "",
    "\x00\x03": "\x00",
}

_TEXT = r"(?s:[^&\x00]++|\x00[\x03\x04]|\x00.*?\x00\x02)++"
_TEXT_OR_ENTITY = _TEXT + r"|&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[a-zA-Z0-9]*+;?)"
# Any run of whitespace other than a single plain space.
_COLLAPSIBLE_WHITESPACE = rf"[{_SPACE}\xA0](?:[{_SPACE}\xA0]+|(?<! ))"


def html_to_text(column: str) -> Column:
    """Strip markup, scripts and styles, decode entities and collapse whitespace.

    Null input returns an empty string.
    """
    return expr(html_to_text_sql(quote_identifier(column)))


def html_to_text_sql(html_expr: str) -> str:
    """Build the SQL equivalent of ``html_to_text`` for the SQL expression ``html_expr``."""
    escaped = rf"replace(coalesce({html_expr}, ''), '\u0000', '\u0000\u0003')"
    with_title_markers = f"regexp_replace({escaped}, {sql_string(_UNCLOSED_TITLE)}, {sql_string(_UNCLOSED + '$0')})"
    with_markers = f"regexp_replace({with_title_markers}, {sql_string(_MARKUP)}, {sql_string(_MARKER)})"
    tokens = f"regexp_extract_all({with_markers}, {sql_string(_TEXT_OR_ENTITY)}, 0)"
    decoded = f"array_join(transform({tokens}, piece -> {_decode_piece_sql()}), '')"
    for marker, replacement in _MARKER_REPLACEMENTS.items():
        decoded = f"replace({decoded}, {sql_string(marker)}, {sql_string(replacement)})"
    return (
        f"trim(regexp_replace({decoded}, {sql_string(_COLLAPSIBLE_WHITESPACE)}, ' '))"
    )


@cache
def _decode_piece_sql() -> str:
    """Build the SQL that decodes ``piece``, which is either plain text or a single candidate entity."""
    # Spark map lookups are linear scans, so sort by code point to put the common entities first.
    named_entities = {
        f"&{name}": text
        for name, text in sorted(html5.items(), key=lambda entity: entity[1])
    }
    # Legacy entities match without a semicolon, even as the prefix of a longer word.
    legacy_entities = {
        name: text for name, text in named_entities.items() if not name.endswith(";")
    }
    legacy_prefix = f"regexp_extract(piece, '^(?:{'|'.join(sorted(legacy_entities, key=len, reverse=True))})', 0)"
    return f"""CASE
        WHEN NOT startswith(piece, '&') OR piece = '&' THEN piece
        WHEN startswith(piece, '&#') THEN {_numeric_entity_sql()}
        ELSE coalesce(
            try_element_at({_map_sql(named_entities)}, piece),
            try_element_at({_map_sql(legacy_entities)}, {legacy_prefix}) || substr(piece, length({legacy_prefix}) + 1),
            piece)
        END"""


def _numeric_entity_sql() -> str:
    # The HTML standard interprets code points 128 to 159 as Windows-1252 bytes.
    cp1252_chars = sql_string(
        "".join(unescape(f"&#{code_point};") for code_point in range(128, 160))
    )
    code_point_expr = r"""CAST(CASE WHEN piece RLIKE '^&#[xX]'
        THEN conv(nullif(regexp_extract(piece, '^&#.0*(\\w{1,6});?$'), ''), 16, 10)
        ELSE nullif(regexp_extract(piece, '^&#0*(\\d{1,7});?$'), '') END AS INT)"""
    return f"""transform(array({code_point_expr}), code -> CASE
        WHEN code BETWEEN 128 AND 159 THEN substr({cp1252_chars}, code - 127, 1)
        WHEN code BETWEEN 1 AND {0xD7FF} OR code BETWEEN {0xE000} AND {0x10FFFF}
            THEN decode(unhex('0000FEFF' || lpad(hex(code), 8, '0')), 'UTF-32')
        ELSE '�' END)[0]"""


def _map_sql(entries: dict[str, str]) -> str:
    return f"from_json({sql_string(json.dumps(entries))}, 'map<string, string>')"
