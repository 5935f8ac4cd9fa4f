"""DuckDB SQL fragments shared by the reference queries."""

WHITESPACE_PATTERN = r"[\t-\r ]"

# Spark's default English stop words, limited to those that can match a cleaned word.
STOP_WORDS = """
    about above after again against all am an and any are as at be because been before being below between
    both but by can cannot could did do does doing don down during each few for from further had has have
    having he her here hers herself him himself his how if in into is it its itself just me more most my
    myself no nor not now of off on once only or other ought our ours ourselves out over own same she should
    so some such than that the their theirs them themselves then there these they this those through to too
    under until up very was we were what when where which while who whom why will with would you your yours
    yourself yourselves
""".split()


def clean_words(text: str) -> str:
    """Return SQL for the list of normalised words in ``text``, excluding stop words."""
    return rf"""list_filter(
        regexp_extract_all(regexp_replace(lower({text}), '[^a-z0-9\t-\r ]', '', 'g'), '[a-z0-9]{{2,}}'),
        lambda word: word NOT IN {tuple(STOP_WORDS)})"""


def clean_text(text: str) -> str:
    """Return SQL that joins the cleaned words of ``text`` with spaces, preserving nulls."""
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce(array_to_string({clean_words(text)}, ' '), '') END"


def without_trailing_empty(items: str) -> str:
    """Return SQL that drops trailing empty strings from a list."""
    last_index = f"list_max(list_transform({items}, lambda item, place: CASE WHEN item <> '' THEN place ELSE 0 END))"
    return f"list_slice({items}, 1, {last_index})"


def split_hash_fraction(*keys: str) -> str:
    """Return SQL that hashes ``keys`` to a fraction in [0, 1) for deterministic split assignment."""
    key = " || ':' || ".join(f"coalesce(CAST({key} AS VARCHAR), '')" for key in keys)
    return f"CAST('0x' || left(md5('1234:' || {key}), 8) AS BIGINT) / 4294967296.0"


def token_buckets(tokens_table: str, num_buckets: int) -> str:
    """Return SQL that maps a table's distinct tokens to ``(token, bucket)``.

    The bucket is the 32-bit MurmurHash3 with seed 42, modulo ``num_buckets``.
    ``num_buckets`` must be a power of two, so that the sign of the hash does not matter.
    """

    def mul32(value: str, factor: int) -> str:
        return f"(({value}) * {factor} % {1 << 32})"

    def rotl32(value: str, bits: int) -> str:
        return f"(({value}) * {(1 << 32) + 1} // {1 << (32 - bits)} % {1 << 32})"

    def mix(word: str) -> str:
        return mul32(rotl32(mul32(word, 0xCC9E2D51), 15), 0x1B873593)

    def word_at(index: str) -> str:
        return " + ".join(
            f"coalesce(bytes[4 * {index} + {byte + 1}], 0) * {256**byte}"
            for byte in range(4)
        )

    state_update = f"({rotl32('xor(state, word)', 13)} * 5 + {0xE6546B64}) % {1 << 32}"
    return f"""
        WITH encoded AS (
            SELECT token, list_transform(regexp_extract_all(hex(encode(token)), '..'),
                                         lambda digits: CAST(CAST('0x' || digits AS INT) AS HUGEINT)) AS bytes
            FROM (SELECT DISTINCT token FROM {tokens_table})
        ), mixed AS (
            SELECT token, len(bytes) AS size, {mix(word_at("(len(bytes) // 4)"))} AS tail,
                   list_transform(range(len(bytes) // 4), lambda block: {mix(word_at("block"))}) AS words
            FROM encoded
        ), folded AS (
            SELECT token, xor(xor(list_reduce(list_prepend(42, words), lambda state, word: {state_update}), tail), size) AS h
            FROM mixed
        ), spread AS (SELECT token, {mul32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM folded),
        finished AS (SELECT token, {mul32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM spread)
        SELECT token, CAST(xor(h, h >> 16) % {num_buckets} AS INT) AS bucket FROM finished"""


def naive_bayes(num_features: int | str, smoothing: float, ties: str = "label") -> str:
    """Return the naive Bayes CTEs, including ``weights`` and ``predictions (id, prediction, probability)``.

    They require ``items (id)``, ``entries (id, feature, value)`` and ``training (id, label)``.
    """
    return f"""
        sums AS (SELECT label, feature, sum(value) AS total FROM training JOIN entries USING (id) GROUP BY ALL),
        classes AS (
            SELECT label, count(*) AS examples,
                   ln((count(*) + {smoothing}) / (sum(count(*) + {smoothing}) OVER ())) AS log_prior
            FROM training GROUP BY label
        ), cells AS (
            SELECT * REPLACE (coalesce(total, 0) AS total)
            FROM (SELECT *, CAST(unnest(range({num_features})) AS INT) AS feature FROM classes)
            LEFT JOIN sums USING (label, feature)
        ), weights AS (
            SELECT *, ln((total + {smoothing}) / sum(total + {smoothing}) OVER (PARTITION BY label)) AS log_weight
            FROM cells
        ), terms AS (
            SELECT id, label, examples, value * log_weight AS term FROM entries JOIN weights USING (feature)
            UNION ALL
            SELECT id, unnest((SELECT list(classes) FROM classes), recursive := true) FROM items
        ), scores AS (
            SELECT id, label, examples, sum(term) - max(sum(term)) OVER (PARTITION BY id) AS margin
            FROM terms GROUP BY id, label, examples
        ), predictions AS (
            SELECT id, first(label ORDER BY {ties}) FILTER (margin > -1e-9) AS prediction,
                   1 / sum(exp(margin)) AS probability
            FROM (SELECT id FROM items) LEFT JOIN scores USING (id) GROUP BY id
        )"""


PREDICTION_RESULT_EXPR = (
    "CASE WHEN label = prediction THEN 'OK' ELSE 'WRONG' END AS result"
)
