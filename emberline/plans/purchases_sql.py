"""DuckDB reference SQL for the purchase queries."""

from emberline.plans.common_sql import (
    PREDICTION_RESULT_EXPR,
    split_hash_fraction,
    naive_bayes,
)

_OBJECTS = """(
    SELECT line_id, record FROM (SELECT line_id, TRY_CAST(line AS JSON) AS record FROM purchase_lines)
    WHERE json_type(record) = 'OBJECT')"""
_STATS = """product_category, payment_type, buying_location,
    count(*) AS num_orders, min(order_total) AS min_order, max(order_total) AS max_order"""

INGEST_PURCHASES = f"""
    SELECT line_id, record ->> 'productCategory' AS product_category, record ->> 'paymentType' AS payment_type,
           record ->> 'buyingLocation' AS buying_location,
           CASE WHEN json_type(record, '$.orderTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(record ->> 'orderTotal' AS DOUBLE) END AS order_total
    FROM {_OBJECTS}
"""

PURCHASE_STATS = f"SELECT {_STATS} FROM ({INGEST_PURCHASES}) GROUP BY ALL"

STREAM_PURCHASE_STATS = PURCHASE_STATS

PURCHASE_STATS_JOB = f"""
    SELECT {_STATS} FROM purchase_lines LEFT JOIN ({INGEST_PURCHASES}) USING (line_id)
    WHERE trim(line, ' ' || chr(9)) <> '' GROUP BY ALL
"""

JSON_INSPECT_JOB = f"""
    WITH fields AS (SELECT unnest(json_keys(record)) AS field, unnest(record -> '$.*') AS value FROM {_OBJECTS}),
    kinds AS (
        SELECT field, list(DISTINCT CASE
            WHEN json_type(value) NOT IN ('BIGINT', 'UBIGINT') THEN json_type(value)
            WHEN TRY_CAST(value AS BIGINT) IS NULL THEN 'DOUBLE'
            ELSE 'BIGINT' END) FILTER (json_type(value) <> 'NULL') AS seen
        FROM fields GROUP BY field)
    SELECT field, CASE
        WHEN seen = ['BIGINT'] THEN 'bigint'
        WHEN list_has_all(['BIGINT', 'DOUBLE'], seen) THEN 'double'
        WHEN seen = ['BOOLEAN'] THEN 'boolean'
        WHEN seen = ['OBJECT'] THEN 'struct'
        WHEN seen = ['ARRAY'] THEN 'array'
        ELSE 'string' END AS data_type
    FROM kinds
"""

_VALUES = f"""(
    SELECT * FROM ({INGEST_PURCHASES})
    UNPIVOT (category FOR column_name IN (product_category, payment_type, buying_location)))"""

INDEX_COLUMNS = f"""
    SELECT column_name, category,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS category_index,
           count(*) AS n
    FROM {_VALUES} GROUP BY column_name, category
"""

ONE_HOT_ENCODE = f"""
    SELECT line_id, column_name, width, category_index AS hot_index
    FROM {_VALUES}
    JOIN (SELECT *, count(*) OVER (PARTITION BY column_name) AS width FROM ({INDEX_COLUMNS}))
    USING (column_name, category)
"""

ASSEMBLE_FEATURES = f"""
    WITH slots AS (
        SELECT *, row_number() OVER (ORDER BY block, category_index) - 1 AS slot, count(*) OVER () + 1 AS width
        FROM (SELECT *, list_position(['product_category', 'payment_type', 'buying_location'], column_name) AS block
              FROM ({INDEX_COLUMNS}))
    ), hot AS (
        SELECT * FROM {_VALUES} JOIN slots USING (column_name, category)
        QUALIFY count(order_total) OVER (PARTITION BY line_id) = 3)
    SELECT line_id, slot AS feature_index, CAST(1 AS DOUBLE) AS feature_value, width FROM hot
    UNION SELECT line_id, width - 1, order_total, width FROM hot WHERE order_total <> 0
"""

PAYMENT_TYPE_CLASSIFIER = f"""
    WITH items AS (
        SELECT line_id AS id, payment_type AS label, {split_hash_fraction("line_id")} < 0.75 AS trains,
               ['category ' || product_category, 'location ' || buying_location] AS traits
        FROM ({INGEST_PURCHASES}) WHERE product_category || payment_type || buying_location IS NOT NULL
    ), training AS (SELECT id, label FROM items WHERE trains),
    features AS (
        SELECT trait, row_number() OVER (ORDER BY trait) - 1 AS feature
        FROM (SELECT DISTINCT unnest(traits) AS trait FROM items WHERE trains)
    ), entries AS (
        SELECT id, feature, 1 AS value FROM (SELECT id, unnest(traits) AS trait FROM items) JOIN features USING (trait)
    ), {naive_bayes("(SELECT count(*) FROM features)", 1, ties="examples DESC, label")}
    SELECT id AS line_id, label AS payment_type, prediction AS predicted, {PREDICTION_RESULT_EXPR}
    FROM items JOIN predictions USING (id) WHERE NOT trains
"""

ORDER_SQL_JOB = f"""
    SELECT CASE WHEN json_type(record, '$.orderTime') = 'VARCHAR'
                THEN left(record ->> 'orderTime', 10) END AS order_day,
           CASE WHEN json_type(record, '$.shipping.mode') = 'VARCHAR'
                THEN record ->> '$.shipping.mode' END AS shipping_mode,
           count(*) AS num_orders,
           count(DISTINCT TRY_CAST(record ->> 'orderId' AS BIGINT))
               FILTER (json_type(record, '$.orderId') IN ('BIGINT', 'UBIGINT')) AS order_ids,
           count(*) FILTER (CAST((record -> 'giftWrap') AS VARCHAR) = 'true') AS gift_orders,
           CAST(coalesce(sum(json_array_length(record, '$.coupons')), 0) AS BIGINT) AS coupons,
           max(TRY_CAST(record ->> 'discount' AS DOUBLE))
               FILTER (json_type(record, '$.discount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS max_discount
    FROM purchase_lines LEFT JOIN {_OBJECTS} USING (line_id)
    WHERE trim(line, ' ' || chr(9)) <> '' GROUP BY 1, 2
"""

ORDER_FEATURES_JOB = f"""
    WITH orders AS (
        SELECT *, CASE WHEN {split_hash_fraction("line_id")} < 0.75 THEN 'train' ELSE 'test' END AS side
        FROM ({INGEST_PURCHASES}) WHERE COLUMNS(*) IS NOT NULL
    ), cells AS (
        SELECT * FROM orders UNPIVOT (category FOR name IN (payment_type, product_category, buying_location))
    ), numbers AS (
        SELECT name, category, count(*) FILTER (name <> 'payment_type') OVER () + 1 AS width,
               row_number() OVER (
                   PARTITION BY name = 'payment_type' ORDER BY name DESC, count(*) DESC, category) - 1 AS slot
        FROM cells WHERE side = 'train' GROUP BY name, category
    ), encoded AS (
        SELECT line_id, side, width, order_total, max(slot) FILTER (name = 'payment_type') AS label,
               list(slot ORDER BY slot) FILTER (name <> 'payment_type') AS hot
        FROM cells JOIN numbers USING (name, category) GROUP BY ALL HAVING count(*) = 3)
    SELECT line_id, side, CAST(label AS DOUBLE) AS label, width,
           CASE WHEN order_total = 0 THEN hot ELSE list_append(hot, width - 1) END AS indices,
           list_filter([1, 1, order_total], lambda entry: entry <> 0) AS entries
    FROM encoded
"""
