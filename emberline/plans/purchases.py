"""Statistics, features and a classifier over the archived JSON orders, ``purchase_lines (line_id, line)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from emberline.functions.vectors import decode_one_hot, from_mllib
from emberline.jobs import ingest, json_inspect, order_sql
from emberline.jobs import purchase_stats as stats_job
from emberline.models import payment
from emberline.operators.features import CategoryIndex, assemble
from emberline.operators.metrics import with_prediction_result
from emberline.operators.purchases import CATEGORY_COLUMNS, order_stats, to_purchases
from emberline.sources.files import read_json
from emberline.sources.restore import restore_lines
from emberline.sources.tables import read_table, stream_table
from emberline.streaming import purchases as streams
from emberline.workspace import materialize, output_folder


def _read_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_lines")


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_purchases(_read_purchase_lines(spark, data_dir))


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all fields of the restored JSON files with an inferred schema, for ad hoc exploration."""
    return read_json(spark, restore_lines(_read_purchase_lines(spark, data_dir)))


def json_inspect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level fields of the restored JSON files and their data types."""
    return json_inspect.run(
        spark, restore_lines(_read_purchase_lines(spark, data_dir))
    ).select("field", "data_type")


def ingest_purchases(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the orders to a typed table, quarantine malformed lines, and return the table."""
    folder = output_folder(spark, "purchases", folder)
    return ingest.ingest_purchases(_read_purchase_lines(spark, data_dir), folder).table


def purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and minimum and maximum total of valid orders per category, payment type and location."""
    return order_stats(_read_purchases(spark, data_dir))


def purchase_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order statistics from the restored JSON files, counting malformed lines as all-null orders."""
    return stats_job.run(spark, restore_lines(_read_purchase_lines(spark, data_dir)))


def order_sql_job(
    spark: SparkSession,
    data_dir: str,
    statement: str = order_sql.ORDERS_BY_DAY_AND_SHIPPING,
) -> DataFrame:
    """Run SQL over all fields of the restored JSON files; by default, aggregate orders by day and shipping mode."""
    return order_sql.run(
        spark, restore_lines(_read_purchase_lines(spark, data_dir)), statement
    )


def stream_purchase_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the archived orders and return the stored order statistics."""
    folder = output_folder(spark, "purchase-stream", folder)
    lines = stream_table(spark, data_dir, "purchase_lines")
    return streams.purchase_stats(lines, folder).final()


def index_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each of the three categorical columns by descending frequency."""
    return CategoryIndex.fit(_read_purchases(spark, data_dir), CATEGORY_COLUMNS).table


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each purchase's categorical values and return each vector's size and active index."""
    purchases = materialize(
        _read_purchases(spark, data_dir).select("line_id", *CATEGORY_COLUMNS)
    )
    encoded = CategoryIndex.fit(purchases, CATEGORY_COLUMNS).one_hot(purchases)
    vector_summaries = [
        struct(
            lit(column).alias("column_name"),
            col(f"{column}_vector.width").alias("width"),
            decode_one_hot(col(f"{column}_vector")).alias("hot_index"),
        )
        for column in CATEGORY_COLUMNS
    ]
    return encoded.select("line_id", inline(array(*vector_summaries))).dropna(
        subset="hot_index"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero features of each purchase without nulls: three one-hot blocks, then the order total."""
    purchases = materialize(_read_purchases(spark, data_dir))
    encoded = CategoryIndex.fit(purchases, CATEGORY_COLUMNS).one_hot(purchases.dropna())
    vectors = assemble(
        encoded, [*(f"{column}_vector" for column in CATEGORY_COLUMNS), "order_total"]
    )
    entries = vectors.select(
        "line_id",
        inline("features.entries").alias("feature_index", "feature_value"),
        "features.width",
    )
    return entries.filter(col("feature_value") != 0)


def order_features_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the orders as labelled MLlib vectors alongside the fitted encoding, and return the vector entries."""
    features = payment.store_features(
        _read_purchases(spark, data_dir), output_folder(spark, "order-features", folder)
    )
    return features.withColumn("vector", from_mllib(col("features"))).selectExpr(
        "line_id",
        "side",
        "label",
        "vector.width",
        "vector.entries.index AS indices",
        "vector.entries.value AS entries",
    )


def payment_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual payment type of each holdout order."""
    predictions = with_prediction_result(
        payment.predict_holdout(_read_purchases(spark, data_dir))
    )
    return predictions.selectExpr(
        "line_id", "label AS payment_type", "prediction AS predicted", "result"
    )
