"""Predict an order's payment type from its product category and location."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from emberline.functions.sampling import DEFAULT_SEED
from emberline.operators.features import CategoryIndex, assemble
from emberline.operators.naive_bayes import NaiveBayesModel
from emberline.operators.splitting import train_test_split, with_side
from emberline.operators.stages import Assembler, CategoryEncoder
from emberline.workspace import checkpoint, materialize

PREDICTORS = ("product_category", "buying_location")
TRAIN_RATIO = 0.75


def predict_holdout(
    purchases: DataFrame, train_ratio: float = TRAIN_RATIO, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on ``train_ratio`` of the complete orders and add a ``prediction`` of the ``label`` to the rest.

    Categories and locations seen in training are one-hot encoded; unseen values encode as all zeros.
    Each distinct category and location pair is encoded and scored once.
    """
    examples = purchases.select(
        "line_id", *PREDICTORS, col("payment_type").alias("label")
    ).dropna()
    train, test = train_test_split(
        materialize(examples), ["line_id"], train_ratio, seed
    )
    train_counts = checkpoint(train.groupBy(*PREDICTORS, "label").count())
    category_index = CategoryIndex.fit(train_counts, PREDICTORS)

    def with_features(orders: DataFrame) -> DataFrame:
        return assemble(
            category_index.one_hot(orders, allow_unseen=True),
            PREDICTORS,
            suffix="_vector",
        )

    num_features = sum(category_index.widths.values())
    model = NaiveBayesModel.fit(
        with_features(train_counts), num_features, prefer_common=True, weight="count"
    )
    predictions = model.predict(with_features(test.select(*PREDICTORS).distinct()))
    return test.join(
        materialize(predictions.select(*PREDICTORS, "prediction")), list(PREDICTORS)
    )


def build_feature_pipeline() -> Pipeline:
    """Build a pipeline that encodes complete orders into the ``label`` and ``features`` that MLlib estimators expect.

    The features are the one-hot category, the one-hot location and the total. Orders with unseen values are dropped.
    """
    encoded_columns = [f"{column}_vector" for column in PREDICTORS]
    return Pipeline(
        stages=[
            CategoryEncoder(
                inputCols=["payment_type"], outputCols=["label"], skipUnseen=True
            ),
            CategoryEncoder(
                inputCols=PREDICTORS,
                outputCols=encoded_columns,
                oneHot=True,
                skipUnseen=True,
            ),
            Assembler(
                inputCols=[*encoded_columns, "order_total"], outputCol="features"
            ),
        ]
    )


def store_features(
    purchases: DataFrame,
    folder: str,
    train_ratio: float = TRAIN_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the feature pipeline on ``train_ratio`` of the complete orders and encode all of them with the saved model.

    Writes the ``PipelineModel`` to ``folder/encoding`` and the returned ``(line_id, side, label, features)``
    table to ``folder/examples``. See ``build_feature_pipeline`` for the stages.
    """
    orders = with_side(materialize(purchases).dropna(), ["line_id"], train_ratio, seed)
    build_feature_pipeline().fit(orders.filter(col("side") == "train")).save(
        f"{folder}/encoding"
    )
    examples = PipelineModel.load(f"{folder}/encoding").transform(orders)
    return materialize(
        examples.select("line_id", "side", "label", "features"), f"{folder}/examples"
    )
