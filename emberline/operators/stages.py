"""``pyspark.ml`` pipeline stages that wrap the feature transformations in ``operators.features``.

They chain with MLlib estimators and are saved and loaded with the pipeline. Unlike MLlib's own indexer and
encoder, they store categories in a table rather than in driver memory and schema metadata.
"""

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from emberline.functions import vectors
from emberline.operators.features import CategoryIndex, assemble


class _EncoderParams(
    HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    oneHot = Param(
        Params._dummy(),
        "oneHot",
        "give one-hot vectors rather than numbers",
        TypeConverters.toBoolean,
    )
    skipUnseen = Param(
        Params._dummy(),
        "skipUnseen",
        "drop rows with null or unseen values",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(oneHot=False, skipUnseen=False)
        self._set(**params)


class CategoryEncoder(_EncoderParams, Estimator):
    """Indexes ``inputCols`` by descending frequency, as doubles or, with ``oneHot``, as one-hot MLlib vectors.

    A value not seen during fitting fails the job, unless ``skipUnseen`` is set, which drops the row.
    """

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        model = self._copyValues(CategoryEncoderModel())
        model.categories = CategoryIndex.fit(dataset, self.getInputCols())
        return model


class CategoryEncoderModel(_EncoderParams, Model):
    """A fitted ``CategoryEncoder``."""

    categories: CategoryIndex

    def _transform(self, dataset: DataFrame) -> DataFrame:
        skip_unseen = self.getOrDefault(self.skipUnseen)
        index_cols = [f"{column}__number" for column in self.getInputCols()]
        indexed = self.categories.index(dataset, "__number", allow_unseen=skip_unseen)
        encoded = {}
        for column, index_col, out_col in zip(
            self.getInputCols(), index_cols, self.getOutputCols(), strict=True
        ):
            if self.getOrDefault(self.oneHot):
                encoded[out_col] = vectors.to_mllib(
                    vectors.one_hot(col(index_col), self.categories.widths[column])
                )
            else:
                encoded[out_col] = col(index_col).cast("double")
        return (
            (indexed.dropna(subset=index_cols) if skip_unseen else indexed)
            .withColumns(encoded)
            .drop(*index_cols)
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.categories.table.write.parquet(f"{path}/categories")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> CategoryEncoderModel:
        model = super().load(path)
        model.categories = CategoryIndex(
            self.sparkSession.read.parquet(f"{path}/categories"), model.getInputCols()
        )
        return model


class Assembler(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Concatenates ``inputCols`` (numbers, or dense or sparse MLlib vectors) into one sparse MLlib vector."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out_col = self.getOutputCol()
        assembled = assemble(dataset, self.getInputCols(), out=out_col)
        non_zero = F.filter(col(out_col)["entries"], lambda entry: entry["value"] != 0)
        return assembled.withColumn(
            out_col, vectors.to_mllib(col(out_col).withField("entries", non_zero))
        )
