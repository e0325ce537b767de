"""``GDRegression``: a Spark ML estimator for fixed-rate gradient-descent
linear regression, and its ``GDRegressionModel``.

``fit`` starts from zero weights and takes ``iters + 1`` steps of
``(b, c) -= learningRate / m * sum (b + c.x - y) * (1, x)``.  It needs one
pass over the data (the moments of :mod:`stratum.ml.descent`), plus reading
one row to learn the feature width.  The model scores with a native column
expression, can register itself as a session SQL function, and both
estimator and model save and load with their uid and every param.

Input checks: features must be a vector or a numeric array and the label
numeric; a row with null features, a null label or a feature vector of
another width makes the job fail rather than be skipped.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.ml import descent

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class _GDParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    iters = Param(Params._dummy(), "iters", "descent steps after the first (iters + 1 in all)",
                  typeConverter=TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "fixed step size", typeConverter=TypeConverters.toFloat)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(iters=100, learningRate=0.1, featuresCol="features", labelCol="label",
                         predictionCol="prediction")

    def getIters(self) -> int:
        return self.getOrDefault(self.iters)

    def getLearningRate(self) -> float:
        return self.getOrDefault(self.learningRate)

    def setFeaturesCol(self, value: str):
        return self._set(featuresCol=value)

    def setLabelCol(self, value: str):
        return self._set(labelCol=value)

    def setPredictionCol(self, value: str):
        return self._set(predictionCol=value)

    def _features(self, dataset: DataFrame) -> Column:
        """Features as ``array<double>``, after checking the column type."""
        name = self.getFeaturesCol()
        if name not in dataset.columns:
            raise ValueError(f"features column {name!r} is missing")
        dtype = dataset.schema[name].dataType
        if isinstance(dtype, VectorUDT):
            return vector_to_array(F.col(name))
        if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, _NUMERIC):
            return F.col(name).cast("array<double>")
        raise TypeError(f"features column {name!r} must be a vector or numeric array, not {dtype.simpleString()}")

    def _check_features_type(self, schema: T.StructType) -> None:
        name = self.getFeaturesCol()
        if name not in schema.names:
            raise ValueError(f"features column {name!r} is missing")
        dtype = schema[name].dataType
        ok = isinstance(dtype, VectorUDT) or (
            isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, _NUMERIC))
        if not ok:
            raise TypeError(f"features column {name!r} must be a vector or numeric array, not {dtype.simpleString()}")

    def transformSchema(self, schema: T.StructType, fitting: bool = False) -> T.StructType:
        """Check the input columns and return the schema with the prediction column added."""
        self._check_features_type(schema)
        if fitting:
            label = self.getLabelCol()
            if label not in schema.names:
                raise ValueError(f"label column {label!r} is missing")
            if not isinstance(schema[label].dataType, _NUMERIC):
                raise TypeError(f"label column {label!r} must be numeric")
        if self.getPredictionCol() in schema.names:
            raise ValueError(f"prediction column {self.getPredictionCol()!r} already exists")
        return T.StructType(schema.fields + [T.StructField(self.getPredictionCol(), T.DoubleType(), True)])

    def _label(self, dataset: DataFrame) -> Column:
        name = self.getLabelCol()
        if name not in dataset.columns:
            raise ValueError(f"label column {name!r} is missing")
        dtype = dataset.schema[name].dataType
        if not isinstance(dtype, _NUMERIC):
            raise TypeError(f"label column {name!r} must be numeric, not {dtype.simpleString()}")
        return F.col(name).cast("double")


def _checked(x: Column, d: int) -> Column:
    """``x`` itself, or a task failure for null or wrong-width rows."""
    bad = x.isNull() | (F.size(x) != d) | F.exists(x, lambda e: e.isNull())
    return F.when(~bad, x).otherwise(
        F.raise_error(F.lit(f"features must be non-null vectors of {d} non-null values"))
    )


class GDRegression(Estimator, _GDParams, DefaultParamsReadable, DefaultParamsWritable):
    """Gradient-descent linear regression estimator (half squared-error objective)."""

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label",
                 predictionCol: str = "prediction", iters: int = 100, learningRate: float = 0.1):
        super().__init__()
        self._set(**self._input_kwargs)

    def setIters(self, value: int):
        return self._set(iters=value)

    def setLearningRate(self, value: float):
        return self._set(learningRate=value)

    def _fit(self, dataset: DataFrame) -> "GDRegressionModel":
        self.transformSchema(dataset.schema, fitting=True)
        x = self._features(dataset)
        y = self._label(dataset)
        first = dataset.select(F.size(x).alias("d")).where(F.col("d") >= 0).first()
        if first is None:
            raise ValueError("cannot fit on an empty dataset")
        d = int(first["d"])
        y_checked = F.when(y.isNotNull(), y).otherwise(F.raise_error(F.lit("label must not be null")))
        m = descent.moments(dataset, _checked(x, d), y_checked, d)[None]
        w, _ = descent.descend(m, self.getLearningRate(), self.getIters() + 1, "half_mse")
        descent.check_finite(w)
        model = GDRegressionModel(intercept=float(w[0]), coefficients=[float(c) for c in w[1:]])
        model._set(featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(),
                   predictionCol=self.getPredictionCol(), iters=self.getIters(),
                   learningRate=self.getLearningRate())
        return model


class GDRegressionModel(Model, _GDParams, MLReadable, MLWritable):
    """Linear model ``intercept + coefficients . features``."""

    def __init__(self, intercept: float = 0.0, coefficients: list[float] | None = None):
        super().__init__()
        self.intercept = float(intercept)
        self.coefficients = [float(c) for c in (coefficients or [])]

    @property
    def numFeatures(self) -> int:
        return len(self.coefficients)

    def weights(self) -> np.ndarray:
        return np.array([self.intercept, *self.coefficients], dtype=float)

    def predict_column(self, features: Column) -> Column:
        """The prediction for an ``array<double>`` column, failing on a wrong width."""
        return descent.prediction(_checked(features, self.numFeatures), self.weights())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self.transformSchema(dataset.schema)
        return dataset.withColumn(self.getPredictionCol(), self.predict_column(self._features(dataset)))

    def sql_body(self) -> str:
        """SQL expression of the prediction over an ``ARRAY<DOUBLE>`` argument ``x``."""
        terms = [f"CAST({self.intercept!r} AS DOUBLE)"]
        terms += [f"CAST({c!r} AS DOUBLE) * x[{i}]" for i, c in enumerate(self.coefficients)]
        return " + ".join(terms)

    def register_sql_function(self, spark: SparkSession, name: str | None = None) -> str:
        """Expose the model as a session SQL function ``name(x ARRAY<DOUBLE>) -> DOUBLE``."""
        name = name or self.uid
        quoted = "`" + name.replace("`", "``") + "`"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted}(x ARRAY<DOUBLE>) RETURNS DOUBLE "
            f"RETURN {self.sql_body()}"
        )
        return quoted

    def copy(self, extra=None):
        that = GDRegressionModel(self.intercept, self.coefficients)
        that._resetUid(self.uid)
        return self._copyValues(that, extra)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, instance: GDRegressionModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        DefaultParamsWriter.saveMetadata(self.instance, path, spark,
                                         extraMetadata={"numFeatures": self.instance.numFeatures})
        weights = spark.createDataFrame(
            [(self.instance.intercept, self.instance.coefficients)],
            "intercept double, coefficients array<double>",
        )
        weights.coalesce(1).write.parquet(f"{path}/data")


class _ModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> GDRegressionModel:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        row = spark.read.parquet(f"{path}/data").first()
        model = self.cls(row["intercept"], list(row["coefficients"]))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def model_from_weights(uid: str, intercept: float | None, coefficients: list[float]) -> GDRegressionModel:
    """A model from stored weights; a missing intercept is 0."""
    model = GDRegressionModel(0.0 if intercept is None else intercept, coefficients)
    model._resetUid(uid)
    return model
