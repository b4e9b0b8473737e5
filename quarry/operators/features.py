"""MLlib feature stages for callers that work with ``Vector`` columns.

The jobs in :mod:`quarry.plans.tracks` fit scaling and components with two
aggregate passes and project with native arithmetic; these functions give the
same model as MLlib stages (assembler, scaler without centring, PCA) for
pipelines that expect them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble_features(
    df: DataFrame, columns: list[str], output: str = "features", handle_invalid: str = "error"
) -> DataFrame:
    """Pack numeric columns into one vector, in list order.  Rows with null
    or NaN raise by default; ``handle_invalid="skip"`` drops them."""
    return VectorAssembler(
        inputCols=list(columns), outputCol=output, handleInvalid=handle_invalid
    ).transform(df)


def scale_features(df: DataFrame, input_col: str = "features", output: str = "features_scaled"):
    """Divide each vector entry by its sample standard deviation (no centring).
    Returns (scaled frame, fitted model)."""
    model = StandardScaler(inputCol=input_col, outputCol=output, withMean=False, withStd=True).fit(df)
    return model.transform(df), model


def feature_pipeline(columns: list[str], k: int = 6, output: str = "pca_features") -> Pipeline:
    """Assemble, scale and project on ``k`` components as one pipeline."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(columns), outputCol="__features"),
        StandardScaler(inputCol="__features", outputCol="__scaled", withMean=False, withStd=True),
        PCA(k=k, inputCol="__scaled", outputCol=output),
    ])


def pca_explained_variance(model: PipelineModel) -> list[float]:
    """Each component's share of variance from a fitted :func:`feature_pipeline`."""
    return [float(v) for v in model.stages[-1].explainedVariance]


def vector_components(df: DataFrame, column: str, names: list[str]) -> DataFrame:
    """Add the first entries of a vector column as named double columns."""
    arr = vector_to_array(F.col(column))
    return df.withColumns({name: F.get(arr, i) for i, name in enumerate(names)})
