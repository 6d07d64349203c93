"""Shared training utilities: sparse encoding with named terms and deterministic partitioning."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.profiles import code_counts
from tillhouse.session import cached
from tillhouse.sources.literals import create_literal_df

# A value of a categorical feature. Null is treated as its own level.
Level = str | None

# Training makes dozens of cheap passes, so task startup overhead can exceed run time. Small
# datasets use a few small tasks; larger ones increase the task size before the task count.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000
DEFAULT_MIN_TASKS = 16

# StringIndexer labels cannot be null, so null maps to a sentinel. Other levels are prefixed to
# avoid colliding with it.
_NULL_LEVEL, _LEVEL_PREFIX = "null", "="


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], row_count: int, min_tasks: int = 1
) -> DataFrame:
    """Repartition and sort by key, deriving the number of partitions from the row count.

    Spark ML's random numbers depend on partition and row position. With this layout, a seed
    produces the same model regardless of input order and cluster size.
    """
    base_partitions = min(math.ceil(row_count / MIN_ROWS_PER_TASK), DEFAULT_MIN_TASKS)
    num_partitions = max(
        base_partitions, math.ceil(row_count / MAX_ROWS_PER_TASK), min_tasks
    )
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def first_level(counts: Mapping[Level, int]) -> Level:
    """Return the first level in code point order, with nulls last."""
    return min(counts, key=_level_sort_key)


def rarest_level(counts: Mapping[Level, int]) -> Level:
    """Return the least frequent level, breaking ties by taking the last in code point order."""
    return max(counts, key=lambda level: (-counts[level], _level_sort_key(level)))


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns. Categorical features are one-hot encoded without the base level."""

    key: Sequence[str]
    numeric: Sequence[str]
    categorical: Sequence[str]
    base_level: Callable[[Mapping[Level, int]], Level]


def fit(
    train_df: DataFrame,
    features: FeatureSet,
    stages: Sequence[Estimator],
    min_tasks: int = 1,
    class_label: str | None = None,
) -> PipelineModel | None:
    """Fit a single pipeline that encodes the raw feature columns and then applies ``stages``.

    Return ``None`` if the input is empty or ``class_label`` has fewer than two distinct values.
    """
    category_cols = [*features.categorical, *([class_label] if class_label else [])]
    counts = {name: {} for name in category_cols}
    # Safe to collect: the model has a term per level, so the counts are no larger than the model.
    levels_df = train_df.select(*(col(name).cast("string") for name in category_cols))
    for name, level, count in code_counts(levels_df, *category_cols).collect():
        counts[name][level] = count
    row_count = sum(counts[category_cols[0]].values())
    if row_count == 0 or (class_label and len(counts.pop(class_label)) < 2):
        return None
    partitioned_df = repartition_deterministically(
        train_df, features.key, row_count, min_tasks
    )
    encoder = _build_encoding_pipeline(features, counts).fit(partitioned_df)
    with cached(
        encoder.transform(partitioned_df).select(*train_df.columns, "features")
    ) as encoded:
        return PipelineModel(
            [*encoder.stages, *Pipeline(stages=[*stages]).fit(encoded).stages]
        )


def get_feature_terms(model: PipelineModel) -> list[tuple[str, Level]]:
    """Return the ``(feature, level)`` pair for each element of the model's feature vector."""
    assembler = next(
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    )
    numeric_cols = (
        name for name in assembler.getInputCols() if name.endswith("_value")
    )
    terms = [(name.removesuffix("_value"), None) for name in numeric_cols]
    for indexer in (
        stage for stage in model.stages if isinstance(stage, StringIndexerModel)
    ):
        name = indexer.getInputCol().removesuffix("_text")
        for text in indexer.labels:
            terms.append(
                (
                    name,
                    None if text == _NULL_LEVEL else text.removeprefix(_LEVEL_PREFIX),
                )
            )
    return terms


def coefficients(spark: SparkSession, model: PipelineModel | None) -> DataFrame:
    """Return a linear or logistic model's intercept and coefficients by feature and level."""
    rows = []
    if model is not None:
        terms = [("intercept", None), *get_feature_terms(model)]
        predictor = model.stages[-1]
        values = [predictor.intercept, *predictor.coefficients.toArray()]
        rows = [
            (*term, float(value)) for term, value in zip(terms, values, strict=True)
        ]
    return create_literal_df(
        spark, rows, "feature string, level string, coefficient double"
    )


def _build_encoding_pipeline(
    features: FeatureSet, counts: Mapping[str, Mapping[Level, int]]
) -> Pipeline:
    """Build the ``features`` pipeline. Unseen levels map to the base level, null numerics to 0."""
    exprs = [
        f"CAST(coalesce({name}, 0) AS DOUBLE) AS {name}_value"
        for name in features.numeric
    ]
    input_cols = [f"{name}_value" for name in features.numeric]
    encoders = []
    for name, level_counts in counts.items():
        levels = sorted(
            level_counts.keys() - {features.base_level(level_counts)},
            key=_level_sort_key,
        )
        if not levels:
            continue
        text_col = f"{name}_text"
        index_col = f"{name}_index"
        one_hot_col = f"{name}_indicators"
        exprs.append(
            f"coalesce('{_LEVEL_PREFIX}' || {name}, '{_NULL_LEVEL}') AS {text_col}"
        )
        labels = [
            _NULL_LEVEL if level is None else _LEVEL_PREFIX + level for level in levels
        ]
        # The base level and unseen levels get the last index, which OneHotEncoder drops.
        encoders.append(
            StringIndexerModel.from_labels(labels, text_col, index_col, "keep")
        )
        encoders.append(OneHotEncoder(inputCol=index_col, outputCol=one_hot_col))
        input_cols.append(one_hot_col)
    preprocessor = SQLTransformer(
        statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__"
    )
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return Pipeline(stages=[preprocessor, *encoders, assembler])


def _level_sort_key(level: Level) -> tuple[bool, str]:
    return level is None, level or ""
