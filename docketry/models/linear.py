"""Regularized linear models over hashed features.

String and boolean predictors are categorical, and numeric predictors are used as is. Hashing bounds the model
size regardless of the number of firms, and null or unseen values contribute nothing to a prediction.

Most hash slots stay empty to keep collisions rare. Models are fitted on the occupied slots only, because each
iteration collects a gradient with one entry per feature, and an empty slot's coefficient is always zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    col,
    explode,
    lit,
    unwrap_udt,
)

from docketry.storage import materialize, scratch_path

MAX_FEATURES = 2**20
SLOTS_PER_VALUE = 16


@dataclass(frozen=True)
class _FeatureEncoder:
    """Encodes predictors as a ``features`` vector over the sorted hash ``slots`` occupied by the training data."""

    hasher: FeatureHasher
    slots: np.ndarray

    @classmethod
    def fit(cls, hasher: FeatureHasher, rows: DataFrame) -> _FeatureEncoder:
        occupied_slots_df = (
            hasher.transform(rows)
            .select(explode(unwrap_udt("features")["indices"]))
            .distinct()
        )
        # A model needs at least one feature, even if every predictor is null.
        return cls(
            hasher,
            np.union1d(occupied_slots_df.toArrow().column(0).to_numpy(), [0]).astype(
                np.int32
            ),
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        slots = self.slots

        @arrow_udf(VectorUDT())
        def compact_features(vectors: pa.Array) -> pa.Array:
            vector_type, _, indices, values = vectors.flatten()
            hash_indices = indices.flatten().to_numpy()
            compact_indices = np.searchsorted(slots, hash_indices, "right") - 1
            is_known = slots[compact_indices] == hash_indices
            input_offsets = indices.offsets.to_numpy()
            offsets = pa.array(
                np.append(0, np.cumsum(is_known))[input_offsets - input_offsets[0]],
                pa.int32(),
            )
            field_arrays = [
                vector_type,
                pa.array(np.full(len(vectors), len(slots), np.int32)),
                pa.ListArray.from_arrays(
                    offsets,
                    pa.array(compact_indices[is_known], pa.int32()),
                    indices.type,
                ),
                pa.ListArray.from_arrays(
                    offsets, values.flatten().filter(is_known), values.type
                ),
            ]
            return pa.StructArray.from_arrays(field_arrays, fields=list(vectors.type))

        return self.hasher.transform(rows).withColumn(
            "features", compact_features(unwrap_udt("features"))
        )


@dataclass(frozen=True)
class _TrainingSet:
    """Weighted training rows with their feature encoder and summary statistics."""

    rows: DataFrame
    encoder: _FeatureEncoder
    count: int
    mean_label: float
    varies: bool

    @classmethod
    def of(cls, weighted_df: DataFrame, predictors: Sequence[str]) -> _TrainingSet:
        weighted_df = materialize(weighted_df)
        count, label_sum, label_varies, total_cardinality = weighted_df.agg(
            F.sum("weight"),
            F.sum(col("label") * col("weight")),
            F.min("label") < F.max("label"),
            sum(approx_count_distinct(column, 0.2) + 1 for column in predictors),
        ).first()
        num_features = min(
            MAX_FEATURES, 1 << (total_cardinality * SLOTS_PER_VALUE).bit_length()
        )
        hasher = FeatureHasher(
            inputCols=list(predictors), outputCol="features", numFeatures=num_features
        )
        encoder = _FeatureEncoder.fit(hasher, weighted_df)
        return cls(
            encoder.transform(weighted_df),
            encoder,
            count or 0,
            label_sum / count if count else 0.0,
            bool(label_varies),
        )

    def settings(self, shrinkage: float) -> dict:
        """Return estimator params with a fixed L2 penalty per coefficient, which shrinks rare categories the most."""
        return {
            "weightCol": "weight",
            "regParam": shrinkage / self.count,
            "standardization": False,
            "tol": 1e-4,
        }


def with_probability(
    train_df: DataFrame,
    rows: DataFrame,
    predictors: Sequence[str],
    output_col: str,
    shrinkage: float,
) -> DataFrame:
    """Fit a logistic regression to the boolean ``label`` in ``train_df`` and add predicted probabilities to ``rows``."""
    weighted_df = train_df.groupBy(*predictors, col("label").cast("double")).agg(
        F.count("*").alias("weight")
    )
    training_set = _TrainingSet.of(
        weighted_df.toDF(*predictors, "label", "weight"), predictors
    )
    if not training_set.varies:
        return rows.withColumn(
            output_col,
            lit(
                (training_set.mean_label * training_set.count + 1)
                / (training_set.count + 2)
            ),
        )
    # Save and reload the model to drop its training summary, which would serialize the session into every task.
    model_path = scratch_path(rows.sparkSession, "model")
    LogisticRegression(**training_set.settings(shrinkage)).fit(training_set.rows).save(
        model_path
    )
    scored_df = LogisticRegressionModel.load(model_path).transform(
        training_set.encoder.transform(rows)
    )
    return scored_df.select(
        *rows.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def with_estimate(
    train_df: DataFrame,
    rows: DataFrame,
    predictors: Sequence[str],
    output_col: str,
    shrinkage: float,
) -> DataFrame:
    """Fit a ridge regression to the numeric ``label`` in ``train_df`` and add its predictions to ``rows``."""
    weighted_df = train_df.groupBy(*predictors).agg(
        avg("label").alias("label"), F.count("*").alias("weight")
    )
    training_set = _TrainingSet.of(weighted_df, predictors)
    if not training_set.varies:
        return rows.withColumn(output_col, lit(training_set.mean_label))
    model = LinearRegression(
        solver="l-bfgs", predictionCol=output_col, **training_set.settings(shrinkage)
    ).fit(training_set.rows)
    return model.transform(training_set.encoder.transform(rows)).select(
        *rows.columns, output_col
    )
