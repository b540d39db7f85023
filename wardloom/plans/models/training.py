"""Helpers for training models and persisting them in the same database as their feature source tables."""

from __future__ import annotations

import uuid
from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.sources.database import Change, Database, Snapshot

Fitted = TypeVar("Fitted", bound=Model)

# Feature hashing gives models a fixed size and avoids the need for a vocabulary.
NUM_HASHED_FEATURES = 1 << 16


def with_prior_examples(train_df: DataFrame, neutral_input: Column) -> DataFrame:
    """Append two ``neutral_input`` examples, labelled 0 and 1, to ``train_df`` (columns: input, ``label``, ``weight``).

    Their effect on real data is negligible, but they keep the model defined when the data is empty or has one label.
    """
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        neutral_input, F.col("id").cast("double"), F.lit(1)
    )
    return train_df.union(prior_df)


def hash_tokens(df: DataFrame) -> DataFrame:
    """Hash all ``tokens``, including rare ones, into a sparse binary ``features`` vector."""
    return HashingTF(
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
        inputCol="tokens",
        outputCol="features",
    ).transform(df)


def build_kmeans(num_clusters: int, seed: int) -> KMeans:
    """Build k-means with the row solver. Spark's preferred block solver fails on fewer distinct points than ``k``."""
    return KMeans(k=num_clusters, seed=seed, tol=0.01, solver="row")


def publish_model(
    database: Database, name: str, model: Model, extra_change: Change | None = None
) -> Snapshot:
    """Save ``model`` to a new directory and commit it as the current version, atomically with ``extra_change``."""
    model_path = f"{database.root}/models/{name}-{uuid.uuid4().hex[:12]}"
    model.save(model_path)
    return database.apply(
        name,
        lambda tables: (extra_change or Change())
        | Change(properties={name: model_path}),
    )


def load_model(tables: Snapshot, name: str, model_class: type[Fitted]) -> Fitted:
    if name not in tables.manifest.properties:
        raise LookupError(f"no {name} has been trained in this database")
    return model_class.load(tables.manifest.properties[name])
