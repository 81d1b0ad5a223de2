"""Save and load model sets.

A model set is a folder of tables: ``saved_terms`` and ``saved_word_vectors`` for the features,
``saved_models`` for linear classifiers, and ``saved_forests`` with ``saved_trees`` for forests.
Classifier tables are partitioned by model slug. The set is published atomically as one version, so a
classifier is never loaded with a vocabulary from another version.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from reelmood.functions.labels import TFIDF, W2V, slugify_model_name
from reelmood.operators.forest import ForestModel
from reelmood.operators.frames import collect_if_small
from reelmood.operators.linear import Hyperplane, LinearModel
from reelmood.operators.scoring import ModelSet
from reelmood.operators.tfidf import Vocabulary
from reelmood.operators.word_vectors import WordVectors
from reelmood.sources.folders import (
    exists,
    last_version_number,
    new_version,
    require_version,
)
from reelmood.sources.tables import SCHEMAS, read_table, table_path

FEATURE_TABLES = {TFIDF: "saved_terms", W2V: "saved_word_vectors"}
MAX_MODEL_ROWS = 1000
INTERCEPT = "(intercept)"


def save_models(model_set: ModelSet, path: str) -> None:
    """Publish a model set as the current version at ``path``."""
    spark = model_set.features[0].table.sparkSession
    with new_version(spark, path) as folder:
        for features in model_set.features:
            features.table.write.parquet(
                table_path(folder, FEATURE_TABLES[features.feature_set])
            )
        if linear_models := [
            model for model in model_set.models if isinstance(model, LinearModel)
        ]:
            _save_linear(spark, linear_models, folder)
        if forest_models := [
            model for model in model_set.models if isinstance(model, ForestModel)
        ]:
            _save_forests(spark, forest_models, folder)


def save_features(table: DataFrame, feature_set: str, path: str) -> DataFrame:
    """Publish a vocabulary or word vectors without classifiers, and return the stored table."""
    with new_version(table.sparkSession, path) as folder:
        output_path = table_path(folder, FEATURE_TABLES[feature_set])
        table.write.parquet(output_path)
    return table.sparkSession.read.schema(table.schema).parquet(output_path)


def load_models(spark: SparkSession, path: str, *names: str) -> ModelSet:
    """Load the named models (all by default) and the features they require.

    ``path`` is either a versioned path written by ``save_models`` or a folder containing the tables.
    Fails fast on missing, incomplete or mismatched artifacts, before any text is scored.
    """
    folder = _resolve_model_folder(spark, path)
    models = [*_load_linear(spark, folder, names), *_load_forests(spark, folder, names)]
    if missing := set(names) - {model.name for model in models}:
        raise FileNotFoundError(
            f"{path} holds no classifier named {', '.join(sorted(missing))}; train one first"
        )
    if not models:
        raise FileNotFoundError(f"{path} holds no classifiers; train them first")
    features = [
        load_features(spark, folder, name)
        for name in sorted({model.feature_set for model in models})
    ]
    return ModelSet(
        sorted(models, key=lambda model: (model.order, model.name)), features
    )


def load_features(
    spark: SparkSession, path: str, feature_set: str
) -> Vocabulary | WordVectors:
    """Load the vocabulary or the word vectors of a model set."""
    return (Vocabulary if feature_set == TFIDF else WordVectors)(
        read_features(spark, path, feature_set)
    )


def read_features(spark: SparkSession, path: str, feature_set: str) -> DataFrame:
    """Read the vocabulary or word vector table of a model set."""
    folder = _resolve_model_folder(spark, path)
    name = FEATURE_TABLES[feature_set]
    if not exists(spark, table_path(folder, name)):
        raise FileNotFoundError(
            f"{path} lacks the table {name}, which '{feature_set}' features are made from"
        )
    return read_table(spark, folder, name)


def read_coefficients(spark: SparkSession, path: str) -> DataFrame:
    """Read linear TF-IDF coefficients: one row per ``model``, ``fold`` and ``term``, plus one per intercept."""
    folder = _resolve_model_folder(spark, path)
    models_df = read_table(spark, folder, "saved_models").where(
        col("feature_set") == TFIDF
    )
    coef_df = models_df.select(
        "model", "fold", posexplode("coefficients").alias("term_idx", "coefficient")
    )
    term_coef_df = coef_df.join(read_features(spark, folder, TFIDF), "term_idx").select(
        "model", "fold", "term", "coefficient"
    )
    return term_coef_df.union(
        models_df.select("model", "fold", lit(INTERCEPT), "intercept")
    )


def _resolve_model_folder(spark: SparkSession, path: str) -> str:
    return require_version(spark, path) if last_version_number(spark, path) else path


def _save_linear(
    spark: SparkSession, models: Sequence[LinearModel], folder: str
) -> None:
    rows = [
        {
            **vars(member),
            "coefficients": member.coefficients.tolist(),
            "model": model.name,
            "model_order": model.order,
            "feature_set": model.feature_set,
        }
        for model in models
        for member in model.members
    ]
    _write_by_slug(
        spark.createDataFrame(rows, SCHEMAS["saved_models"]), folder, "saved_models"
    )


def _save_forests(
    spark: SparkSession, models: Sequence[ForestModel], folder: str
) -> None:
    rows = [
        (model.name, model.order, model.feature_set, model.width) for model in models
    ]
    _write_by_slug(
        spark.createDataFrame(rows, SCHEMAS["saved_forests"]), folder, "saved_forests"
    )
    node_dfs = (model.nodes.withColumn("model", lit(model.name)) for model in models)
    _write_by_slug(reduce(DataFrame.unionByName, node_dfs), folder, "saved_trees")


def _write_by_slug(rows: DataFrame, folder: str, table: str) -> None:
    rows.withColumn("slug", slugify_model_name(col("model"))).write.partitionBy(
        "slug"
    ).parquet(table_path(folder, table))


def _load_linear(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[LinearModel]:
    members_by_model = defaultdict(dict)
    for row in _read_rows(spark, folder, "saved_models", names):
        members_by_model[row["model"], row["feature_set"], row["model_order"]][
            row["fold"]
        ] = Hyperplane(
            row["intercept"],
            np.array(row["coefficients"]),
            row["fold"],
            row["sigmoid_slope"],
            row["sigmoid_offset"],
        )
    return [
        LinearModel(
            name, feature_set, tuple(members[fold] for fold in sorted(members)), order
        )
        for (name, feature_set, order), members in members_by_model.items()
    ]


def _load_forests(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[ForestModel]:
    def read_nodes(name: str) -> DataFrame:
        return (
            read_table(spark, folder, "saved_trees")
            .where(col("model") == name)
            .drop("model", "slug")
        )

    return [
        ForestModel(
            row["model"],
            row["feature_set"],
            row["width"],
            read_nodes(row["model"]),
            row["model_order"],
        )
        for row in _read_rows(spark, folder, "saved_forests", names)
    ]


def _read_rows(
    spark: SparkSession, folder: str, table: str, names: Sequence[str]
) -> list[dict]:
    if not exists(spark, table_path(folder, table)):
        return []
    models_df = read_table(spark, folder, table)
    rows = collect_if_small(
        models_df.where(col("model").isin(*names)) if names else models_df,
        MAX_MODEL_ROWS,
    )
    if rows is None:
        raise ValueError(
            f"{table} in {folder} has more than {MAX_MODEL_ROWS} rows; name the models to load"
        )
    return rows.to_pylist()
