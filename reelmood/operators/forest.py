"""Random forests. Each task trains a few complete trees on binned rows, and the forest is stored as a node table.

MLlib instead sends all trees through the driver for every group of nodes, which is slow for deep trees.
For scoring, the node table is broadcast as a few flat arrays.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, explode, get

from reelmood.functions.labels import (
    NEGATIVE,
    POSITIVE,
    RANDOM_FOREST,
    TFIDF,
    W2V,
    format_model_name,
)
from reelmood.functions.scores import safe_divide
from reelmood.functions.trees import DenseBins, SparseBins, grow_tree
from reelmood.functions.vectors import as_matrix
from reelmood.operators.frames import collect_if_small
from reelmood.operators.sampling import SEED, assign_covering_samples, stratified_sample
from reelmood.operators.training_set import TrainingSet
from reelmood.sources.scratch import materialize, create_scratch_folder

NUM_TREES = 200
MAX_DEPTH = 30

# Dense features are binned by quantile, but nearly all quantiles of a TF-IDF weight are zero. TF-IDF bins use these
# fixed upper bounds instead: zero, low and medium, with a final bin for anything higher.
TFIDF_BIN_THRESHOLDS = (0.0, 0.07, 0.14)
NUM_BINS = {TFIDF: len(TFIDF_BIN_THRESHOLDS) + 1, W2V: 32}
QUANTILE_SAMPLE_ROWS = 10_000

# Each task holds its binned training rows in memory, and tree size grows with the row count.
MAX_TRAINING_ROWS = 50_000
MAX_BROADCAST_NODES = 50_000_000

# The task count is derived from these values and the row count, so the trees are reproducible on any cluster.
PARTITIONS = 4
MAX_TREES_PER_TASK = 9

NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, positive_share double"

DENSE_CELLS_PER_STEP = 1_000_000


@dataclass(frozen=True, eq=False)
class ForestModel:
    """A named random forest over ``width`` features. ``order`` is its sort position in reports.

    In ``nodes``, each ``tree`` numbers its ``node`` IDs from 0 at the root. A row goes ``left`` if its ``feature``
    is at most the ``threshold``, otherwise ``right``. A leaf has feature -1 and predicts its ``positive_share``.
    """

    name: str
    feature_set: str
    width: int
    nodes: DataFrame
    order: int = 1

    def probability(self, features: Column) -> Column:
        """Return the ``positive_share`` of the row's leaf, averaged over all trees."""
        nodes_bc = self._broadcast
        num_features = self.width

        @arrow_udf("double")
        def forest_probability(vectors: pa.Array) -> pa.Array:
            chunk_size = max(1, DENSE_CELLS_PER_STEP // num_features)
            chunks = (
                as_matrix(vectors[start : start + chunk_size], num_features)
                for start in range(0, len(vectors), chunk_size)
            )
            return pa.array(
                np.concatenate(
                    [
                        _predict_probabilities(chunk.matrix, nodes_bc.value)
                        for chunk in chunks
                    ]
                )
            )

        return forest_probability(features)

    @cached_property
    def _broadcast(self):
        table = collect_if_small(self.nodes, MAX_BROADCAST_NODES)
        if table is None:
            raise ValueError(
                f"Forest '{self.name}' has more than {MAX_BROADCAST_NODES} nodes; fit fewer trees"
            )
        table = table.sort_by([("tree", "ascending"), ("node", "ascending")])
        nodes = {
            name: table[name].to_numpy()
            for name in ("feature", "threshold", "positive_share")
        }
        node_indices = np.arange(table.num_rows, dtype=np.int32)
        root_indices = node_indices - table["node"].to_numpy()
        is_leaf = nodes["feature"] < 0
        children = [
            np.where(is_leaf, node_indices, root_indices + table[side].to_numpy())
            for side in ("right", "left")
        ]
        nodes["children"] = np.column_stack(children)
        return self.nodes.sparkSession.sparkContext.broadcast(
            nodes | {"roots": np.unique(root_indices)}
        )


def fit_random_forest(
    training: TrainingSet,
    trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
    partitions: int = PARTITIONS,
) -> ForestModel:
    """Fit each tree on a bootstrap sample, splitting by Gini impurity over sqrt(num_features) candidate features.

    With more than ``max_training_rows`` labelled rows, each tree draws from one sample of that size (see
    ``assign_covering_samples``). A tree has fewer than two nodes per row, so this also bounds the model size.
    """
    if 2 * trees * min(training.size, max_training_rows) > MAX_BROADCAST_NODES:
        raise ValueError(
            f"The forest could exceed {MAX_BROADCAST_NODES} nodes; lower max_training_rows or trees"
        )
    bins_cls = SparseBins if training.feature_set == TFIDF else DenseBins
    num_features = training.width
    num_bins = NUM_BINS[training.feature_set]
    thresholds_bc = training.rows.sparkSession.sparkContext.broadcast(
        _compute_bin_thresholds(training, seed)
    )
    min_tasks = max(partitions, math.ceil(trees / MAX_TREES_PER_TASK))
    assignments_df, num_tasks = assign_covering_samples(
        training.rows, training.class_sizes, max_training_rows, min_tasks, trees, seed
    )

    @arrow_udf("binary")
    def bin_features(vectors: pa.Array) -> pa.Array:
        return pa.array(bins_cls.encode(vectors, thresholds_bc.value), pa.binary())

    def fit_trees(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("review_id")
        binned = bins_cls(sample["bins"].to_pylist(), num_features, num_bins)
        labels = sample["label"].to_numpy()
        tree_tables = []
        for tree_id in range(sample["sample"][0].as_py(), trees, num_tasks):
            nodes = grow_tree(
                binned,
                labels,
                thresholds_bc.value,
                max_depth,
                np.random.default_rng([abs(seed), tree_id]),
            )
            tree_tables.append(
                pa.table({"tree": np.full_like(nodes["node"], tree_id), **nodes})
            )
        return pa.concat_tables(tree_tables)

    binned_df = training.rows.select(
        "review_id", "label", bin_features(training.feature_set).alias("bins")
    )
    samples_df = binned_df.join(
        assignments_df.dropDuplicates(["review_id"]), "review_id"
    ).withColumn("sample", explode("samples"))
    grouped_samples = (
        samples_df.drop("samples")
        .repartitionById(num_tasks, "sample")
        .groupBy("sample")
    )
    nodes_df = materialize(
        grouped_samples.applyInArrow(fit_trees, NODE_SCHEMA), "forest"
    )
    return ForestModel(
        format_model_name(training.feature_set, RANDOM_FOREST),
        training.feature_set,
        training.width,
        nodes_df,
    )


def extract_forest_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> DataFrame:
    """Save an MLlib forest and read its nodes back from the Parquet files."""
    model_path = f"{create_scratch_folder(spark, 'forest')}/model"
    forest.save(model_path)
    class_weights = col("nodeData.impurityStats")
    return spark.read.parquet(f"{model_path}/data").select(
        col("treeID").alias("tree"),
        col("nodeData.id").alias("node"),
        col("nodeData.split.featureIndex").alias("feature"),
        get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
        col("nodeData.leftChild").alias("left"),
        col("nodeData.rightChild").alias("right"),
        safe_divide(
            class_weights[POSITIVE], class_weights[NEGATIVE] + class_weights[POSITIVE]
        ).alias("positive_share"),
    )


def _compute_bin_thresholds(training: TrainingSet, seed: int) -> np.ndarray:
    """Return the upper bound of every bin except the last, for each feature."""
    if training.feature_set == TFIDF:
        return np.tile(TFIDF_BIN_THRESHOLDS, (training.width, 1))
    df = training.rows
    num_bins = NUM_BINS[training.feature_set]
    if training.size > QUANTILE_SAMPLE_ROWS:
        df = stratified_sample(df, QUANTILE_SAMPLE_ROWS, training.size, seed)
    vectors = df.select(training.feature_set).toArrow()[0].combine_chunks()
    return np.quantile(
        as_matrix(vectors, training.width).matrix,
        np.arange(1, num_bins) / num_bins,
        axis=0,
    ).T


def _predict_probabilities(
    matrix: np.ndarray, nodes: dict[str, np.ndarray]
) -> np.ndarray:
    """Traverse all trees level by level and return each row's mean leaf probability."""
    num_trees, (num_rows, num_features) = len(nodes["roots"]), matrix.shape
    final_nodes = nodes["roots"].repeat(num_rows).astype(np.intp)
    current = final_nodes
    path_ids = np.arange(len(final_nodes))
    row_offsets = np.tile(num_features * np.arange(num_rows), num_trees)
    while len(current):
        features = nodes["feature"].take(current)
        # Leaves point to themselves, so finished paths are only filtered out once they exceed a quarter of the batch.
        if 4 * np.count_nonzero(features < 0) > len(current):
            final_nodes[path_ids], active = current, np.flatnonzero(features >= 0)
            current = current[active]
            path_ids = path_ids[active]
            row_offsets = row_offsets[active]
            features = features[active]
        goes_left = matrix.take(row_offsets + features) <= nodes["threshold"].take(
            current
        )
        current = nodes["children"].take(2 * current + goes_left).astype(np.intp)
    return (
        nodes["positive_share"]
        .take(final_nodes.reshape(num_trees, num_rows).T)
        .mean(axis=1)
    )
