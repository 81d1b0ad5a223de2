"""Score texts with multiple models in a single pass, without a shuffle."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from reelmood.functions.labels import TFIDF
from reelmood.functions.scores import confidence, predict
from reelmood.operators.forest import ForestModel
from reelmood.operators.frames import with_udf_barrier
from reelmood.operators.linear import LinearModel, predict_linear_probabilities
from reelmood.operators.tfidf import Vocabulary
from reelmood.operators.word_vectors import WordVectors

Model = LinearModel | ForestModel


@dataclass(frozen=True)
class ModelSet:
    """A set of classifiers and their featurizers (vocabulary and word vectors)."""

    models: Sequence[Model]
    features: Sequence[Vocabulary | WordVectors]

    def __post_init__(self):
        widths = {
            featurizer.feature_set: featurizer.width for featurizer in self.features
        }
        for model in self.models:
            if model.width != widths.get(model.feature_set):
                raise ValueError(
                    f"Model '{model.name}' expects {model.width} '{model.feature_set}' features, "
                    f"but {widths.get(model.feature_set, 0)} come with it"
                )

    @classmethod
    def numbered(
        cls, models: Iterable[Model], features: Sequence[Vocabulary | WordVectors]
    ) -> "ModelSet":
        """Create a model set, setting each model's ``order`` to its one-based position."""
        return cls(
            [replace(model, order=order) for order, model in enumerate(models, 1)],
            features,
        )

    @property
    def vocabulary(self) -> Vocabulary | None:
        return next(
            (
                featurizer
                for featurizer in self.features
                if featurizer.feature_set == TFIDF
            ),
            None,
        )

    @property
    def needs_join(self) -> bool:
        """Whether any featurizer uses a table that is too large to broadcast."""
        return any(featurizer.needs_join for featurizer in self.features)

    def only(self, name: str) -> "ModelSet":
        """Return a model set containing only the named model and its featurizer."""
        (model,) = (model for model in self.models if model.name == name)
        featurizers = [
            featurizer
            for featurizer in self.features
            if featurizer.feature_set == model.feature_set
        ]
        return replace(self, models=[model], features=featurizers)

    def names(self, spark: SparkSession) -> DataFrame:
        """Return one row per model, with ``model`` and ``model_order``."""
        model_structs = array(
            *(struct(*_model_identity_columns(model)) for model in self.models)
        )
        return spark.range(1, numPartitions=1).select(inline(model_structs))

    def score(self, tokenized: DataFrame, *keep_cols: str) -> DataFrame:
        """Return one row per text and model, with ``probability``, ``prediction``, ``confidence`` and ``keep_cols``."""
        return self.verdicts(self.with_probabilities(tokenized, *keep_cols), *keep_cols)

    def with_probabilities(self, tokenized: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and ``probabilities``, an array of each model's positive-class probability."""
        probabilities = self.probabilities(tokenized.sparkSession).alias(
            "probabilities"
        )
        return self.with_features(tokenized, *keep_cols).select(
            *keep_cols, probabilities
        )

    def with_features(self, tokenized: DataFrame, *keep_cols: str) -> DataFrame:
        """Select ``keep_cols`` and ``tokens``, and add a column for each feature set."""
        df = tokenized.select(*dict.fromkeys([*keep_cols, "tokens"]))
        if len(self.features) > 1:
            df = with_udf_barrier(df, "tokens")
        for featurizer in self.features:
            df = featurizer.transform(df)
        return df

    def probabilities(self, spark: SparkSession) -> Column:
        """Build an array of each model's positive-class probability from the ``with_features`` columns."""
        probabilities = {}
        for featurizer in self.features:
            models = [
                model
                for model in self.models
                if model.feature_set == featurizer.feature_set
            ]
            vectors = col(featurizer.feature_set)
            if linear_models := [
                model for model in models if isinstance(model, LinearModel)
            ]:
                probabilities |= predict_linear_probabilities(
                    spark, vectors, linear_models
                )
            probabilities |= {
                model: model.probability(vectors)
                for model in models
                if isinstance(model, ForestModel)
            }
        return array(*(probabilities[model] for model in self.models))

    def predictions(self) -> dict[str, Column]:
        """Map each model name to its prediction expression over the ``probabilities`` column."""
        return {
            model.name: predict(col("probabilities")[i])
            for i, model in enumerate(self.models)
        }

    def verdicts(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Explode ``probabilities`` into one row per text and model, with the output schema of ``score``."""
        model_structs = (
            struct(
                *_model_identity_columns(model),
                col("probabilities")[i].alias("probability"),
            )
            for i, model in enumerate(self.models)
        )
        probability = col("probability")
        by_model = df.select(*keep_cols, inline(array(*model_structs)))
        return by_model.withColumns(
            {"prediction": predict(probability), "confidence": confidence(probability)}
        )


def _model_identity_columns(model: Model) -> tuple[Column, Column]:
    return lit(model.name).alias("model"), lit(model.order).alias("model_order")
