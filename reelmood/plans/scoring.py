"""Jobs that classify submissions with saved models and explain the predictions. Redeliveries are deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, avg, col, count, count_if, inline, lit

from reelmood.functions.labels import (
    DEFAULT_MODEL,
    NEGATIVE,
    POSITIVE,
    SVM,
    TFIDF,
    format_model_name,
    label_to_sentiment,
)
from reelmood.functions.scores import margin_to_confidence, margin_to_prediction
from reelmood.operators.explanation import (
    ANALYSIS_COLUMNS,
    NUM_TOP_TERMS,
    analyses_by_model,
    with_model_predictions,
)
from reelmood.operators.frames import explode_structs
from reelmood.operators.linear import compute_margins
from reelmood.operators.metrics import agreement
from reelmood.operators.preprocessing import WordLists, preprocess
from reelmood.operators.ranking import top_k_per_group
from reelmood.operators.scoring import ModelSet
from reelmood.operators.submissions import (
    deduplicate_deliveries,
    get_rejected_submissions,
    validate_submission_rows,
)
from reelmood.plans.evaluation import publish_evaluation
from reelmood.plans.inputs import (
    read_accepted_deliveries,
    read_labelled_reviews,
    load_analyzer,
    load_word_lists,
    tokenize_texts,
)
from reelmood.sources.folders import publish_table
from reelmood.sources.model_store import load_models
from reelmood.sources.scratch import resolve_output_folder
from reelmood.sources.tables import read_table


def validate_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate submissions for scoring and write rejected ones, with the reason, to ``<output_dir>/refused``."""
    output_dir = resolve_output_folder(spark, output_dir)
    statuses = publish_table(
        validate_submission_rows(read_table(spark, data_dir, "submissions")),
        f"{output_dir}/statuses",
    )
    publish_table(get_rejected_submissions(statuses), f"{output_dir}/refused")
    return statuses


def analyze_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model: str = DEFAULT_MODEL,
    default_word_lists: bool = False,
) -> DataFrame:
    """Classify each submission with a saved model and return the prediction, confidence and most influential terms.

    Models without per-term coefficients return a token preview instead of the top terms.
    Results are written to ``<output_dir>/analyses``, and null or blank submissions to ``<output_dir>/refused``.
    """
    analyzer = load_analyzer(spark, data_dir, model_dir, model, default_word_lists)
    output_dir = resolve_output_folder(spark, output_dir)
    _publish_rejected_submissions(spark, data_dir, output_dir)
    analyzed = analyzer.analyze(read_accepted_deliveries(spark, data_dir))
    return publish_table(
        deduplicate_deliveries(analyzed, *ANALYSIS_COLUMNS), f"{output_dir}/analyses"
    )


def analyze_with_any_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    models: Sequence[str] = (),
    default_word_lists: bool = False,
) -> DataFrame:
    """Analyze each submission with the named saved models (all by default) in a single pass over the texts.

    Each row has ``top_terms``, or a ``token_preview`` if the model has no per-term coefficients or the text has no
    in-vocabulary terms. If a named model is missing, the job fails before scoring or writing anything. Results are
    written to ``<output_dir>/analyses_by_model``, and null or blank submissions to ``<output_dir>/refused``.
    """
    model_set = load_models(spark, model_dir or data_dir, *models)
    word_lists = load_word_lists(spark, data_dir, default_word_lists)
    output_dir = resolve_output_folder(spark, output_dir)
    _publish_rejected_submissions(spark, data_dir, output_dir)
    scored = with_model_predictions(
        preprocess(read_accepted_deliveries(spark, data_dir), word_lists),
        model_set,
        "submission_id",
    )
    analyses = analyses_by_model(
        deduplicate_deliveries(scored, "preview", "opinions"), "submission_id"
    )
    return publish_table(analyses, f"{output_dir}/analyses_by_model")


def score_with_saved_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Classify each submission with every saved model."""
    model_set = load_models(spark, model_dir or data_dir)
    return _score_and_deduplicate(
        model_set, tokenize_texts(read_accepted_deliveries(spark, data_dir), data_dir)
    )


def score_with_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate saved models on the labelled reviews, publish the results and classify submissions with the best one."""
    model_set = load_models(spark, model_dir or data_dir)
    word_lists = WordLists.read(spark, data_dir)
    metrics = publish_evaluation(
        model_set,
        preprocess(read_labelled_reviews(spark, data_dir), word_lists),
        output_dir,
    )
    best_model = model_set.only(metrics.where("is_best").first().model)
    return _score_and_deduplicate(
        best_model, preprocess(read_accepted_deliveries(spark, data_dir), word_lists)
    )


def svm_margin_confidence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each submission with each uncalibrated fold of the saved SVM, deriving a confidence from the margin."""
    classifier = load_models(
        spark, model_dir or data_dir, format_model_name(TFIDF, SVM)
    )
    members = classifier.models[0].members
    weights = classifier.vocabulary.weights(col("tokens"))
    submissions = tokenize_texts(read_accepted_deliveries(spark, data_dir), data_dir)
    fold_margins = (
        deduplicate_deliveries(
            submissions, compute_margins(spark, weights, members).alias("margin")
        )
        .withColumn("fold", lit([member.fold for member in members]))
        .select("submission_id", inline(arrays_zip("fold", "margin")))
    )
    margin = col("margin")
    return fold_margins.withColumns(
        {
            "prediction": margin_to_prediction(margin),
            "confidence": margin_to_confidence(margin),
        }
    )


def top_term_impacts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each submission's ten most influential terms under the default model, with their signed impact."""
    analyzed = load_analyzer(spark, data_dir, model_dir).analyze(
        read_accepted_deliveries(spark, data_dir)
    )
    return explode_structs(
        deduplicate_deliveries(analyzed, "impacts"), col("impacts"), "submission_id"
    )


def model_agreement(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the prediction agreement rate for each pair of saved models. No labels are required."""
    model_set = load_models(spark, model_dir or data_dir)
    scored = model_set.with_probabilities(
        tokenize_texts(read_accepted_deliveries(spark, data_dir), data_dir),
        "submission_id",
    )
    return agreement(
        deduplicate_deliveries(scored, "probabilities"), model_set.predictions()
    )


def film_audience_reaction(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Aggregate the predicted sentiment of submissions by film."""
    classified = load_analyzer(spark, data_dir, model_dir).classify(
        _read_film_submissions(spark, data_dir)
    )
    predictions = deduplicate_deliveries(
        classified, "film_id", "prediction", "confidence"
    )
    positive_count = count_if(col("prediction") == POSITIVE)
    return predictions.groupBy("film_id").agg(
        count("*").alias("submission_count"),
        positive_count.alias("positive_count"),
        count_if(col("prediction") == NEGATIVE).alias("negative_count"),
        (positive_count / count("*")).alias("positive_share"),
        avg("confidence").alias("mean_confidence"),
    )


def film_key_terms(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each film's top ten positive and top ten negative terms by frequency in its submissions' explanations."""
    analyzed = load_analyzer(spark, data_dir, model_dir).analyze(
        _read_film_submissions(spark, data_dir)
    )
    explanations = deduplicate_deliveries(analyzed, "film_id", "impacts")
    direction = label_to_sentiment(margin_to_prediction(col("impact")))
    mention_counts = (
        explode_structs(explanations, col("impacts"), "film_id")
        .where(col("impact") != 0)
        .groupBy("film_id", direction.alias("direction"), "term")
        .agg(count("*").alias("mentions"))
    )
    ranked = top_k_per_group(
        mention_counts, ["film_id", "direction"], col("mentions"), "term", NUM_TOP_TERMS
    )
    return ranked.select("film_id", "direction", "rank", "term", "mentions")


def _publish_rejected_submissions(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    publish_table(
        get_rejected_submissions(
            validate_submission_rows(read_table(spark, data_dir, "submissions"))
        ),
        f"{output_dir}/refused",
    )


def _score_and_deduplicate(model_set: ModelSet, submissions: DataFrame) -> DataFrame:
    scored = deduplicate_deliveries(
        model_set.with_probabilities(submissions, "submission_id"), "probabilities"
    )
    return model_set.verdicts(scored, "submission_id").select(
        "submission_id", "model", "prediction", "confidence"
    )


def _read_film_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_accepted_deliveries(spark, data_dir).where(col("film_id").isNotNull())
