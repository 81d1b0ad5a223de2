"""Class labels, model names and their formatting in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, lower, replace, translate, when

NEGATIVE, POSITIVE = 0, 1
CLASS_NAMES = {NEGATIVE: "negative", POSITIVE: "positive"}
UNLABELLED = "unlabelled"

# Feature set codes (also used as column names) and their long and short report titles.
TFIDF, W2V = "tfidf", "w2v"
FEATURE_TITLES = {TFIDF: "TF-IDF", W2V: "Word2Vec"}
SHORT_FEATURE_TITLES = {TFIDF: "TFIDF", W2V: "W2V"}

NAIVE_BAYES = "Naive Bayes"
LOGISTIC_REGRESSION = "Logistic Regression"
SVM = "SVM"
RANDOM_FOREST = "Random Forest"


def format_model_name(feature_set: str, classifier: str) -> str:
    """Return the name under which a model is saved and reported, such as ``TF-IDF + SVM``."""
    return f"{FEATURE_TITLES[feature_set]} + {classifier}"


DEFAULT_MODEL = format_model_name(TFIDF, LOGISTIC_REGRESSION)


def is_labelled(label: Column) -> Column:
    """Check whether the label is a valid class rather than null or an out-of-range value such as a rating."""
    return label.isin(*CLASS_NAMES)


def label_to_sentiment(label: Column, default: str | None = None) -> Column:
    """Map 0 to ``negative``, 1 to ``positive`` and anything else to ``default``."""
    return (
        when(label == NEGATIVE, CLASS_NAMES[NEGATIVE])
        .when(label == POSITIVE, CLASS_NAMES[POSITIVE])
        .otherwise(default)
    )


def slugify_model_name(name: Column) -> Column:
    """Convert a model name to a file name slug, such as ``tfidf_naive_bayes``."""
    for feature_set in FEATURE_TITLES:
        name = replace(
            name, lit(format_model_name(feature_set, "")), lit(f"{feature_set}_")
        )
    return translate(lower(name), " ", "_")


def shorten_model_name(name: Column) -> Column:
    """Abbreviate a model name for chart axes, such as ``W2V: SVM``."""
    for feature_set, title in SHORT_FEATURE_TITLES.items():
        name = replace(name, lit(format_model_name(feature_set, "")), lit(f"{title}: "))
    return name


def format_score(score: Column) -> Column:
    """Format a score to exactly four decimal places, preserving nulls."""
    return when(score.isNotNull(), format_string("%.4f", score))


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage with two decimal places, such as ``87.50%``, preserving nulls."""
    return when(fraction.isNotNull(), format_string("%.2f%%", fraction * 100))
