"""Default word lists, used when none are provided. The noun list only covers the most common nouns in film reviews."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.text import MIN_WORD_LENGTH
from reelmood.sources.tables import SCHEMAS

# Excluded from Spark's English stop words because they can carry sentiment.
STOP_WORD_EXCLUSIONS = "cannot could ought would".split()

# Stems of negated contractions (the part before the apostrophe).
CONTRACTION_STEMS = "ain aren couldn didn doesn hadn hasn haven isn mightn mustn needn shan shouldn wasn weren won wouldn".split()

NOUNS = """
    act action actor actress adaptation adventure animal animation attempt audience award battle body book boy
    brother budget camera car career cartoon case cast chance character cinema city classic comedy comment
    company copy costume country credit critic daughter day death detail dialogue director documentary dream
    drama effect effort element emotion end ending enemy episode event example experience eye face fact family
    fan father feeling fight film flaw flick friend game genre ghost girl group guy hand heart hole horror hour
    house idea image issue job joke kid killer kind lady laugh lead level line location lot lover masterpiece
    member memory message mind minute mistake moment monster mother movie murder mystery name night novel
    number parent part performance person picture piece place play plot point problem producer production
    question reason relationship remake review role scene screen script season sequel sequence series set shot
    show sister situation song sound star story studio style subject surprise talent theme thing thriller time
    title twist version victim viewer villain voice war way word work world writer year zombie
""".split()

IRREGULAR_PLURALS = {
    "children": "child",
    "feet": "foot",
    "heroes": "hero",
    "knives": "knife",
    "lives": "life",
    "men": "man",
    "teeth": "tooth",
    "wives": "wife",
    "women": "woman",
}


def default_word_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the ``stop_words``, ``noun_lexicon`` and ``noun_exceptions`` tables. Stop words are based on Spark's."""
    spark_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    valid_words = {
        word
        for word in spark_stop_words
        if word.isalpha() and len(word) >= MIN_WORD_LENGTH
    }
    english = sorted(
        valid_words.difference(STOP_WORD_EXCLUSIONS).union(CONTRACTION_STEMS)
    )
    rows_by_table = {
        "stop_words": [(word, "english") for word in english]
        + [(word, "cloud") for word in STOP_WORD_EXCLUSIONS],
        "noun_lexicon": [
            (noun,) for noun in sorted({*NOUNS, *IRREGULAR_PLURALS.values()})
        ],
        "noun_exceptions": [(form, [base]) for form, base in IRREGULAR_PLURALS.items()],
    }
    return tuple(
        spark.createDataFrame(rows, SCHEMAS[name])
        for name, rows in rows_by_table.items()
    )
