"""Small synthetic input tables with nulls, duplicates, hot keys and malformed reports."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

POSITIVE_WORDS = ["superb", "moving", "clever", "delightful", "stories", "children"]
NEGATIVE_WORDS = ["dull", "tedious", "hollow", "clumsy", "wolves", "messes"]
NEUTRAL_WORDS = [
    "film",
    "films",
    "plot",
    "the",
    "glasses",
    "glass",
    "axes",
    "women",
    "also",
    "is",
    "xes",
    "special effects",
]

STOP_WORDS = {
    "english": ["the", "is", "not", "can", "and", "don't", "other"],
    "cloud": ["also", "the"],
}
NOUNS = [
    "film",
    "story",
    "child",
    "wolf",
    "mess",
    "glass",
    "glasses",
    "woman",
    "ax",
    "axis",
    "x",
    "s",
    "other",
    "leaf",
]
NOUN_EXCEPTIONS = {
    "children": ["child"],
    "axes": ["axis", "ax"],
    "leaves": ["leave", "leaf"],
    "films": ["filmus"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "\x1f\x85",
    "\u3000 \xa0",
    "\u200b",
    "NA",
    "null",
    "\\N",
    '"',
    '""',
    "#1, film",
    "9/10",
    "<br /><br />",
    "Superb plot.<br />Dull ending",
    "a < b but c > d <> fine < unclosed <tail",
    "see HTTP://x.example/a?b=1 and www.y.example, http and awww...cute",
    '  "So, so,"\r\nthey said \\',
    "lone\rreturn\n\nand blank lines\n",
    "İstanbul Kelvin café naïve \ufb01lm 🍿 жулма",
    "I cannot say, gonna wanna GOTTA gimme lemme cannotx",
    "superb xes moving sss others filmsss messeses womens leaves",
    "n" + "o" * 3000 + " film" + "s" * 300,
    " ".join(["unknown"] * 25),
    "dull film " * 2000,
]

TIMESTAMP = pa.timestamp("us", "UTC")
TABLE_SCHEMAS = {
    "reviews": {
        "review_id": "int64",
        "film_id": "int64",
        "source_split": "string",
        "text": "string",
        "label": "int32",
    },
    "submissions": {
        "submission_id": "int64",
        "session_id": "int64",
        "film_id": "int64",
        "submitted_at": TIMESTAMP,
        "received_at": TIMESTAMP,
        "text": "string",
    },
    "run_reports": {
        "run_id": "int64",
        "evaluation_json": "string",
        "profile_json": "string",
    },
    "stop_words": {"word": "string", "list_name": "string"},
    "noun_lexicon": {"lemma": "string"},
    "noun_exceptions": {"form": "string", "bases": pa.list_(pa.string())},
    "saved_terms": {"term": "string", "term_idx": "int32", "idf": "float64"},
    "saved_word_vectors": {"word": "string", "vector": pa.list_(pa.float32())},
    "saved_models": {
        "model": "string",
        "fold": "int32",
        "model_order": "int32",
        "feature_set": "string",
        "intercept": "float64",
        "coefficients": pa.list_(pa.float64()),
        "sigmoid_slope": "float64",
        "sigmoid_offset": "float64",
    },
}


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    records = [dict(zip(TABLE_SCHEMAS[name], row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name])),
        Path(folder, f"{name}.parquet"),
    )


def write_edge_case_tables(folder: Path, **overrides: list[tuple]) -> None:
    """Write all input tables. Each keyword argument overrides the rows of the table with that name."""
    rng = random.Random(7)
    terms = sorted(
        {
            *POSITIVE_WORDS[:4],
            *NEGATIVE_WORDS[:4],
            "film",
            "films",
            "plot",
            "story",
            "child",
            "wolf",
            "mess",
            "glass",
            "ax",
            "woman",
        }
        | {"special effects", "superb moving", "dull film", "never seen"}
    )
    tables = {
        "reviews": _reviews(rng),
        "submissions": _make_submissions(rng),
        "run_reports": _make_run_reports(),
        "stop_words": [
            (word, name) for name, words in STOP_WORDS.items() for word in words
        ],
        "noun_lexicon": [(noun,) for noun in NOUNS],
        "noun_exceptions": list(NOUN_EXCEPTIONS.items()),
        "saved_terms": [
            (term, index, rng.uniform(1, 5)) for index, term in enumerate(terms)
        ][::-1],
        "saved_word_vectors": [
            (word, [rng.gauss(0, 0.3) for _ in range(200)])
            for word in [*POSITIVE_WORDS, *NEGATIVE_WORDS, "film", "plot", "x"]
        ],
        "saved_models": _make_saved_models(rng, len(terms)),
    }
    for name, rows in (tables | overrides).items():
        write_table(folder, name, rows)


def _random_review_text(rng: random.Random, label: int) -> str:
    words = (
        NEUTRAL_WORDS
        + 3 * (POSITIVE_WORDS if label else NEGATIVE_WORDS)
        + (NEGATIVE_WORDS if label else POSITIVE_WORDS)
    )
    return " ".join(rng.choices(words, k=rng.randint(1, 40)))


def _reviews(rng: random.Random) -> list[tuple]:
    labelled = [(_random_review_text(rng, i % 2), i % 2) for i in range(140)]
    labelled += [(text, label) for text in EDGE_CASE_TEXTS for label in (0, 1)]
    labelled += [(_random_review_text(rng, 1), label) for label in (None, -1, 7)] + [
        (None, None)
    ]
    ids = [-5, 0, 2**62, *rng.sample(range(1, 10_000), len(labelled) - 3)]
    film_ids = [1, 1, 2, 3, 4, None]
    return [
        (review_id, rng.choice(film_ids), rng.choice(["train", "test"]), *row)
        for review_id, row in zip(ids, labelled)
    ]


def _make_submissions(rng: random.Random) -> list[tuple]:
    sunday_night = datetime(2025, 3, 2, 23, tzinfo=UTC)
    rows = []
    for submission_id, text in enumerate(
        [*EDGE_CASE_TEXTS, *(_random_review_text(rng, i % 2) for i in range(50))]
    ):
        received_at = sunday_night + timedelta(
            minutes=rng.choice([0, 30, 59, 60, 61, 3000])
        )
        submitted_at = rng.choice(
            [
                None,
                received_at,
                received_at - timedelta(days=3),
                received_at + timedelta(hours=2),
            ]
        )
        session_id = rng.choice([1, 1, 2, 3, 100 + submission_id, None])
        film_id = rng.choice([1, 1, 2, None])
        rows.append(
            (submission_id, session_id, film_id, submitted_at, received_at, text)
        )
    rows += [rows[0], rows[1], rows[30]] + [rows[40]] * 40
    rng.shuffle(rows)
    return rows


def _make_saved_models(rng: random.Random, term_count: int) -> list[tuple]:
    def make_row(
        name: str,
        fold: int,
        order: int,
        slope: float | None = None,
        offset: float | None = None,
    ) -> tuple:
        uses_tfidf = name.startswith("TF-IDF")
        coefficients = rng.choices(
            [-2.0, -0.5, 0.0, 0.5, 2.0], k=term_count if uses_tfidf else 200
        )
        return (
            name,
            fold,
            order,
            "tfidf" if uses_tfidf else "w2v",
            rng.uniform(-0.3, 0.3),
            coefficients,
            slope,
            offset,
        )

    calibrations = [(2.0, 0.1), (None, -0.2), (1.5, None)]
    return [
        *(
            make_row("Word2Vec + SVM", fold, 5, *sigmoid)
            for fold, sigmoid in enumerate(calibrations)
        ),
        make_row("TF-IDF + Naive Bayes", 0, 1),
        make_row("TF-IDF + Logistic Regression", 0, 2),
        *(
            make_row("TF-IDF + SVM", fold, 3, 2.0 + fold, 0.1 * fold)
            for fold in (2, 0, 1)
        ),
        make_row("Word2Vec + Logistic Regression", 0, 4),
    ]


def _make_run_reports() -> list[tuple]:
    def make_metrics(f1: float, accuracy: float) -> dict:
        row = {"precision": 0.75, "recall": 0.5, "f1-score": 0.6, "support": 4.0}
        report = {
            "0": row,
            "1": row,
            "accuracy": accuracy,
            "macro avg": row,
            "weighted avg": row | {"support": 8.0},
        }
        return {
            "accuracy": accuracy,
            "precision": 0.8333,
            "recall": accuracy,
            "f1_score": f1,
            "confusion_matrix": [[4, 0], [2, 2]],
            "classification_report": report,
        }

    tied_models = {
        "Word2Vec + SVM": make_metrics(0.7333, 0.75),
        "TF-IDF + Naive Bayes": make_metrics(0.7333, 0.9),
    }
    evaluation = json.dumps(
        tied_models | {"TF-IDF + Logistic Regression": make_metrics(0.5, 0.5)}, indent=2
    )
    corpus_stats = {
        "total_reviews": 1234567,
        "positive_reviews": 4,
        "negative_reviews": 3,
        "avg_review_length": 10.5,
    }
    top_words = {
        "top_positive_words": {"zebra": 3, "apple": 3, "mango": 1},
        "top_negative_words": {"none": 0},
        "top_all_words": {f"word{i}": 25 - i for i in range(24)} | {"late": 99},
    }
    profile = json.dumps(corpus_stats | top_words, indent=2)
    report_pairs = [
        (evaluation, profile),
        (None, profile),
        (evaluation, None),
        ("", ""),
        (evaluation[:-1], profile[:-1]),
        (evaluation[:400], profile[:150]),
        (evaluation + " trailing", profile + profile),
        ("{}", "{}"),
        ("[]", "null"),
        (
            json.dumps({"TF-IDF + Naive Bayes": {"f1_score": 0.25}}),
            json.dumps(corpus_stats | {"top_all_words": {}}),
        ),
        (json.dumps({"TF-IDF + SVM": {"accuracy": 1}}), f" \n{profile}\n"),
    ]
    return [(run_id, *pair) for run_id, pair in enumerate(report_pairs)]
