"""Grade documents with an ordinal regression on hashed text features, trained on ratings."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.llm.arrays import lengths_to_offsets
from cropledger.llm.batches import with_computed_columns
from cropledger.llm.corpus import text_or_empty
from cropledger.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from cropledger.llm.words import hash_words
from cropledger.operators.sampling import SEED, draw, is_sampled
from cropledger.sources.scratch import materialize_with_metrics

FEATURES = 2**18
GRADES = ("junk", "well formed but toxic", "clean")

# Training sample limits: the number of ratings and the total number of sparse feature entries.
TRAINING_ROWS = 20_000
TRAINING_ENTRIES = 6_000_000

_PENALTY = 0.005

# Word features far outnumber style features, so they get this weight while style features get 1.
_WORD_VALUE = 0.2

_WITHOUT_PUNCTUATION = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_BEYOND_ASCII = bytes(range(0x80, 0x100))
_SHAPES = bytes.maketrans(
    f"{ascii_uppercase}{digits}{ascii_lowercase}".encode() + _BEYOND_ASCII,
    b"A" * 26 + b"0" * 10 + b"a" * (26 + len(_BEYOND_ASCII)),
)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``grade``, an index into ``GRADES`` derived from quality and toxicity.

    The grade is null if a label it depends on is null.
    """
    grade_expr = "CASE quality WHEN 0 THEN 0 WHEN 1 THEN CASE toxic WHEN 1 THEN 1 WHEN 0 THEN 2 END END"
    return labels.select("doc_id", F.expr(grade_expr).alias("grade"))


def fit_grader(
    docs: DataFrame,
    ratings: DataFrame,
    levels: int = len(GRADES),
    training_rows: int = TRAINING_ROWS,
    training_entries: int = TRAINING_ENTRIES,
) -> OrdinalModel:
    """Fit a model that predicts ``grade``, from 0 to ``levels`` - 1, from a document's full text.

    Training uses a seeded sample of at most ``training_rows`` ratings, downsampled further if their
    texts have more than about ``training_entries`` features in total. Ratings without a matching
    ``doc_id`` or a valid grade are ignored, and duplicates each count. With no usable ratings, the
    model predicts a uniform distribution over grades.
    """
    valid_ratings = (
        ratings.select("doc_id", "grade")
        .dropna()
        .filter(F.col("grade").between(0, levels - 1))
    )
    sample = valid_ratings.orderBy(draw(["doc_id"], SEED), "grade").limit(training_rows)
    rated_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    schema = "features array<int>, values array<float>"
    featurized, metrics = materialize_with_metrics(
        with_computed_columns(
            rated_docs, text_or_empty().cast("binary"), _extract_feature_arrays, schema
        ).drop("text"),
        entries=F.sum(F.size("features")),
    )
    in_sample = is_sampled(
        ["doc_id"], training_entries / (metrics["entries"] or 1), SEED + 1
    )
    table = featurized.filter(in_sample).toArrow().sort_by("doc_id")
    features, values = (table[name].combine_chunks() for name in ("features", "values"))
    offsets = lengths_to_offsets(features.value_lengths().to_numpy())
    feature_matrix = SparseRows(
        offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
    )
    return fit_ordinal(
        feature_matrix, table["grade"].to_numpy(), levels, FEATURES, _PENALTY
    )


def with_grades(
    docs: DataFrame, model: OrdinalModel, wanted_grade: int | None = None
) -> DataFrame:
    """Add or replace ``expected_grade``, the median ``grade``, and ``tail_probability``.

    ``tail_probability`` is P(grade >= ``wanted_grade``), which defaults to the highest grade. Null
    text is graded as empty. Rows are scored independently, so duplicates are preserved.
    """
    max_grade = len(model.thresholds)
    target_grade = max_grade if wanted_grade is None else wanted_grade
    if not 1 <= target_grade <= max_grade:
        raise ValueError(f"wanted_grade must lie between 1 and {max_grade}")

    def predict(texts: pa.Array) -> dict:
        tail_probs = model.chances_above(_extract_features(texts))
        return {
            "expected_grade": tail_probs.sum(axis=1),
            "grade": (tail_probs >= 0.5).sum(axis=1),
            "tail_probability": tail_probs[:, target_grade - 1],
        }

    schema = "expected_grade double, grade int, tail_probability double"
    return with_computed_columns(docs, text_or_empty().cast("binary"), predict, schema)


def _extract_features(texts: pa.Array) -> SparseRows:
    """Hash each text's distinct words and style features into a sparse row."""
    hash_groups = [
        hash_words(group)
        for text in texts.to_pylist()
        for group in _word_and_style_features(text)
    ]
    sizes = np.array(list(map(len, hash_groups)))
    values = np.tile(np.float32([_WORD_VALUE, 1]), len(texts)).repeat(sizes)
    features = (np.concatenate(hash_groups) % np.uint64(FEATURES)).astype(np.int32)
    return SparseRows(lengths_to_offsets(sizes)[::2], features, values)


def _word_and_style_features(text: bytes) -> tuple[dict[bytes, None], list[bytes]]:
    """Return distinct words and style features (suffix shapes, binned length and type-token ratio)."""
    words = dict.fromkeys(text.lower().translate(_WITHOUT_PUNCTUATION).split())
    shapes = text.translate(_SHAPES).split()
    suffixes = sorted({shape[-3:] for shape in set(shapes)})
    length_bin = b"length %d" % math.log2(1 + len(shapes))
    diversity_bin = b"variety %d" % (10 * len(words) / (1 + len(shapes)))
    return words, [
        length_bin,
        diversity_bin,
        *(b"ending " + suffix for suffix in suffixes),
    ]


def _extract_feature_arrays(texts: pa.Array) -> dict:
    feature_matrix = _extract_features(texts)
    offsets = feature_matrix.bounds.astype(np.int32)
    return {
        "features": pa.ListArray.from_arrays(offsets, feature_matrix.features),
        "values": pa.ListArray.from_arrays(offsets, feature_matrix.values),
    }
