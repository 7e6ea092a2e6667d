"""A quality classifier using a linear support vector machine with naive Bayes features (NBSVM).

See Wang and Manning, "Baselines and bigrams" (2012). A text is represented as a set of hashed
n-grams. Each indicator is scaled by its log-count ratio between good and bad texts, and the SVM is
trained on the scaled vectors with hinge loss, using dual coordinate descent (Hsieh et al., 2008).
"""

import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import filter_documents, sanitized_text
from tillbook.storage.scratch import scratch_scope, stage

WORD_BUCKETS = 2**18
SHAPE_BUCKETS = 2**16
FEATURES = WORD_BUCKETS + SHAPE_BUCKETS

_MAX_BROADCAST_LABELS = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Word shapes map capitals to 'A', other letters to 'a' and digits to '0', with runs collapsed.
_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


def extract_ngram_features(text: bytes) -> np.ndarray:
    """Return the sorted, distinct hash buckets of word 1- and 2-grams and shape 1- to 4-grams.

    A word that repeats the previous word gets a special shape. Shape features generalise to words
    and languages not seen in the training data.
    """
    char_classes = np.frombuffer(text.translate(_SHAPES), np.uint8)
    words = _hash_words(text.lower())
    shapes = _hash_words(
        char_classes[np.diff(char_classes, prepend=np.uint8(ord(" "))) != 0].tobytes()
    )
    shapes[1:][words[1:] == words[:-1]] = 1
    buckets = np.concatenate(
        [
            _hash_ngrams(words, 2) % WORD_BUCKETS,
            WORD_BUCKETS + _hash_ngrams(shapes, 4) % SHAPE_BUCKETS,
        ]
    ).astype(np.int32)
    buckets.sort()
    return buckets[np.diff(buckets, prepend=-1) > 0]


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, text.split()), np.uint64)


def _hash_ngrams(items: np.ndarray, max_n: int) -> np.ndarray:
    ngrams = [items * _MIX]
    for length in range(1, max_n):
        ngrams.append((ngrams[-1][:-1] + items[length:]) * _MIX)
    return np.concatenate(ngrams) >> 40


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Scale indicators by their ratios, then L2-normalise word and shape features separately.

    Otherwise the word features of a long text would dominate its few shape features.
    """
    values = ratios[features]
    for part in np.split(values, [np.searchsorted(features, WORD_BUCKETS)]):
        part /= np.sqrt(part @ part) or 1
    return values


@dataclass(frozen=True)
class QualityModel:
    """One log-count ratio and one weight per feature, and the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    cost: float = 1.0,
    max_examples: int = 10_000,
    max_indicators: int = 8_000_000,
) -> QualityModel:
    """Train the classifier on ``labels_df`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    Log-count ratios are computed over all labelled texts. The support vector machine is fitted on
    a deterministic sample of at most ``max_examples`` texts and ``max_indicators`` n-grams, with
    each class limited to half. ``cost`` is the penalty for margin violations.

    Invalid and null labels are skipped, as are ids with no matching document. An id with
    conflicting labels counts as bad. With no training examples, every text scores 0.5.
    """
    with scratch_scope(docs_df.sparkSession):
        examples_df = stage(_labelled_features(docs_df, labels_df))
        ratios = _log_count_ratios(examples_df)
        sample = _sample_per_class(examples_df, max_examples // 2, max_indicators // 2)

    features = [
        np.frombuffer(packed.as_buffer(), np.int32) for packed in sample["features"]
    ]
    vectors = [(indices, _scale_features(indices, ratios)) for indices in features]
    signed_labels = 2.0 * sample["label"].to_numpy() - 1
    return QualityModel(
        ratios, *dual_coordinate_descent(vectors, signed_labels, FEATURES, cost)
    )


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

    The score is a logistic function of the margin, not a calibrated probability. It depends only on
    the full text; null and empty texts are scored by the intercept alone. Requires no shuffle and
    preserves all rows, including duplicates and null ids. Other columns are passed through unless
    an output column has the same name. Empty input gives empty output.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        ratios, weights, bias = broadcast_model.value
        features = (extract_ngram_features(text.as_py()) for text in texts)
        margins = np.fromiter(
            (
                weights[indices] @ _scale_features(indices, ratios)
                for indices in features
            ),
            float,
        )
        return pa.array((1 + np.tanh(margins + bias)) / 2)

    scored_df = docs_df.withColumn(
        "score", quality_score(sanitized_text().cast("binary"))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that ``score_quality`` classifies as good, unchanged."""
    is_good = F.col("predicted") == 1
    return filter_documents(
        docs_df, ["text"], lambda df: score_quality(df, model), is_good
    )


def dual_coordinate_descent(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.01,
    max_passes: int = 30,
) -> tuple[np.ndarray, float]:
    """Return weights w and bias b that minimise (|w|^2 + b^2) / 2 + ``cost`` * total hinge loss.

    ``vectors`` are sparse (indices, values) pairs, and ``labels`` are their classes, 1 or -1.
    """
    weights, bias = np.zeros(n_features), 0.0
    duals = np.zeros(len(vectors))
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_update = 0.0
        for i in rng.permutation(len(vectors)):
            indices, values = vectors[i]
            gradient = labels[i] * (weights[indices] @ values + bias) - 1
            delta = (
                min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            )
            if delta:
                duals[i] += delta
                weights[indices] += delta * labels[i] * values
                bias += delta * labels[i]
                max_update = max(max_update, abs(delta) * hessian_diag[i])
        if max_update < tolerance:
            break
    return weights, float(bias)


def _labelled_features(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    valid_df = labels_df.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    lookup_df = valid_df.groupBy("doc_id").agg(F.min("label").alias("label"))
    if valid_df.count() <= _MAX_BROADCAST_LABELS:
        lookup_df = F.broadcast(lookup_df)

    @F.arrow_udf("binary")
    def extract_packed_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_ngram_features(text.as_py()).tobytes() for text in texts],
            pa.binary(),
        )

    return (
        docs_df.select("doc_id", sanitized_text().cast("binary").alias("text"))
        .join(lookup_df, "doc_id")
        .withColumns(
            {"draw": F.xxhash64("text"), "features": extract_packed_features("text")}
        )
        .select("label", "draw", "features", (F.length("features") / 4).alias("size"))
    )


def _log_count_ratios(examples_df: DataFrame) -> np.ndarray:
    """Compute log(p / q) of smoothed, normalised counts in good and bad texts; 0 if unseen."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for label, features in zip(batch["label"].to_pylist(), batch["features"]):
                counts[label, np.frombuffer(features.as_buffer(), np.int32)] += 1
        observed = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "feature": observed,
                "bad": counts[0, observed],
                "good": counts[1, observed],
            }
        )

    totals = (
        examples_df.select("label", "features")
        .mapInArrow(count_features, "feature long, bad long, good long")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    n_bad, n_good = (totals[name].to_numpy() + 1 for name in ("bad", "good"))
    ratios = np.zeros(FEATURES, np.float32)
    ratios[totals["feature"].to_numpy()] = np.log(n_good / n_good.sum()) - np.log(
        n_bad / n_bad.sum()
    )
    return ratios


def _sample_per_class(
    examples_df: DataFrame, examples_per_class: int, indicators_per_class: int
) -> pa.Table:
    """Sample the distinct texts with the lowest hashes in each class, within both limits."""
    in_sample = F.lit(False)
    for label in (0, 1):
        in_class = F.col("label") == label
        sizes_df = examples_df.filter(in_class).select("draw", "size").distinct()
        candidates = sizes_df.orderBy("draw").limit(examples_per_class).toArrow()
        selected_hashes = candidates["draw"].to_numpy()[
            np.cumsum(candidates["size"]) <= indicators_per_class
        ]
        if len(selected_hashes):
            in_sample |= in_class & (F.col("draw") <= int(selected_hashes[-1]))
    sample = examples_df.filter(in_sample).distinct().toArrow()
    return sample.sort_by([("draw", "ascending"), ("label", "ascending")])
