"""A document quality classifier trained with positive-unlabelled (PU) learning.

Training minimises the non-negative risk of Kiryo et al. (2017). The required class prior, the
fraction of good documents in the corpus, comes from best-bin estimation (Garg et al., 2021).
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from shoptrail.llm.ragged import RaggedArray
from shoptrail.llm.tables import Workspace
from shoptrail.llm.tasks import (
    ArrayIterator,
    BatchIterator,
    Columns,
    map_batches,
    map_column,
    sum_over_tasks,
    split_text_batches,
)
from shoptrail.llm.words import hash_shingles, hash_words_with_lengths

LossGradient = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = (
    bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    b" ",
    b"\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+=@^_`|~",
    b"/<>[\\]{}",
)
_BYTE_CLASS_MASK = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
_WORD_LENGTH_THRESHOLDS = (2, 4, 8, 16)
_REPETITION_NGRAM_SIZES = (1, 3)
_WORD_BUCKETS = 64
# Smoothing terms added to the denominators of ratio features to reduce noise in short texts.
_EXTRA_WORDS, _EXTRA_BYTES = 10, 60
_NUM_FEATURES = (
    len(_BYTE_CLASSES)
    + len(_WORD_LENGTH_THRESHOLDS)
    + len(_REPETITION_NGRAM_SIZES)
    + _WORD_BUCKETS
    + 2
)
# Prevents standardisation from amplifying near-constant features.
_MIN_FEATURE_SCALE = 0.05

_HIDDEN_UNITS = 16
_TRAINING_STEPS = 400
_BATCH_ROWS = 4096
_LEARNING_RATE = 0.02
_RANKING_WEIGHT_DECAY = 1e-2
_RISK_WEIGHT_DECAY = 1e-3
# L1 penalty, divided by sqrt(number of positives), that zeroes weights which only fit noise.
_SPARSITY_PENALTY = 0.04
_SCORE_BINS = 1024
# Failure probability of the confidence bound used to estimate the class prior.
_BOUND_FAILURE_PROBABILITY = 1e-6


def extract_features(texts: pa.Array) -> np.ndarray:
    """Extract length, byte class, word length, repetition and hashed word features per full text."""
    text_bytes = RaggedArray.of_bytes(texts)
    byte_counts = np.array([np.bincount(row, minlength=256) for row in text_bytes])
    tokens, lengths = hash_words_with_lengths(texts)
    is_adjacent_repeat = (tokens.values == np.roll(tokens.values, 1)) & (
        tokens.places() > 0
    )
    ngrams_by_size = [hash_shingles(tokens, n) for n in _REPETITION_NGRAM_SIZES]
    buckets = tokens.owners() * _WORD_BUCKETS + (tokens.values % _WORD_BUCKETS).view(
        np.int64
    )
    word_counts = np.column_stack(
        [
            *(
                tokens.totals(lengths <= threshold)
                for threshold in _WORD_LENGTH_THRESHOLDS
            ),
            *(ngrams.sizes - ngrams.distinct().sizes for ngrams in ngrams_by_size),
            tokens.totals(is_adjacent_repeat),
            np.bincount(buckets, minlength=len(text_bytes) * _WORD_BUCKETS).reshape(
                len(text_bytes), -1
            ),
        ]
    )
    return np.column_stack(
        [
            np.log1p(tokens.sizes) / 10,
            byte_counts @ _BYTE_CLASS_MASK / (text_bytes.sizes[:, None] + _EXTRA_BYTES),
            word_counts / (tokens.sizes[:, None] + _EXTRA_WORDS),
        ]
    ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A neural network with one hidden layer, plus the estimated class prior.

    Each hidden unit detects one type of quality defect and can only lower the margin from ``bias``.
    """

    weights: np.ndarray
    offsets: np.ndarray
    bias: float
    prior: float = 0.5

    def flaws(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer's ReLU activations for each feature row."""
        return np.maximum(features @ self.weights + self.offsets, 0)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return a score from 0 to 1 for each feature row; higher is better."""
        return _sigmoid(self.bias - self.flaws(features).sum(axis=1))

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return a column with the score of each full text. Null is scored as an empty string."""

        def score_batches(arrays: ArrayIterator) -> ArrayIterator:
            for texts in arrays:
                chunks = (
                    batch["text"]
                    for batch in split_text_batches([pa.record_batch({"text": texts})])
                )
                yield pa.array(
                    np.concatenate(
                        [self.scores(extract_features(chunk)) for chunk in chunks]
                    )
                )

        return map_column(spark, text, score_batches, "double")


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    sample_rows: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a quality model, using the documents whose ``doc_id`` is in ``trusted`` as positives.

    All of ``docs`` is the unlabelled set, and scores depend only on ``text``. The weights are
    fitted on hash-based samples of at most ``sample_rows`` rows from each set. Feature scales and
    the class prior, unless given, are computed over all documents.

    Null and empty texts are valid examples. Ids in ``trusted`` are deduplicated, and null or
    unknown ids are ignored. Fewer than two trusted documents are not enough to train on, so the
    model then scores every text 1.
    """

    def featurise_batches(batches: BatchIterator) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            features = extract_features(batch["text"])
            yield batch["doc_id"], batch["lot"], [row.tobytes() for row in features]

    def sample_features(df: DataFrame) -> np.ndarray:
        # Pre-filter on the hash so each task sends only its share of the sample.
        fraction = min(1.0, 1.1 * sample_rows / max(df.count(), 1))
        sampled = df.filter(col("lot") <= (2 * fraction - 1) * 2.0**63).orderBy("lot")
        table = sampled.limit(sample_rows).select("features").toArrow()
        return _to_feature_matrix(table["features"].combine_chunks())

    sample_hash = xxhash64("doc_id", "text").alias("lot")
    texts = docs.select(col("doc_id").cast("long"), sample_hash, "text")
    with Workspace(docs.sparkSession, "quality") as workspace:
        corpus = workspace.keep(
            map_batches(
                texts, featurise_batches, "doc_id long, lot long, features binary"
            )
        )
        positives = corpus.join(
            trusted.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        positives = sample_features(workspace.keep(positives))
        if len(positives) < 2:
            return QualityModel(
                np.zeros((_NUM_FEATURES, 0)), np.zeros(0), np.inf, prior=1.0
            )
        trainer = _Trainer(sample_features(corpus), *_compute_feature_stats(corpus))
        ranker = trainer.descend(
            positives[::2], _ranking_gradient, _RANKING_WEIGHT_DECAY
        )
        if prior is None:
            holdout_counts = _bin_counts(ranker.scores(positives[1::2]))
            prior = estimate_prior(holdout_counts, _score_histogram(corpus, ranker))
    model = trainer.descend(
        positives, make_risk_gradient(prior), _RISK_WEIGHT_DECAY, start=ranker
    )
    return replace(model, prior=prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` column, replacing any existing column of that name."""
    return docs.withColumn("score", model.score(docs.sparkSession, col("text")))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows whose text scores at least ``threshold``, leaving the columns unchanged."""
    return docs.filter(model.score(docs.sparkSession, col("text")) >= threshold)


def estimate_prior(positive_counts: np.ndarray, corpus_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the corpus from two score histograms.

    Above a threshold that only positives pass, the ratio of the corpus tail mass to the positive
    tail mass equals the prior. The threshold with the lowest upper confidence bound on this ratio
    is used.
    """
    positive_tail = np.cumsum(positive_counts[::-1])
    corpus_tail = np.cumsum(corpus_counts[::-1])
    error_bounds = np.sqrt(
        np.log(4 / _BOUND_FAILURE_PROBABILITY)
        / (2 * np.array([positive_tail[-1], corpus_tail[-1]]))
    )
    has_positives = positive_tail > 0
    positive_tail = positive_tail[has_positives] / positive_tail[-1]
    corpus_tail = corpus_tail[has_positives] / corpus_tail[-1]
    best_bin = np.argmin((corpus_tail + error_bounds.sum()) / positive_tail)
    return float(min(corpus_tail[best_bin] / positive_tail[best_bin], 1.0))


def make_risk_gradient(prior: float) -> LossGradient:
    """Build the gradient of the non-negative risk (sigmoid loss) with respect to each margin.

    The risk on negatives is estimated as the unlabelled risk minus the contribution of positives.
    An estimate below zero indicates overfitting, so the gradient step then increases it instead.
    """

    def risk_gradient(
        positive: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive_grad = prior * positive * (1 - positive) / len(positive)
        unlabelled_grad = unlabelled * (1 - unlabelled) / len(unlabelled)
        if unlabelled.mean() - prior * positive.mean() < 0:
            return positive_grad, -unlabelled_grad
        return -2 * positive_grad, unlabelled_grad

    return risk_gradient


def _ranking_gradient(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss gradient for positive versus unlabelled examples.

    A model trained on this loss can rank documents but is not calibrated to classify them.
    """
    return (positive - 1) / len(positive), unlabelled / len(unlabelled)


@dataclass(frozen=True)
class _Trainer:
    unlabelled: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def descend(
        self,
        positives: np.ndarray,
        loss_gradient: LossGradient,
        weight_decay: float,
        start: QualityModel | None = None,
    ) -> QualityModel:
        """Train with Adam on mini-batches of standardised features, using a fixed random seed."""
        rng = np.random.default_rng(0)
        datasets = [
            (features - self.mean) / self.scale
            for features in (positives, self.unlabelled)
        ]
        params = rng.normal(0, 0.1, (len(self.mean) + 1) * _HIDDEN_UNITS + 1)
        if start:
            offsets = start.offsets + self.mean @ start.weights
            params = np.r_[
                (start.weights * self.scale[:, None]).ravel(), offsets, start.bias
            ]
        first_moment = second_moment = np.zeros_like(params)
        l1_penalty = _SPARSITY_PENALTY / np.sqrt(len(positives))
        for step in range(1, _TRAINING_STEPS + 1):
            batches = [
                (
                    dataset
                    if len(dataset) <= _BATCH_ROWS
                    else rng.choice(dataset, _BATCH_ROWS)
                )
                for dataset in datasets
            ]
            model = _model_from_params(params)
            penalty_grad = weight_decay * model.weights + l1_penalty * np.sign(
                model.weights
            )
            gradient = _gradient(model, batches, loss_gradient, penalty_grad)
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            params = params - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * update
        model = _model_from_params(params)
        weights = model.weights / self.scale[:, None]
        return QualityModel(weights, model.offsets - self.mean @ weights, model.bias)


def _model_from_params(params: np.ndarray) -> QualityModel:
    layer = params[:-1].reshape(-1, _HIDDEN_UNITS)
    return QualityModel(layer[:-1], layer[-1], params[-1])


def _gradient(
    model: QualityModel,
    batches: list[np.ndarray],
    loss_gradient: LossGradient,
    penalty_grad: np.ndarray,
) -> np.ndarray:
    margin_grad = np.concatenate(loss_gradient(*map(model.scores, batches)))
    features = np.concatenate(batches)
    hidden_grad = -margin_grad[:, None] * (model.flaws(features) > 0)
    weight_grad = features.T @ hidden_grad + penalty_grad
    return np.r_[weight_grad.ravel(), hidden_grad.sum(axis=0), margin_grad.sum()]


def _compute_feature_stats(corpus: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute each feature's mean and scale over all documents, for standardisation."""

    def accumulate_moments(batches: BatchIterator, sums: np.ndarray) -> None:
        for batch in batches:
            features = _to_feature_matrix(batch["features"]).astype(float)
            sums += np.concatenate(
                [(features**power).sum(axis=0) for power in range(3)]
            )

    sums = sum_over_tasks(
        corpus.select("features"), accumulate_moments, 3 * _NUM_FEATURES
    )
    count, total, sum_squares = np.split(sums, 3)
    mean = total / count
    return mean, np.sqrt(sum_squares / count - mean**2 + _MIN_FEATURE_SCALE**2)


def _score_histogram(corpus: DataFrame, model: QualityModel) -> np.ndarray:
    def accumulate_counts(batches: BatchIterator, counts: np.ndarray) -> None:
        for batch in batches:
            counts += _bin_counts(model.scores(_to_feature_matrix(batch["features"])))

    return sum_over_tasks(corpus.select("features"), accumulate_counts, _SCORE_BINS)


def _bin_counts(scores: np.ndarray) -> np.ndarray:
    return np.histogram(scores, _SCORE_BINS, (0, 1))[0]


def _to_feature_matrix(feature_bytes: pa.Array) -> np.ndarray:
    return (
        RaggedArray.of_bytes(feature_bytes)
        .values.view(np.float32)
        .reshape(-1, _NUM_FEATURES)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
