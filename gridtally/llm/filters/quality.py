"""Classify text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and one on bad. Texts are compressed in short blocks, since
a long text would otherwise back-reference itself instead of the dictionary. The *margin* is the
difference between the two compressed sizes divided by their sum. Platt scaling (Platt, 1999)
converts it to a probability. The calibration down-weights the margin for short texts, and uses the
sum of the sizes to account for repetitive texts that compress well without either dictionary.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from gridtally.llm.core.fitting import minimise
from gridtally.llm.core.tasks import MEGABYTE, with_arrow_columns, broadcast_model
from gridtally.store.scratch import materialise

BAD, GOOD = 0, 1
_BLOCK_BYTES = 1024
_DICTIONARY_BYTES = 32 * 1024
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
# Text length at which the margin gets half its full weight.
_HALF_CONFIDENCE_BYTES = 128


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for bad and good text, and the logistic regression weights."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def judge(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the quality score and compression margin of each text."""
        sizes = _compressed_sizes(texts, self.dictionaries)
        return _sigmoid(
            (_build_features(texts, sizes) * self.weights).sum(axis=1)
        ), _compression_margins(sizes)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2000,
    sample_bytes: int = 16 * MEGABYTE,
) -> QualityModel:
    """Fit a model on ``docs`` joined by ``doc_id`` to ``labels`` with a ``quality`` of 0 or 1.

    Samples whole texts, up to ``sample_rows`` and ``sample_bytes`` per class. The logistic
    regression is fitted on out-of-fold margins, with each class weighted by its share of all
    labels.

    Null ids and other label values are ignored. Labels are deduplicated, and ids with conflicting
    labels are dropped. With fewer than two classes, every text scores roughly the share of good
    labels, or 0.5 if there are no labels.
    """
    consistent_labels_df = (
        labels.filter(col("quality").isin(BAD, GOOD))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("quality"),
            F.max("quality").alias("highest"),
        )
        .filter("quality = highest")
    )
    labelled_df = materialise(
        docs.select("doc_id")
        .join(consistent_labels_df.drop("highest"), "doc_id")
        .distinct()
    )
    class_sizes = dict(labelled_df.groupBy("quality").count().collect())
    texts, classes = _sample_labelled_texts(
        docs, labelled_df, sample_rows, sample_bytes
    )

    folds = np.arange(len(texts)) % _NUM_FOLDS
    sizes = np.zeros((2, len(texts)))
    for fold in range(_NUM_FOLDS):
        held_out = folds == fold
        sizes[:, held_out] = _compressed_sizes(
            texts[held_out], _train_dictionaries(texts[~held_out], classes[~held_out])
        )
    weights = _fit_logistic_regression(
        _build_features(texts, sizes), classes, class_sizes
    )
    return QualityModel(_train_dictionaries(texts, classes), weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability that ``text`` is good), ``margin`` and ``predicted`` (0 or 1).

    Existing columns with these names are replaced. The score depends only on the full text, so
    identical texts get identical scores. Null text is treated as empty. Empty text has a margin
    of 0 and gets the baseline score for very short texts. Empty input produces empty output.
    """
    broadcast_classifier = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return broadcast_classifier.value.judge(texts.fill_null(b"").to_pylist())

    scored_df = with_arrow_columns(
        docs, score_batch, "score double, margin double", col("text").cast("binary")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_labelled_texts(
    docs: DataFrame, labelled_df: DataFrame, sample_rows: int, sample_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample texts per class, broadcasting the sampled ids so only their texts are shuffled."""
    sort_key = xxhash64("doc_id")
    bad_df, good_df = (
        labelled_df.filter(col("quality") == quality)
        .orderBy(sort_key)
        .limit(sample_rows)
        for quality in (BAD, GOOD)
    )
    texts_df = docs.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    sampled_df = texts_df.join(broadcast(bad_df.union(good_df)), "doc_id").select(
        "quality", "text"
    )
    text_bytes = octet_length("text")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("quality").orderBy(xxhash64("text"))
    )
    candidates_df = (
        sampled_df.filter(text_bytes <= sample_bytes // 4)
        .distinct()
        .withColumn("so_far", cumulative_bytes)
    )
    sample = candidates_df.filter(col("so_far") <= sample_bytes).toArrow()
    sample = sample.sort_by(
        [(name, "ascending") for name in ("quality", "so_far", "text")]
    )
    return sample["text"].to_numpy(), sample["quality"].to_numpy()


def _train_dictionaries(texts: np.ndarray, classes: np.ndarray) -> tuple[bytes, bytes]:
    """Train one dictionary per class, using raw text for both if either has too little data.

    Lines that appear in multiple texts are excluded. Otherwise a dictionary would memorise them,
    and every short text containing one would be assigned to its class.
    """
    blocks = ([], [])
    line_counts = Counter(line for text in texts for line in set(text.split(b"\n")))
    for text, quality in zip(texts, classes):
        unique_lines = (line for line in text.split(b"\n") if line_counts[line] == 1)
        blocks[quality].extend(_split_into_blocks(b"\n".join(unique_lines)))
    try:
        return tuple(
            zstandard.train_dictionary(
                _DICTIONARY_BYTES, class_blocks, k=200, d=6, level=_COMPRESSION_LEVEL
            ).as_bytes()
            for class_blocks in blocks
        )
    except zstandard.ZstdError:
        return tuple(
            b"".join(class_blocks)[-_DICTIONARY_BYTES:] for class_blocks in blocks
        )


def _compressed_sizes(
    texts: Sequence[bytes], dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Return the compressed size of each text, with one row per class dictionary."""
    sizes = []
    for dictionary in dictionaries:
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        sizes.append(
            np.array(
                [
                    sum(map(len, map(compress, _split_into_blocks(text))))
                    for text in texts
                ]
            )
        )
    return np.array(sizes)


def _compression_margins(sizes: np.ndarray) -> np.ndarray:
    return (sizes[BAD] - sizes[GOOD]) / np.maximum(sizes[BAD] + sizes[GOOD], 1)


def _split_into_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _build_features(texts: Sequence[bytes], sizes: np.ndarray) -> np.ndarray:
    lengths = np.array([len(text) for text in texts])
    confidence = lengths / (lengths + _HALF_CONFIDENCE_BYTES)
    # Soft-clip the margins so that a few outliers do not distort the fit.
    clipped_margins = 10 * np.tanh(10 * _compression_margins(sizes))
    log_size_ratio = np.log(
        (sizes.mean(axis=0) + _HALF_CONFIDENCE_BYTES)
        / (lengths + _HALF_CONFIDENCE_BYTES)
    )
    return np.column_stack(
        [np.ones(len(texts)), confidence, confidence * clipped_margins, log_size_ratio]
    )


def _fit_logistic_regression(
    features: np.ndarray, classes: np.ndarray, class_sizes: dict[int, int]
) -> np.ndarray:
    sample_counts = np.bincount(classes, minlength=2)
    label_counts = np.array([class_sizes.get(quality, 0) for quality in (BAD, GOOD)])
    prior = np.array(
        [np.log((label_counts[GOOD] + 1) / (label_counts[BAD] + 1)), 0, 0, 0]
    )
    if not sample_counts.all():
        return prior
    sample_weights = (
        label_counts / label_counts.sum() * sample_counts.sum() / sample_counts
    )[classes]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        deviation = weights - prior
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - classes * logits)
            + 0.05 * deviation @ deviation
        )
        return (
            loss,
            features.T @ (sample_weights * (_sigmoid(logits) - classes))
            + 0.1 * deviation,
        )

    return minimise(objective, prior)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
