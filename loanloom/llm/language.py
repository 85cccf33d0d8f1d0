"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is trained with
stochastic gradient descent on a bounded sample of labelled texts, calibrated on a holdout split of that sample, and
broadcast. Inference requires no shuffle.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.random import Generator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    SplitTexts,
    lengths_to_offsets,
    code_points,
    mix64,
    row_indices,
    positions_in_row,
    row_sums,
    split_words,
)
from loanloom.llm.tasks import map_texts, make_struct_array

UNDETERMINED = "und"

_CALIBRATION_HOLDOUT_INTERVAL = 5
_PASSAGE_WORDS = 16
_BATCH_PASSAGES = 32
_LOGIT_SCALE_GRID = np.geomspace(1 / 16, 256, 97)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, training and calibration settings.

    The sample contains about ``texts_per_language`` full texts per language, capped at ``bytes_per_language``.
    More than ``max_languages`` distinct labels raises an error, which bounds the total sample size.
    The rejection threshold is the ``false_rejections`` quantile of the scores of correctly classified calibration
    texts, clipped to ``threshold_range``.
    """

    texts_per_language: int = 400
    bytes_per_language: int = 750_000
    max_languages: int = 256
    buckets: int = 1 << 17
    dimensions: int = 16
    longest_subword: int = 4
    epochs: int = 2
    least_steps: int = 300
    learning_rate: float = 1.0
    false_rejections: float = 0.005
    threshold_range: tuple[float, float] = (0.6, 0.8)
    seed: int = 0


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Return a lookup table mapping each code point to its lowercase form, or to 0 if it is not a letter."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters),
        np.uint32,
    )


def hash_subwords(
    words: pa.Array, num_buckets: int, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's letter n-grams to bucket ids, as a ragged array. N-grams may include word boundaries."""
    chars, offsets = code_points(words)
    letters = np.insert(_lowercase_letter_table().take(chars), offsets[:-1], 0)
    size = len(letters)
    padded = np.pad(letters, (0, max_length))
    buckets = np.empty((size, max_length), np.int32)
    is_valid = np.empty((size, max_length), bool)
    hashes = np.zeros(size, np.uint64)
    within_word = np.ones(size, bool)
    for shift in range(max_length):
        last_letters = padded[shift : shift + size]
        hashes = mix64(hashes + last_letters + np.uint64(1))
        buckets[:, shift] = (hashes >> 32) * np.uint64(num_buckets) >> 32
        is_valid[:, shift] = within_word if shift > 1 else (letters | last_letters) > 0
        if shift:
            within_word &= last_letters > 0
    valid_indices = np.flatnonzero(is_valid)
    return buckets.take(valid_indices), np.searchsorted(
        valid_indices, (offsets + np.arange(len(offsets))) * max_length
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Language classifier with ``embeddings`` of shape (dimensions, buckets) and one ``output`` column per language."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    longest_subword: int
    threshold: float = 0.0

    def logits(self, words: SplitTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and whether it contains a letter. Embeddings are summed once per distinct word."""
        buckets, offsets = hash_subwords(
            words.distinct, self.embeddings.shape[1], self.longest_subword
        )
        # The classifier is linear, so it can be applied before averaging when that leaves fewer rows to sum.
        project_first = len(self.languages) < len(self.embeddings)
        rows = self.output.T @ self.embeddings if project_first else self.embeddings
        sums = np.stack(
            [
                words.sums(row_sums(row.take(buckets), offsets).astype(np.float64))
                for row in rows
            ],
            axis=1,
        )
        counts = words.sums(np.diff(offsets))
        means = sums / np.maximum(counts, 1)[:, None]
        return means if project_first else means @ self.output, counts > 0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        logits, has_letter = self.logits(split_words(texts))
        probabilities = _softmax(logits)
        predictions = np.where(
            has_letter,
            np.array(self.languages)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(predictions != UNDETERMINED, probabilities.max(axis=1), 0.0)
        return make_struct_array(
            lang_pred=predictions,
            score=scores,
            rejected=~has_letter | (scores < self.threshold),
        )


def _sample_training_texts(
    labelled_docs: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample distinct full texts by hash, so the result is independent of partitioning and row order."""
    texts = labelled_docs.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).where(
        F.col("lang").isNotNull()
        & F.octet_length("text").between(1, config.bytes_per_language)
    )
    texts = texts.withColumn("draw", F.pmod(F.xxhash64("text"), 1 << 52) / (1 << 52))
    text_counts = (
        texts.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(config.max_languages + 1)
    )
    if len(text_counts) > config.max_languages:
        raise ValueError(f"the labels name more than {config.max_languages} languages")
    sample_fractions = F.map_from_arrays(
        F.lit([lang for lang, _ in text_counts]).cast("array<string>"),
        F.lit([config.texts_per_language / count for _, count in text_counts]).cast(
            "array<double>"
        ),
    )
    candidates = texts.where(F.col("draw") < sample_fractions[F.col("lang")]).distinct()
    with_running_bytes = candidates.withColumn(
        "bytes",
        F.sum(F.octet_length("text")).over(Window.partitionBy("lang").orderBy("draw")),
    )
    sample = with_running_bytes.where(
        F.col("bytes") <= config.bytes_per_language
    ).toArrow()
    return sample.sort_by([("lang", "ascending"), ("draw", "ascending")])


def _split_passages(texts: SplitTexts, rng: Generator) -> tuple[SplitTexts, np.ndarray]:
    """Split texts at random word boundaries, returning short passages and the index of each one's source text."""
    is_start = rng.random(len(texts.codes)) < 1 / _PASSAGE_WORDS
    starts = np.flatnonzero(is_start | (positions_in_row(texts.bounds) == 0))
    return (
        texts._replace(bounds=np.append(starts, len(texts.codes))),
        row_indices(texts.bounds)[starts],
    )


def _run_sgd(
    model: LanguageModel,
    texts: SplitTexts,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: Generator,
) -> None:
    """Train the model in place with mini-batch SGD on passages, sampling each language with equal probability."""
    passages, text_indices = _split_passages(texts, rng)
    if not len(text_indices):
        return
    labels = labels[text_indices]
    features = hash_subwords(texts.distinct, config.buckets, config.longest_subword)
    steps = max(config.least_steps, config.epochs * len(labels) // _BATCH_PASSAGES)
    sample_weights = 1 / np.bincount(labels)[labels]
    embeddings = np.ascontiguousarray(model.embeddings.T)
    for step, batch in enumerate(
        rng.choice(
            len(labels),
            (steps, _BATCH_PASSAGES),
            p=sample_weights / sample_weights.sum(),
        )
    ):
        starts = passages.bounds[batch]
        lengths = passages.bounds[batch + 1] - passages.bounds[batch]
        codes = passages.codes[
            np.repeat(starts, lengths) + positions_in_row(lengths_to_offsets(lengths))
        ]
        buckets, offsets = SplitTexts(
            passages.distinct, codes, lengths_to_offsets(lengths)
        ).joined(*features)
        active_buckets, columns = np.unique(buckets, return_inverse=True)
        counts = np.bincount(
            row_indices(offsets) * len(active_buckets) + columns,
            minlength=len(batch) * len(active_buckets),
        )
        pooling_weights = (
            counts.reshape(len(batch), len(active_buckets))
            / np.maximum(np.diff(offsets), 1)[:, None]
        )

        means = pooling_weights @ embeddings[active_buckets]
        errors = _softmax(means @ model.output)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        errors *= config.learning_rate * (1 - step / steps)
        embeddings[active_buckets] -= pooling_weights.T @ (errors @ model.output.T)
        model.output -= means.T @ errors / len(batch)
    model.embeddings = np.ascontiguousarray(embeddings.T)


def _calibrate(
    model: LanguageModel,
    texts: SplitTexts,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: Generator,
) -> None:
    """Calibrate the predicted probabilities by temperature scaling, then set the rejection threshold.

    The scale minimises the Brier score, which is robust to label noise. It is fitted on passages because full texts
    are almost always classified correctly and would drive the scale up without bound.
    """
    passages, text_indices = _split_passages(texts, rng)
    logits, has_letter = model.logits(passages)
    logits, targets = (
        logits[has_letter],
        np.eye(len(model.languages))[labels[text_indices][has_letter]],
    )
    if (logits.argmax(axis=1) != targets.argmax(axis=1)).any():
        model.output *= min(
            _LOGIT_SCALE_GRID,
            key=lambda scale: ((_softmax(scale * logits) - targets) ** 2).sum(),
        )

    logits, has_letter = model.logits(texts)
    scores = _softmax(logits).max(axis=1)[
        has_letter & (logits.argmax(axis=1) == labels)
    ]
    threshold = (
        np.quantile(scores, config.false_rejections, method="lower")
        if len(scores)
        else 0.0
    )
    model.threshold = float(np.clip(threshold, *config.threshold_range))


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows where either is null and deduplicating texts.

    With no labelled text, the model always predicts ``und`` and rejects only texts that contain no letters.
    """
    sample = _sample_training_texts(labelled_docs, config)
    rng = np.random.default_rng(config.seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    class_names = languages.tolist() or [UNDETERMINED]
    # Initialise embeddings to zero so that subwords unseen in training do not favour any language.
    embeddings = np.zeros((config.dimensions, config.buckets), np.float32)
    output = rng.normal(size=(config.dimensions, len(class_names))).astype(np.float32)
    model = LanguageModel(class_names, embeddings, output, config.longest_subword)

    texts = sample["text"].combine_chunks()
    is_holdout = (
        positions_in_row(lengths_to_offsets(np.bincount(labels)))
        % _CALIBRATION_HOLDOUT_INTERVAL
        == _CALIBRATION_HOLDOUT_INTERVAL - 1
    )
    if len(texts):
        _run_sgd(
            model,
            split_words(texts.filter(~is_holdout)),
            labels[~is_holdout],
            config,
            rng,
        )
        _calibrate(
            model,
            split_words(texts.filter(is_holdout)),
            labels[is_holdout],
            config,
            rng,
        )
    return model


def predict_language(
    spark: SparkSession, text: Column | str, model: LanguageModel
) -> Column:
    """Classify the full text, returning a struct of ``lang_pred``, its calibrated ``score`` and a ``rejected`` flag.

    Null texts and texts without letters are labelled ``und`` with a score of 0 and are rejected.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, rejected boolean"
    return map_texts(text, lambda texts: broadcast_model.value.predict(texts), schema)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``predict_language`` fields for every row, including duplicates and null ids.

    Predictions use only the ``text`` column. Empty input returns no rows.
    """
    prediction = predict_language(docs.sparkSession, "text", model).alias("found")
    return docs.select("doc_id", prediction).select("doc_id", "found.*")


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop rows rejected by ``predict_language``, leaving the remaining rows and all their columns unchanged."""
    return docs.where(~predict_language(docs.sparkSession, "text", model)["rejected"])
