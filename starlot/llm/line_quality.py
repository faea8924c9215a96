"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

Labels are document-level, so each training line inherits its document's label. Passages from two
documents are concatenated into one sequence so the model learns that the label can change within
a text. Scoring depends only on the text and requires no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.llm import batches, corpus, crf

MAX_PASSAGES = 4000
PASSAGE_LINES = 64

_TEXT_BATCH_BYTES = 2 << 20
_CHAR_CLASSES = _LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SHOUT, _PAUSE, _BAR, _OTHER = (
    range(9)
)
_CHAR_CLASS_BY_PUNCTUATION = {
    ".?…。？": _STOP,
    "!！": _SHOUT,
    ",;:'\"()-": _PAUSE,
    "|»›·•": _BAR,
}
_CHAR_CLASS_BY_CATEGORY = {
    "Lu": _UPPER,
    "L": _LOWER,
    "M": _LOWER,
    "N": _DIGIT,
    "Z": _SPACE,
}
_FEATURE_COUNT = len(_CHAR_CLASSES) + 7


@dataclass(frozen=True)
class QualityModel:
    """A linear-chain CRF with the means and standard deviations that standardise its features."""

    chain: crf.LinearChainCRF
    means: np.ndarray
    deviations: np.ndarray


def train(
    docs: DataFrame, labels: DataFrame, max_passages: int = MAX_PASSAGES
) -> QualityModel:
    """Fit the model to the documents that have a ``quality`` of 0 or 1 in ``labels``.

    Training runs on the driver with at most ``max_passages`` passages of ``PASSAGE_LINES`` lines,
    hash-sampled from anywhere in the labelled texts. Conflicting labels resolve to the lower one;
    null labels and null ids are ignored. With no labels, every line scores 0.5.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(corpus.select_text_columns(docs).select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_passages)
    )
    sample = (
        corpus.select_text_columns(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(
            _split_passages,
            "doc_id long, quality int, passage int, features array<float>",
        )
        .orderBy(F.xxhash64("doc_id", "passage", "features"))
        .limit(max_passages)
        .toArrow()
    )
    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, _FEATURE_COUNT)
    )
    lengths = pc.list_value_length(sample["features"]).to_numpy() // _FEATURE_COUNT
    line_labels = np.repeat(sample["quality"].to_numpy(), lengths)
    sequence_lengths = np.bincount(np.arange(len(lengths)) // 2, lengths).astype(int)

    scaling_sample = (
        features.astype(float) if len(features) else np.zeros((1, _FEATURE_COUNT))
    )
    means = scaling_sample.mean(axis=0)
    deviations = np.maximum(scaling_sample.std(axis=0), 0.05)
    inputs = _add_neighbour_features((features - means) / deviations, sequence_lengths)
    return QualityModel(
        crf.fit(inputs, line_labels, sequence_lengths), means, deviations
    )


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``line_scores`` for each row of ``docs``.

    ``line_scores`` holds the marginal probability that each non-blank line is good.
    ``score`` is their mean, weighted by line length.

    Null, empty or blank text has no line scores and scores 0. Each text is scored as one sequence
    regardless of length, and identical texts get identical scores. Null ids pass through, extra
    columns are ignored, and empty input produces empty output.
    """

    def score_batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, features, char_counts, line_counts in _featurise_batches(incoming):
            inputs = _add_neighbour_features(
                (features - model.means) / model.deviations, line_counts
            )
            line_scores = model.chain.marginals(inputs, line_counts)
            doc_indices = np.repeat(np.arange(len(batch)), line_counts)
            weighted_sums = np.bincount(
                doc_indices, line_scores * char_counts, len(batch)
            )
            scores = weighted_sums / np.maximum(
                np.bincount(doc_indices, char_counts, len(batch)), 1
            )
            columns = [
                batch["doc_id"],
                scores.clip(0, 1),
                batches.lists(line_scores, line_counts),
            ]
            yield pa.record_batch(columns, ["doc_id", "score", "line_scores"])

    schema = "doc_id long, score double, line_scores array<double>"
    return corpus.select_text_columns(docs).mapInArrow(score_batches, schema)


def _split_passages(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, features, _, line_counts in _featurise_batches(incoming):
        doc_indices = np.repeat(np.arange(len(batch)), line_counts)
        line_no = (
            np.arange(len(doc_indices)) - batches.offsets(line_counts)[doc_indices]
        )
        passage_starts = np.flatnonzero(line_no % PASSAGE_LINES == 0)
        sizes = np.diff(passage_starts, append=len(doc_indices)) * _FEATURE_COUNT
        yield (
            batch.select(["doc_id", "quality"])
            .take(doc_indices[passage_starts])
            .append_column(
                "passage",
                pa.array(line_no[passage_starts] // PASSAGE_LINES, pa.int32()),
            )
            .append_column("features", batches.lists(features.ravel(), sizes))
        )


def _featurise_batches(
    incoming: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield small batches with their line features, line lengths and per-document line counts."""
    for batch in incoming:
        for row_slice in batches.slice_by_bytes(batch["text"], _TEXT_BATCH_BYTES):
            texts = batches.each(batch["text"][row_slice])
            documents = [
                list(filter(None, map(str.strip, text.split("\n")))) for text in texts
            ]
            yield batch[row_slice], *_extract_line_features(documents), np.array(
                list(map(len, documents))
            )


def _extract_line_features(documents: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Return vocabulary-free, language-agnostic features and the length of each line."""
    line_stats = []
    for lines in documents:
        occurrences = Counter(lines)
        for line in lines:
            words = line.split()
            line_stats.append(
                (len(line), len(words), len(set(words)), occurrences[line])
            )
    char_counts, words, distinct_words, occurrences = (
        np.array(line_stats, np.int64).reshape(-1, 4).T
    )

    char_classes = _classify_chars(
        "".join(line for lines in documents for line in lines)
    )
    line_offsets = batches.offsets(char_counts)
    bin_indices = (
        np.repeat(np.arange(len(char_counts)) * len(_CHAR_CLASSES), char_counts)
        + char_classes
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(char_counts) * len(_CHAR_CLASSES)
    ).reshape(-1, len(_CHAR_CLASSES))
    features = [
        np.sqrt(class_counts / char_counts[:, None]),
        np.log(char_counts),
        np.log(char_counts / words),
        distinct_words / words,
        np.log(words / distinct_words),
        np.log(occurrences),
        char_classes[line_offsets[:-1]] == _UPPER,
        char_classes[line_offsets[1:] - 1] == _STOP,
    ]
    return np.column_stack(features).astype(np.float32), char_counts


def _classify_chars(text: str) -> np.ndarray:
    """Return the class of each character in ``text``."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    counts = np.bincount(code_points)
    class_lookup = np.zeros(len(counts), np.uint8)
    class_lookup[counts > 0] = [
        _classify_char(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    return class_lookup[code_points]


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    default_class = _CHAR_CLASS_BY_CATEGORY.get(
        category, _CHAR_CLASS_BY_CATEGORY.get(category[0], _OTHER)
    )
    return next(
        (
            char_class
            for symbols, char_class in _CHAR_CLASS_BY_PUNCTUATION.items()
            if char in symbols
        ),
        default_class,
    )


def _add_neighbour_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate a bias term with the features of the current, previous and next lines.

    At a sequence boundary, the missing neighbour is padded with the line's own features.
    """
    ends = np.cumsum(lengths)
    line_indices = np.arange(len(features))
    prev_indices = np.maximum(line_indices - 1, np.repeat(ends - lengths, lengths))
    next_indices = np.minimum(line_indices + 1, np.repeat(ends - 1, lengths))
    return np.column_stack(
        [
            np.ones(len(line_indices)),
            features,
            features[prev_indices],
            features[next_indices],
        ]
    )
