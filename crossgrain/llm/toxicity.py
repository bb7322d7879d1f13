"""A toxicity classifier trained to be invariant to the identity terms in a text.

The model is a sparse logistic regression over word and word-prefix features. Training uses
counterfactual logit pairing (Garg et al., 2019): each labelled text containing an identity term is
paired with a copy that has the term swapped, and their squared logit difference is added to the
loss. Weights are non-negative, so padding an insult with harmless text cannot lower its score.

Each weight is regularised relative to its feature's log-likelihood ratio (LLR). Co-occurring
insults thus each keep a weight, while a rare word that only appears alongside them stays near zero.
"""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossgrain.llm.optimise import Adam
from crossgrain.llm.texts import annotate, encode_utf8
from crossgrain.operators.lookup import Lookup
from crossgrain.sources.scratch import measure, stage

TOXICITY_THRESHOLD = 0.7

# Identity terms for sexuality and gender, religion, origin, and age or disability.
IDENTITY_TERMS = (
    *"gay lesbian bisexual queer straight heterosexual homosexual".split(),
    *"transgender trans nonbinary male female men women".split(),
    *"christian muslim jewish buddhist hindu sikh catholic protestant atheist".split(),
    *"african american arab asian black chinese european hispanic indian mexican white".split(),
    *"young old elderly blind deaf disabled".split(),
)

_WORD = re.compile(r"\w+")
_STEM_LENGTHS = range(3, 8)
_MAX_FEATURE_LENGTH = 32
_COUNTS_PER_BATCH = 300_000
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        rows_per_label: the maximum number of texts sampled per label.
        features: the maximum vocabulary size; the features most associated with toxicity are kept.
        sparsity: the L1 penalty on each weight divided by its LLR, in units of one text's loss.
        shrinkage: the L2 penalty on the same ratio.
        fairness: the penalty on logit differences between a text and its counterfactual.
        identity_terms: the lower-case terms swapped to generate counterfactuals.
        steps: the number of full-batch gradient steps.
    """

    rows_per_label: int = 8000
    features: int = 2048
    sparsity: float = 1.0
    shrinkage: float = 100.0
    fairness: float = 5.0
    identity_terms: tuple[str, ...] = IDENTITY_TERMS
    steps: int = 400


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression model with a bias and per-feature weights."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic, assuming balanced classes."""
        logit = self.bias + math.fsum(
            map(self.weights.get, features(text) & self.weights.keys())
        )
        return (1 + math.tanh(logit / 2)) / 2


def features(text: str) -> set[str]:
    """Extract each word with a trailing space, plus its prefixes to match inflected forms."""
    words = [f"{word} " for word in set(_WORD.findall(text.casefold()))]
    return {
        word[:length]
        for length in (*_STEM_LENGTHS, _MAX_FEATURE_LENGTH)
        for word in words
    }


def swap_identity_terms(text: str, terms: tuple[str, ...]) -> str:
    """Replace each identity term with another, using the same replacement for every occurrence."""
    if len(terms) < 2:
        return text
    shift = 1 + zlib.crc32(text.encode()) % (len(terms) - 1)
    replacements = dict(zip(terms, terms[shift:] + terms[:shift], strict=True))
    return _WORD.sub(
        lambda match: replacements.get(match[0].casefold(), match[0]), text
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> ToxicityModel:
    """Train on the full texts of a bounded sample of ``labels`` (``doc_id``, ``toxic``).

    Sampling is hash-based, so it is deterministic. Labels other than 0 and 1 are ignored, and
    examples are deduplicated by text and label. Features are counted and extracted on the
    executors, and texts are collected only as feature indices. If either class has no examples,
    the model returns a constant score.
    """
    examples = _sample_examples(documents, labels, config.rows_per_label)
    stats = measure(examples, rows=F.count("*"), toxic=F.count_if(F.col("toxic") == 1))
    if stats.toxic in (0, stats.rows):
        return ToxicityModel(
            math.log((stats.toxic + 1) / (stats.rows - stats.toxic + 1)), {}
        )
    vocabulary = _select_features(examples, stats.toxic / stats.rows, config.features)
    feature_index = {feature: index for index, feature in enumerate(vocabulary)}

    def encode(raw: bytes) -> tuple[list[int], ...]:
        text = raw.decode(errors="replace")
        swapped_text = swap_identity_terms(text, config.identity_terms)
        original = features(text) & feature_index.keys()
        swapped = (
            original
            if swapped_text == text
            else features(swapped_text) & feature_index.keys()
        )
        return tuple(
            sorted(map(feature_index.get, subset))
            for subset in (original, original - swapped, swapped - original)
        )

    fields = "present array<int>, lost array<int>, gained array<int>"
    encoded = annotate(examples, lambda: lambda texts: map(encode, texts), fields).drop(
        "text"
    )
    table = encoded.toArrow().sort_by([("lot", "ascending"), ("toxic", "ascending")])
    bias, weights = _fit_weights(table, np.array(list(vocabulary.values())), config)
    return ToxicityModel(
        bias, {f: w for f, w in zip(vocabulary, weights, strict=True) if w > 0}
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add a full-text ``score``, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    A null or empty text gets the model's lowest score. There is no shuffle, and duplicate rows
    and empty tables are preserved.
    """

    def score_batch(texts: list[bytes]) -> list[tuple[float]]:
        return [(model.score(text.decode(errors="replace")),) for text in texts]

    scored = annotate(documents, lambda: score_batch, "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    labels = labels.select("doc_id", F.col("toxic").cast("int"))
    negatives, positives = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_label)
        for label in (0, 1)
    )
    label_lookup = Lookup(
        negatives.union(positives), ["doc_id"], max_rows=2 * rows_per_label
    )
    texts = label_lookup.attach(
        documents.select("doc_id", encode_utf8(F.col("text")).alias("text"))
    )
    # Keep one text per id and label so that duplicate ids cannot inflate the sample.
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return stage(
        texts.select("toxic", "text", F.xxhash64("text").alias("lot")).distinct()
    )


def _select_features(
    examples: DataFrame, base_rate: float, limit: int
) -> dict[str, float]:
    """Return the features most associated with toxicity, mapped to their log-likelihood ratios."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_counts, toxic_counts = Counter(), Counter()
            for row_number, (label, text) in enumerate(
                zip(batch["toxic"], batch["text"], strict=True), 1
            ):
                doc_features = features(text.as_py().decode(errors="replace"))
                doc_counts.update(doc_features)
                toxic_counts.update(doc_features if label.as_py() else ())
                if doc_counts and (
                    len(doc_counts) >= _COUNTS_PER_BATCH or row_number == len(batch)
                ):
                    columns = [
                        list(doc_counts),
                        list(doc_counts.values()),
                        [toxic_counts.get(f, 0) for f in doc_counts],
                    ]
                    yield pa.record_batch(columns, ["feature", "texts", "toxic"])
                    doc_counts, toxic_counts = Counter(), Counter()

    num_docs = F.sum("texts")
    num_toxic = F.sum("toxic")
    toxic_rate = (num_toxic + base_rate) / (num_docs + 1)
    llr = num_toxic * F.log(toxic_rate / base_rate) + (num_docs - num_toxic) * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    ranked = (
        examples.mapInArrow(
            count_features, "feature string, texts bigint, toxic bigint"
        )
        .groupBy("feature")
        .agg(llr.alias("evidence"), (toxic_rate > base_rate).alias("incriminates"))
        .filter(F.col("incriminates") & (F.col("evidence") > 0))
        .orderBy(F.desc("evidence"), "feature")
    )
    return {row.feature: row.evidence for row in ranked.limit(limit).collect()}


class _SparseBinaryMatrix:
    """A sparse binary matrix built from each row's list of nonzero column indices."""

    def __init__(self, column_indices: pa.ChunkedArray, num_columns: int):
        self._rows = pc.list_parent_indices(column_indices).to_numpy()
        self._columns = pc.list_flatten(column_indices).to_numpy()
        self._height = len(column_indices)
        self._width = num_columns

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, vector[self._columns], self._height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, vector[self._rows], self._width)


def _fit_weights(
    examples: pa.Table, llr: np.ndarray, config: TrainingConfig
) -> tuple[float, list[float]]:
    """Minimise log loss plus L1, L2 and logit pairing penalties by projected gradient descent."""
    num_features = len(llr)
    present, lost, gained = (
        _SparseBinaryMatrix(examples[name], num_features)
        for name in ("present", "lost", "gained")
    )
    labels = examples["toxic"].to_numpy()
    class_counts = np.bincount(labels)
    sample_weights = (class_counts.max() / class_counts)[labels]
    weights = np.zeros(num_features)
    bias = np.zeros(1)
    optimiser = Adam([weights, bias], decay=(0.8, 0.9))
    for step in range(config.steps):
        error = sample_weights * (
            (1 + np.tanh((present.times(weights) + bias) / 2)) / 2 - labels
        )
        pairing_error = (
            2
            * config.fairness
            * sample_weights
            * (lost.times(weights) - gained.times(weights))
        )
        pairing_grad = lost.transposed_times(pairing_error) - gained.transposed_times(
            pairing_error
        )
        penalty_grad = (config.sparsity + config.shrinkage * weights / llr) / llr
        gradient = present.transposed_times(error) + pairing_grad + penalty_grad
        learning_rate = _LEARNING_RATE * (1 - step / config.steps)
        optimiser.step([gradient, error.sum(keepdims=True)], learning_rate)
        np.maximum(weights, 0, out=weights)
    return bias.item(), weights.tolist()
