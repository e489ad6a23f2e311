"""Toxicity scoring with a factorization machine over hashed terms.

Unlike linear weights, pairwise factors can capture interactions, such as an insult and a group name
that are toxic together but harmless apart. Features are a text's terms and their stems, so that
inflected forms share evidence. Feature values are length-normalized, and individually predictive
features are boosted so that a few slurs are not diluted in a long document.

Training uses iterative parameter mixing (McDonald, Hall and Mann): tasks train on shards of the
examples and Spark averages the results. Model size depends on the configuration, not the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    xxhash64,
)

from clickpath.functions.values import total
from clickpath.llm import arrays, factorization
from clickpath.llm.columns import valid_utf8_text
from clickpath.llm.factorization import SparseExamples
from clickpath.llm.runtime import Batches, Columns, map_batches, stage
from clickpath.llm.terms import Terms

STEM_BYTES = 5
# Feature 0 is present in every text and acts as the bias term.
_BIAS = 0
# Boost features whose G-test statistic exceeds this; about one in 10,000 does so by chance.
_MIN_EVIDENCE = 15
_BOOST_PER_LOG_ODDS = 0.25
_DEFAULT_TOXIC_RATE = 0.1
_SCAN_BYTES = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    At most ``max_labels`` labelled ids are sampled by hash. This cap lets the labels be broadcast,
    so the corpus is never shuffled. Each task trains on about ``shard_entries`` nonzero feature
    entries for ``passes`` epochs, and the task models are averaged in each of ``mixings`` rounds.
    """

    features: int = 1 << 20
    factors: int = 4
    max_labels: int = 500_000
    shard_entries: int = 4_000_000
    mixings: int = 2
    passes: int = 2
    rate: float = 0.5
    penalty: float = 1e-3


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class Model:
    """Per-feature weights and factors (``parameters``) and additive value boosts (``emphasis``)."""

    parameters: np.ndarray
    emphasis: np.ndarray

    def examples(self, features: pa.ListArray) -> SparseExamples:
        """Build the sparse model input from each text's feature ids."""
        counts = features.value_lengths().to_numpy()
        feature_ids = features.flatten().to_numpy()
        values = (
            np.repeat(counts**-0.5, counts).astype(np.float32)
            + self.emphasis[feature_ids]
        )
        values[feature_ids == _BIAS] = 1
        return SparseExamples(feature_ids, values, np.append(0, counts.cumsum()))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> Model:
    """Train a model to predict ``toxic`` (0 or 1) from texts joined to ``labels`` on ``doc_id``.

    Null and unmatched labels are ignored, and conflicting labels for an id resolve to 1. Examples
    are deduplicated by features and label, so duplicate texts carry no extra weight. With no
    labels, the model scores all texts near 0.1.
    """
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(training.max_labels)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.select("label", valid_utf8_text().alias("text"))
    schema = "label int, features array<int>"
    featurized = map_batches(texts, _featurize, schema, size=training.features)
    examples = stage(featurized.distinct())

    totals = examples.agg(count("*"), total("label"), total(F.size("features")))
    n_examples, n_toxic, n_entries = totals.first()
    base_rate = (n_toxic + _DEFAULT_TOXIC_RATE) / (n_examples + 1)
    model = Model(
        factorization.init_parameters(training.features, training.factors),
        np.zeros(training.features, np.float32),
    )
    model.parameters[_BIAS, 0] = math.log(base_rate / (1 - base_rate))
    _collect_into_array(
        model.emphasis[:, None], _compute_feature_boosts(examples, base_rate)
    )

    n_shards = max(1, math.ceil(n_entries / training.shard_entries))
    row_hash = xxhash64("features", "label")
    sharded = examples.repartition(n_shards, row_hash % n_shards).sortWithinPartitions(
        row_hash
    )
    for _ in range(training.mixings):
        _train_and_average(model, sharded, training)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, its toxicity probability based on text alone.

    Null and empty texts are scored by the bias term, and identical texts get the same score. Rows
    with null or duplicate ids are scored normally, other columns are ignored, and empty input
    returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        texts, _score, "doc_id long, score double", model=broadcast_model
    )


def _compute_feature_boosts(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return boosts for features whose toxic rate differs significantly from ``base_rate``.

    Each boost is proportional to the feature's absolute log odds ratio.
    """
    by_feature = examples.select(explode("features").alias("feature"), "label").groupBy(
        "feature"
    )
    n_texts, n_toxic = col("texts"), col("toxic")

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return observed * log(greatest(observed, lit(1)) / (n_texts * expected_rate))

    g_stat = 2 * (
        g_test_term(n_toxic, base_rate) + g_test_term(n_texts - n_toxic, 1 - base_rate)
    )
    odds_ratio = (
        (n_toxic + base_rate)
        / (n_texts - n_toxic + 1 - base_rate)
        * (1 - base_rate)
        / base_rate
    )
    return (
        by_feature.agg(count("*").alias("texts"), F.sum("label").alias("toxic"))
        .filter(g_stat > _MIN_EVIDENCE)
        .select("feature", _BOOST_PER_LOG_ODDS * F.abs(log(odds_ratio)))
    )


def _train_and_average(
    model: Model, sharded: DataFrame, training: TrainingConfig
) -> None:
    """Train a copy of ``model`` on each shard, then update it in place with the averages.

    Each feature's parameters are averaged only over the shards that contain it.
    """
    broadcast_model = sharded.sparkSession.sparkContext.broadcast(model)
    param_cols = [f"parameter_{i}" for i in range(1 + training.factors)]
    schema = ", ".join(["feature int", *(f"{name} float" for name in param_cols)])
    shard_params = map_batches(
        sharded, _train_shard, schema, model=broadcast_model, training=training
    )
    _collect_into_array(
        model.parameters, shard_params.groupBy("feature").avg(*param_cols)
    )
    broadcast_model.destroy()


def _collect_into_array(out: np.ndarray, df: DataFrame) -> None:
    """Collect ``df`` into ``out``, indexed by feature id. Expects at most one row per feature."""
    feature_ids, *columns = (column.to_numpy() for column in df.toArrow().columns)
    out[feature_ids] = np.column_stack(columns)


def _extract_features(texts: pa.Array, size: int) -> pa.ListArray:
    """Return the distinct hashed feature ids of each text."""
    terms = Terms(texts)
    row_ids = np.arange(len(texts) + 1)
    term_row_ids = row_ids[:-1].repeat(np.diff(terms.bounds))
    has_stem = terms.sizes > STEM_BYTES
    hashes = np.concatenate([terms.hashes(), ~terms.hashes(STEM_BYTES)[has_stem]])
    feature_ids = 1 + (hashes % (size - 1)).astype(np.int64)
    entries = (
        np.concatenate([term_row_ids, term_row_ids[has_stem]]) * size + feature_ids
    )
    entries = np.sort(np.concatenate([row_ids[:-1] * size + _BIAS, entries]))
    entries = entries[arrays.run_starts(entries)]
    bounds = entries.searchsorted(row_ids * size)
    return pa.ListArray.from_arrays(bounds, (entries % size).astype(np.int32))


def _featurize(batches: Batches, size: int) -> Iterator[Columns]:
    for batch in arrays.split_batches(batches, "text", _SCAN_BYTES):
        yield batch["label"], _extract_features(batch["text"], size)


def _train_shard(
    batches: Batches, model: Broadcast, training: TrainingConfig
) -> Iterator[Columns]:
    if not (batches := list(batches)):
        return
    shard = pa.concat_batches(batches)
    parameters = model.value.parameters.copy()
    examples = model.value.examples(shard["features"])
    labels = shard["label"].to_numpy()
    factorization.train(
        parameters, examples, labels, training.passes, training.rate, training.penalty
    )
    active_features = np.flatnonzero(np.bincount(examples.features))
    yield active_features, *parameters[active_features].T


def _score(batches: Batches, model: Broadcast) -> Iterator[Columns]:
    for batch in arrays.split_batches(batches, "text", _SCAN_BYTES):
        examples = model.value.examples(
            _extract_features(batch["text"], len(model.value.parameters))
        )
        yield batch["doc_id"], factorization.predict(model.value.parameters, examples)
