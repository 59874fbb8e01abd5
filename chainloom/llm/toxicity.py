"""Toxicity scoring that compares language models trained on toxic and non-toxic text."""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.llm.arrays import run_offsets
from chainloom.llm.counting import most_frequent
from chainloom.llm.documents import doc_id, text_bytes
from chainloom.llm.kneser_ney import WORD_IDS, ClassModels, ClassCounts, extract_bigrams
from chainloom.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_columns,
    iter_text_ranges,
    slice_batches,
)
from chainloom.llm.words import CASE_FOLD_TABLE
from chainloom.operators.scratch import Saved, scratch_scope

# Caps the labelled sample size, which bounds the data that is broadcast and collected.
DOCUMENTS_PER_CLASS = 40_000
# Caps the size of the broadcast models. Applies separately to words and to bigrams.
MODEL_ENTRIES = 400_000
CLASSES = ("ordinary", "toxic")


def _digests(batches: Batches) -> Iterator[Sequence]:
    """Hash each text's word sequence for deduplication, ignoring case and word separators."""
    for batch in slice_batches(batches):
        normalised = [
            b" ".join(text.translate(CASE_FOLD_TABLE).split())
            for text in batch["text"].to_pylist()
        ]
        has_words = [bool(words) for words in normalised]
        digests = [sha256(words).digest() for words in normalised if words]
        yield *batch.select(["doc_id", "toxic"]).filter(has_words).columns, digests


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Sample up to `per_class` ids from each class and deduplicate their texts by word sequence.

    Return the sample and the class weights (inverse sampling rates), keyed by `toxic`.
    """
    valid_labels = (
        labels.select(doc_id(), F.col("toxic").cast("int"))
        .dropna()
        .where("toxic IN (0, 1)")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("boolean").alias("toxic")
    )
    matched = Saved(
        doc_labels.join(docs.select(doc_id()).distinct(), "doc_id", "left_semi"),
        toxic=F.count_if("toxic"),
    )
    class_sizes = {
        True: matched.measures["toxic"],
        False: matched.count - matched.measures["toxic"],
    }
    class_weights = {
        label: max(size / max(per_class, 1), 1.0) for label, size in class_sizes.items()
    }
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    toxic, non_toxic = (
        matched.rows.where(condition).orderBy(*hash_order).limit(per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sampled_labels = F.broadcast(Saved(toxic.union(non_toxic)).rows)
    sample = Saved(
        sampled_labels.join(docs.select(doc_id(), text_bytes()), "doc_id")
    ).rows
    hashed = map_columns(
        sample, _digests, "doc_id bigint, toxic boolean, digest binary"
    )
    deduplicated = Saved(
        hashed.groupBy("digest", "toxic").agg(F.min("doc_id").alias("doc_id"))
    )
    return (
        sample.join(F.broadcast(deduplicated.rows), "doc_id", "left_semi"),
        class_weights,
    )


def _count_bigrams(batches: Batches) -> Iterator[Sequence]:
    """Count each bigram once per document, so a single document cannot make a phrase toxic."""
    for batch in slice_batches(batches, 2**21):
        bigrams = extract_bigrams(batch["text"].to_pylist())
        keys = bigrams.values * 2 + np.repeat(
            batch["toxic"].to_numpy(False), bigrams.counts
        )
        keys_by_doc = map(np.sort, np.split(keys, bigrams.offsets[1:-1]))
        keys = np.sort(
            np.concatenate(
                [doc_keys[run_offsets(doc_keys)[:-1]] for doc_keys in keys_by_doc]
            )
        )
        offsets = run_offsets(keys)
        bigram, toxic = np.divmod(keys[offsets[:-1]], 2)
        yield bigram, np.diff(offsets) * (1 - toxic), np.diff(offsets) * toxic


def _fit_models(texts: DataFrame, max_entries: int) -> ClassModels | None:
    """Count in Spark and fit on the most frequent entries. Return None if a class has no text."""
    partial_counts = map_columns(
        texts, _count_bigrams, "key bigint, ordinary bigint, toxic bigint"
    )
    doc_freq = F.col("ordinary") + F.col("toxic")
    bigrams = Saved(
        partial_counts.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in CLASSES)
        ),
        **{name: F.sum(F.col(name) / doc_freq) for name in CLASSES},
    )
    totals = np.array([bigrams.measures[name] or 0.0 for name in CLASSES])
    if not totals.all():
        return None
    zeros = [F.lit(0.0)] * 2
    word_cols = (
        F.col("key") % WORD_IDS,
        *(F.col(name) / doc_freq for name in CLASSES),
        *zeros,
    )
    context_cols = (F.expr(f"key DIV {WORD_IDS}"), *zeros, *CLASSES)
    columns = [*(f"{name}_follows" for name in CLASSES), *CLASSES]
    unigrams = bigrams.rows.select(*word_cols).union(bigrams.rows.select(*context_cols))
    sums = (F.sum(name).alias(name) for name in columns)
    words = Saved(unigrams.toDF("key", *columns).groupBy("key").agg(*sums))

    def collect_columns(df: DataFrame) -> list[np.ndarray]:
        return [column.to_numpy() for column in df.toArrow().sort_by("key").columns]

    word_freq = F.greatest(
        doc_freq, F.round(F.col("ordinary_follows") + F.col("toxic_follows"))
    )
    keys, *counts = collect_columns(most_frequent(words.rows, word_freq, max_entries))
    top_bigrams = ClassCounts(
        *collect_columns(
            most_frequent(bigrams.rows.where(doc_freq > 1), doc_freq, max_entries)
        )
    )
    return ClassModels.fit(
        top_bigrams,
        ClassCounts(keys, *counts[:2]),
        ClassCounts(keys, *counts[2:]),
        totals,
    )


class Calibration(NamedTuple):
    """Maps a margin to toxicity log odds: `slope * asinh((margin - centre) / width) + intercept`.

    An extreme margin is barely more informative than one clearly above the non-toxic range. The
    asinh transform prevents a few mislabelled outliers from flattening the curve.
    """

    centre: float = 0.0
    width: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, margins: np.ndarray, toxic: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit the calibration curve, using `weights` as frequency weights for the margins.

        If either class is missing, return the default curve, which classifies by the margin's sign.
        """
        if toxic.all() or not toxic.any():
            return cls()
        centre = float(np.median(margins[~toxic]))
        width = abs(float(np.median(margins[toxic])) - centre) / 10 + 1e-6
        scaled_margins = np.arcsinh((margins - centre) / width)
        return cls(centre, width, *_fit_platt_scaling(scaled_margins, toxic, weights))

    def probability(self, margin: Column) -> Column:
        log_odds = (
            self.slope * F.asinh((margin - self.centre) / self.width) + self.intercept
        )
        return 1 / (1 + F.exp(-log_odds))


def _fit_platt_scaling(
    values: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method. Platt's soft targets keep them finite."""
    class_sizes = np.where(toxic, weights[toxic].sum(), weights[~toxic].sum())
    targets = np.where(toxic, class_sizes + 1, 1) / (class_sizes + 2)
    features = np.column_stack([values, np.ones(len(values))])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs, improvement = np.zeros(2), np.inf
    while improvement > 1e-6:
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        step = np.linalg.pinv(hessian) @ features.T @ (weights * (targets - probs))
        best_coefs = min(
            (coefs + step / 2**halvings for halvings in range(8)), key=loss
        )
        coefs, improvement = best_coefs, loss(coefs) - loss(best_coefs)
    return float(coefs[0]), float(coefs[1])


class ToxicityModel:
    """Class-conditional Kneser-Ney models with a calibration curve that maps margins to scores."""

    def __init__(
        self,
        spark: SparkSession,
        models: ClassModels | None,
        calibration: Calibration = Calibration(),
    ):
        self._spark = spark
        self._models = models and spark.sparkContext.broadcast(models)
        self._calibration = calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        documents_per_class: int = DOCUMENTS_PER_CLASS,
        max_entries: int = MODEL_ENTRIES,
    ) -> "ToxicityModel":
        """Train on the texts in `docs` whose `doc_id` has `toxic` 0 or 1 in `labels`.

        At most `documents_per_class` ids per class are sampled by hash. Other label values, null
        ids and texts without words are ignored, and an id with both labels is treated as toxic.
        If either class has no examples, the model scores every text 0.
        The models store at most `max_entries` words and as many bigrams; rarer ones use backoff.

        In-sample margins are overconfident, so calibration uses out-of-fold margins from two-fold
        cross-validation. Each margin is weighted by the inverse of its class's sampling rate, so
        the sample size cap does not bias the scores.
        """
        spark = docs.sparkSession

        def compute_holdout_margins(in_fold: Column) -> pa.Table:
            fold_model = cls(spark, _fit_models(texts.where(~in_fold), max_entries))
            scored = texts.where(in_fold).withColumn(
                "margin", fold_model.margin("text")
            )
            margins = (
                scored.groupBy("doc_id", "toxic").max("margin").drop("doc_id").toArrow()
            )
            if fold_model._models:
                fold_model._models.destroy()
            return margins.drop_null()

        with scratch_scope():
            texts, class_weights = _sample_training_texts(
                docs, labels, documents_per_class
            )
            # Broadcast the full models first to free driver memory for fitting the fold models.
            model = cls(spark, _fit_models(texts, max_entries))
            if model._models is None:
                return model
            folds = (F.pmod(F.hash("doc_id"), 2) == fold for fold in range(2))
            toxic, margins = pa.concat_tables(
                map(compute_holdout_margins, folds)
            ).columns
        weights = np.where(toxic.to_numpy(), class_weights[True], class_weights[False])
        model._calibration = Calibration.fit(
            margins.to_numpy(), toxic.to_numpy(), weights
        )
        return model

    def margin(self, text: Column | str) -> Column:
        """Return toxic minus non-toxic log-likelihood per word, or null if there are no words."""
        if (models := self._models) is None:
            return F.lit(None).cast("double")

        def compute_margins(texts: pa.Array) -> pa.Array:
            margins = [
                models.value.margins(texts[rows].to_pylist())
                for rows in iter_text_ranges(texts)
            ]
            return pa.array(np.concatenate(margins), from_pandas=True)

        binary_text = F.coalesce(F.coalesce(text).cast("string"), F.lit("")).cast(
            "binary"
        )
        return make_arrow_udf(self._spark, compute_margins, "double")(binary_text)

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, where 0.5 or more means toxic.

        Each text is scored in full, independently of others. Null texts and texts without words
        score 0.
        """
        return F.coalesce(self._calibration.probability(self.margin(text)), F.lit(0.0))
