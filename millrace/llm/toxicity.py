"""Toxicity scoring with a bag-of-subwords classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented by the mean embedding of its words' character n-grams, and a linear softmax
layer maps that mean to the two labels. The embeddings and the layer are trained jointly. An
out-of-vocabulary word, such as a misspelling, still shares most of its n-grams with known words.

Spark counts n-grams across all distinct labelled texts to select discriminative features. As in a pruned
model, only selected n-grams get an embedding; the rest are zero vectors that still count towards the mean.
The embeddings are then fitted on a bounded sample. Scoring takes a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    log,
    sha2,
    unhex,
    xxhash64,
)

from millrace.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    list_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sanitize_text,
    make_text_udf,
    slice_text_batches,
)
from millrace.llm.lookups import join_on_doc_id, deduplicate_by_key
from millrace.llm.words import GOLDEN_GAMMA, TokenisedTexts, mix64
from millrace.session import materialize

THRESHOLD = 0.7
SUBWORD_LENGTHS = (4, 5, 6, 8)
SLOT_BITS = 21

# An n-gram gets an embedding if it is at least _MIN_LIFT times as likely in a toxic document and its G statistic
# reaches _LEAST_EVIDENCE. At _FULL_EVIDENCE and above, the statistic no longer scales down its learning rate.
_MIN_LIFT = 2
_LEAST_EVIDENCE, _FULL_EVIDENCE = 10, 50
# Learning rates for embeddings, weights and biases. Relative n-gram frequencies are small, so embeddings grow large.
_LEARNING_RATES = (8.0, 0.3, 0.05)
_WEIGHT_DECAY = 1e-6


@dataclass(frozen=True)
class Subwords:
    """Tokenised texts with the hashed character n-grams of each distinct word.

    Words are lower-cased and padded with spaces, and the whole word also counts as an n-gram.
    The n-grams of vocabulary entry i are `slots[bounds[i]:bounds[i + 1]]`.
    """

    words: TokenisedTexts
    slots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Subwords:
        words = TokenisedTexts.of(texts)
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(words.vocabulary), "", " "
        )
        joined = pc.binary_join(to_list_array(padded, np.array([0, len(padded)])), "")[
            0
        ].as_py()
        code_points = np.frombuffer(
            (joined + " " * max(SUBWORD_LENGTHS)).encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(padded).to_numpy()
        starts = sizes_to_offsets(lengths)[:-1]
        remaining = np.repeat(starts + lengths, lengths) - np.arange(len(joined))

        # One row per character, holding the n-grams that start there and, at the start of a word, the whole word.
        slots = np.zeros((len(joined), len(SUBWORD_LENGTHS) + 1), np.int32)
        is_valid = np.zeros(slots.shape, bool)
        hashes = np.zeros(len(joined), np.uint64)
        for length in range(1, max(SUBWORD_LENGTHS) + 1):
            hashes ^= code_points[length - 1 : length - 1 + len(joined)]
            hashes *= np.uint64(GOLDEN_GAMMA)
            if length in SUBWORD_LENGTHS:
                column = SUBWORD_LENGTHS.index(length)
                slots[:, column], is_valid[:, column] = (
                    hashes >> np.uint64(64 - SLOT_BITS),
                    remaining >= length,
                )
        char_hashes = mix64(
            (remaining.astype(np.uint64) << np.uint64(32)) | code_points[: len(joined)]
        )
        slots[starts, -1], is_valid[starts, -1] = (
            np.add.reduceat(char_hashes, starts) >> np.uint64(64 - SLOT_BITS),
            True,
        )
        counts = 1 + sum(
            np.maximum(lengths - length + 1, 0) for length in SUBWORD_LENGTHS
        )
        return cls(words, slots[is_valid], sizes_to_offsets(counts))

    def counts(self) -> np.ndarray:
        """Return the number of n-grams in each text, or 1 if it has none."""
        return np.maximum(self._sum_words(np.diff(self.bounds)), 1)

    def means(self, slot_values: np.ndarray) -> np.ndarray:
        """Return the mean of `slot_values` over each text's n-grams."""
        word_sums = np.bincount(
            parent_indices(self.bounds),
            slot_values.take(self.slots),
            len(self.bounds) - 1,
        )
        return self._sum_words(word_sums) / self.counts()

    def bags(
        self, slot_to_feature: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, slot and count of each distinct n-gram in each text.

        If given, `slot_to_feature` remaps the slots; those mapped to -1 are dropped.
        """
        slots, offsets = self.slots, self.bounds
        if slot_to_feature is not None:
            slots = slot_to_feature.take(slots)
            slots, offsets = slots[slots >= 0], sizes_to_offsets(slots >= 0)[offsets]
        sizes = np.diff(offsets)[self.words.ids]
        keys = (
            np.repeat(parent_indices(self.words.bounds) << SLOT_BITS, sizes)
            | slots[concat_ranges(offsets[self.words.ids], sizes)]
        )
        keys.sort()
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        return keys >> SLOT_BITS, keys & ((1 << SLOT_BITS) - 1), np.diff(runs)

    def _sum_words(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            parent_indices(self.words.bounds),
            word_values[self.words.ids],
            len(self.words.bounds) - 1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding for each of the `slots`, plus the softmax `weights` and `biases` for labels 0 and 1."""

    slots: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        # Mean pooling and the output layer are both linear, so the layer can be applied to the embeddings first.
        margins = np.zeros(1 << SLOT_BITS, np.float32)
        margins[self.slots] = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        return pa.array(
            _sigmoid(
                Subwords.of(texts).means(margins) + (self.biases[1] - self.biases[0])
            )
        )

    def score(self, text_col: Column | str) -> Column:
        """Return the probability of label 1. Texts that are null or have no words are scored on the biases alone."""
        return make_text_udf(self.probabilities, "double")(text_col)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    dimensions: int = 8,
    epochs: int = 150,
) -> ToxicityModel:
    """Train a model on the documents whose `labels.toxic` is 0 or 1, ignoring other labels.

    Examples are deduplicated by text and label. With no toxic examples, the model classifies
    every text as clean. The number of embeddings is limited only by the number of hash slots.

    Args:
        sample_rows: Number of distinct labelled texts, sampled by hash, used to fit the embeddings. Fitting
            keeps one count in memory per sampled text and selected n-gram in it, but not the text itself.
    """
    labels = labels.where(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").cast("int")
    )
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    labels = _deduplicate_examples(join_on_doc_id(docs, labels))
    feature_stats = _select_toxic_features(join_on_doc_id(docs, labels))
    slots = feature_stats["slot"].to_numpy()

    sampled_labels = labels.orderBy(xxhash64("doc_id"), "toxic").limit(sample_rows)
    sample_df = docs.join(broadcast(sampled_labels), "doc_id")
    bags = sample_df.select(
        "doc_id", "toxic", _bag_of_ngrams("text", slots).alias("bag")
    ).toArrow()
    bags = bags.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    return _fit(
        feature_stats,
        bags["bag"].combine_chunks(),
        bags["toxic"].to_numpy(),
        dimensions,
        epochs,
    )


def _deduplicate_examples(labelled_df: DataFrame) -> DataFrame:
    """Return the minimum `doc_id` and `toxic` per distinct text and label, shuffling digests instead of texts."""
    grouped = labelled_df.groupBy(unhex(sha2(sanitize_text("text"), 256)), "toxic")
    return materialize(
        grouped.agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic")
    )


def _select_toxic_features(labelled_df: DataFrame) -> pa.Table:
    """Use a G-test to select the n-grams that are significantly more common in toxic documents than in clean ones."""
    totals_slot = 1 << SLOT_BITS

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros((totals_slot + 1, 2), np.int32)
        for batch in slice_text_batches(batches):
            toxic = batch["toxic"].to_numpy()
            text_indices, slots, _ = Subwords.of(batch["text"]).bags()
            np.add.at(doc_counts.ravel(), 2 * slots + toxic[text_indices], np.int32(1))
            doc_counts[totals_slot] += np.bincount(toxic, minlength=2)
        seen_slots = np.flatnonzero(doc_counts[:, 0] | doc_counts[:, 1])
        yield pa.record_batch(
            {
                "slot": seen_slots,
                "clean": doc_counts[seen_slots, 0],
                "toxic": doc_counts[seen_slots, 1],
            }
        )

    def weighted_entropy(clean: Column, toxic: Column) -> Column:
        terms = [
            count * log(greatest(count, lit(1)))
            for count in (clean + toxic, clean, toxic)
        ]
        return terms[0] - terms[1] - terms[2]

    labelled_df = labelled_df.select("toxic", sanitize_text("text").alias("text"))
    partial_counts = labelled_df.mapInArrow(
        count_documents, "slot long, clean int, toxic int"
    )
    doc_counts = materialize(
        partial_counts.groupBy("slot").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    totals = doc_counts.where(col("slot") == totals_slot).select(
        "clean", "toxic"
    ).first() or (0, 0)
    clean, toxic, (total_clean, total_toxic) = (
        col("clean"),
        col("toxic"),
        map(lit, map(float, totals)),
    )
    split_entropy = weighted_entropy(clean, toxic) + weighted_entropy(
        total_clean - clean, total_toxic - toxic
    )
    candidates = doc_counts.where(
        toxic * total_clean >= _MIN_LIFT * clean * total_toxic
    )
    scored_df = candidates.withColumn(
        "evidence", 2 * (weighted_entropy(total_clean, total_toxic) - split_entropy)
    )
    return scored_df.where(col("evidence") >= _LEAST_EVIDENCE).toArrow().sort_by("slot")


def _bag_of_ngrams(text_col: str, slots: np.ndarray) -> Column:
    """Return each text's relative n-gram frequencies as a sparse vector, indexed by position in `slots`."""

    def compute_frequencies(texts: pa.Array) -> pa.Array:
        slot_to_feature = np.full(1 << SLOT_BITS, -1, np.int32)
        slot_to_feature[slots] = np.arange(len(slots))
        subwords = Subwords.of(texts)
        rows, features, counts = subwords.bags(slot_to_feature)
        columns = [
            features.astype(np.int32),
            (counts / subwords.counts()[rows]).astype(np.float32),
        ]
        entries = pa.StructArray.from_arrays(columns, ["feature", "share"])
        return to_list_array(entries, np.searchsorted(rows, np.arange(len(texts) + 1)))

    return make_text_udf(
        compute_frequencies, "array<struct<feature: int, share: float>>"
    )(text_col)


def _fit(
    feature_stats: pa.Table,
    bags: pa.Array,
    labels: np.ndarray,
    dimensions: int,
    epochs: int,
) -> ToxicityModel:
    """Fit the embeddings, weights and biases jointly by minimising cross-entropy with full-batch Adam."""
    slots, n_clean, n_toxic, g_statistic = (
        feature_stats[name].to_numpy()
        for name in ("slot", "clean", "toxic", "evidence")
    )
    rows = parent_indices(list_offsets(bags))
    features, frequencies = (field.to_numpy() for field in bags.flatten().flatten())
    vectors = np.zeros((len(slots), dimensions))
    weights = np.random.default_rng(0).normal(size=(dimensions, 2))
    biases = np.log(np.bincount(labels, minlength=2) + 1.0)
    parameters = (vectors, weights, biases)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    # Lower the learning rate for n-grams that are rare or also occur in clean texts, so reliable features dominate.
    confidence = (n_toxic / (n_clean + n_toxic + 2)) ** 4 * np.minimum(
        g_statistic / _FULL_EVIDENCE, 1
    ) ** 2
    rates = (_LEARNING_RATES[0] * confidence[:, None], *_LEARNING_RATES[1:])
    # With two labels, the softmax depends only on the difference of their logits.
    signs = np.array([-1.0, 1.0])

    for epoch in range(epochs):
        margins = (
            np.bincount(
                rows, frequencies * (vectors @ weights @ signs)[features], len(labels)
            )
            + biases @ signs
        )
        errors = _sigmoid(margins) - labels
        logit_gradients = np.outer(
            np.bincount(features, frequencies * errors[rows], len(slots)), signs
        )
        gradients = (
            logit_gradients @ weights.T,
            vectors.T @ logit_gradients,
            errors.sum() * signs,
        )
        for parameter, gradient, (mean, mean_square), rate in zip(
            parameters, gradients, moments, rates, strict=True
        ):
            gradient += _WEIGHT_DECAY * parameter
            mean += 0.1 * (gradient - mean)
            mean_square += 0.1 * (gradient**2 - mean_square)
            parameter -= (
                rate * (1 - epoch / epochs) * mean / (np.sqrt(mean_square) + 1e-12)
            )
    return ToxicityModel(slots, vectors, weights, biases)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's `doc_id`, full-text `score` and `predicted` label (1 if `score >= threshold`)."""
    scored_df = docs.select("doc_id", model.score("text").alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, with their columns unchanged."""
    return docs.where(model.score("text") < threshold)
