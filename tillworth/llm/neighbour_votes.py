"""Calibrated k-nearest-neighbour toxicity scoring in TF-IDF space."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworth.llm.arrays import to_list_array, offsets_of, row_indices
from tillworth.llm.block_max import BlockMaxIndex, Vectors
from tillworth.llm.compact import unpacked_table
from tillworth.llm.words import split_and_strip_punctuation

PREDICTION_SCHEMA = (
    "score double, predicted int, terms array<string>, "
    "neighbours array<struct<doc_id: long, similarity: double, toxic: long, clean: long>>"
)
VOTES_SCHEMA = (
    "doc_id long, clean long, toxic long, share_if_clean double, share_if_toxic double"
)
# A constant vote for "clean", so distant neighbours alone cannot produce a toxic prediction.
VOTE_SMOOTHING = 0.05
# Intercept and slope of a logistic curve that approximates the uncalibrated vote share.
PLATT_PRIOR = (-4.0, 8.0)
# Ratio of the discriminative terms' L2 norm to that of all other terms in a vector.
EMPHASIS = 2.0
# Weights are quantized to this step, so cosine similarity is independent of summation order.
WEIGHT_UNIT = 2.0**-24


def term_counts(texts: pa.Array, terms: pa.Array) -> Vectors:
    """Count the occurrences of each of ``terms`` in each text."""
    words = split_and_strip_punctuation(texts)
    # Arrow builds a hash table per call, so build it from the batch's few distinct words.
    encoded = words.spellings.dictionary_encode()
    codes = pc.index_in(terms, encoded.dictionary).fill_null(-1).to_numpy()
    present = np.flatnonzero(codes >= 0)
    term_id_by_code = np.full(len(encoded.dictionary), -1)
    term_id_by_code[codes[present]] = present
    term_ids = term_id_by_code[encoded.indices.to_numpy()]
    in_vocab = np.flatnonzero(term_ids >= 0)
    text_indices = np.searchsorted(words.offsets, in_vocab, "right") - 1
    packed_keys, counts = np.unique(
        text_indices << 32 | term_ids[in_vocab], return_counts=True
    )
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    return Vectors(packed_keys & 0xFFFFFFFF, counts, offsets)


class _IndexedExamples(NamedTuple):
    """The vector ``index``, with each vector's document id and (clean, toxic) label counts."""

    index: BlockMaxIndex
    doc_ids: pa.Array
    labels: np.ndarray


class ToxicityModel:
    """A k-NN classifier with a logistic curve that maps neighbour votes to a probability.

    Vectors span the whole ``vocabulary``, whose first ``num_discriminative`` words are the
    discriminative ``terms``. ``examples`` has one row per distinct vector: its ``terms`` and
    ``counts``, its ``toxic`` and ``clean`` label counts, and a representative ``doc_id``. The
    ``num_neighbours`` nearest examples vote, weighted by squared cosine similarity; examples with
    identical vectors vote together.

    The rows arrive as serialized tables and are deserialized lazily on the first search, so the
    process that fits and broadcasts the model never holds the vectors or their index.
    """

    def __init__(
        self,
        vocabulary: pa.Array,
        num_discriminative: int,
        idf: np.ndarray,
        examples: Sequence[bytes],
        num_neighbours: int,
    ):
        self.vocabulary, self.idf = vocabulary, idf
        self._telling = num_discriminative
        self._neighbours = num_neighbours
        self._packed, self._unpacked = examples, None
        self.curve = np.array(PLATT_PRIOR)

    @property
    def terms(self) -> pa.Array:
        """The terms associated with the toxic label, most discriminative first."""
        return self.vocabulary[: self._telling]

    def judge(self, texts: pa.Array, curve: np.ndarray | None = None) -> pa.Array:
        """Return one ``PREDICTION_SCHEMA`` struct per text. ``curve`` overrides the model's own."""
        intercept, slope = self.curve if curve is None else curve
        counts = term_counts(texts, self.vocabulary)
        index, doc_ids, _ = self._examples
        neighbours, similarity = index.nearest(
            self._unit_vectors(counts), self._neighbours
        )
        votes = self._voters(self._labels_of(neighbours))
        score = _logistic(intercept + slope * _toxic_share(votes, similarity))

        has_votes = votes.any(axis=2)
        neighbour_structs = pa.StructArray.from_arrays(
            [
                doc_ids.take(neighbours[has_votes]),
                similarity[has_votes],
                *votes[has_votes].T[::-1],
            ],
            ["doc_id", "similarity", "toxic", "clean"],
        )
        is_discriminative = counts.terms < self._telling
        matched_terms = self.terms.take(counts.terms[is_discriminative]).cast(
            pa.string()
        )
        columns = [
            pa.array(score),
            pa.array((score >= 0.5).astype(np.int32)),
            to_list_array(
                matched_terms,
                row_indices(counts.offsets)[is_discriminative],
                len(texts),
            ),
            to_list_array(neighbour_structs, np.nonzero(has_votes)[0], len(texts)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["score", "predicted", "terms", "neighbours"]
        )

    def votes_of_others(self, examples: pa.RecordBatch) -> pa.RecordBatch:
        """Return each indexed vector's leave-one-out toxic vote share, per held-out label."""
        vectors = self._unit_vectors(_to_count_vectors(examples))
        neighbours, similarity = self._examples.index.nearest(
            vectors, self._neighbours + 1
        )
        self_indices = pc.index_in(
            examples["doc_id"], self._examples.doc_ids
        ).to_numpy()
        votes = {name: examples[name] for name in ("doc_id", "clean", "toxic")}
        for label, name in enumerate(("share_if_clean", "share_if_toxic")):
            label_counts = self._labels_of(neighbours)
            label_counts[:, :, label] -= neighbours == self_indices[:, None]
            votes[name] = _toxic_share(
                self._voters(np.maximum(label_counts, 0)), similarity
            )
        return pa.record_batch(votes)

    def calibrate(self, votes: pa.Table) -> None:
        """Fit the calibration curve to the :meth:`votes_of_others` output for all examples."""
        shares, counts = (
            np.column_stack(
                [votes[f"{prefix}{name}"].to_numpy() for name in ("clean", "toxic")]
            )
            for prefix in ("share_if_", "")
        )
        self.curve = _fit_platt_scaling(shares, counts)

    @property
    def _examples(self) -> _IndexedExamples:
        if self._unpacked is None:
            self._unpacked = self._unpack()
        return self._unpacked

    def _unpack(self) -> _IndexedExamples:
        # Grow the buffers in place to avoid a second copy of all vectors.
        terms = bytearray()
        weights = bytearray()
        sizes = []
        doc_ids = []
        labels = []
        for table in map(unpacked_table, self._packed):
            vectors = self._unit_vectors(_to_count_vectors(table))
            terms.extend(vectors.terms.astype(np.int32, copy=False))
            weights.extend(vectors.weights)
            sizes.extend(vectors.sizes)
            doc_ids.extend(table["doc_id"].to_pylist())
            labels.extend(zip(table["clean"].to_pylist(), table["toxic"].to_pylist()))
        flat_arrays = np.frombuffer(terms, np.int32), np.frombuffer(weights, np.float32)
        return _IndexedExamples(
            BlockMaxIndex(
                Vectors(*flat_arrays, offsets_of(sizes)), len(self.vocabulary)
            ),
            pa.array(doc_ids, pa.int64()),
            np.array(labels, np.int64).reshape(-1, 2),
        )

    def _unit_vectors(self, counts: Vectors) -> Vectors:
        """Return unit-length TF-IDF vectors.

        Discriminative terms are normalized separately, so a long text cannot dilute a toxic term.
        """
        weights = (1 + np.log(counts.weights)) * self.idf[counts.terms]
        row = row_indices(counts.offsets)
        is_boosted = counts.terms < self._telling
        scaled = _l2_normalize(weights, 2 * row + is_boosted) * np.where(
            is_boosted, EMPHASIS, 1.0
        )
        quantized = np.rint(_l2_normalize(scaled, row) / WEIGHT_UNIT)
        return counts._replace(weights=(quantized * WEIGHT_UNIT).astype(np.float32))

    def _labels_of(self, neighbours: np.ndarray) -> np.ndarray:
        """Return (clean, toxic) counts per query and neighbour; zero where ``neighbours`` is -1."""
        return np.vstack([self._examples.labels, [0, 0]])[neighbours]

    def _voters(self, label_counts: np.ndarray) -> np.ndarray:
        num_examples = label_counts.sum(axis=2)
        num_closer = np.cumsum(num_examples, axis=1) - num_examples
        return label_counts * (num_closer < self._neighbours)[:, :, None]


def _to_count_vectors(examples: pa.Table | pa.RecordBatch) -> Vectors:
    flat_arrays = [
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "counts")
    ]
    return Vectors(
        *flat_arrays, offsets_of(pc.list_value_length(examples["terms"]).to_numpy())
    )


def _l2_normalize(weights: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return weights / np.sqrt(np.bincount(group_ids, weights**2))[group_ids]


def _toxic_share(votes: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    clean, toxic = (votes * similarity[:, :, None] ** 2).sum(axis=1).T
    return toxic / (clean + toxic + VOTE_SMOOTHING)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_platt_scaling(shares: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling intercept and slope that best predict the (clean, toxic) ``counts``.

    Weak L2 regularization towards ``PLATT_PRIOR`` determines the fit when there are few examples.
    The slope is zero unless toxic examples have a higher mean toxic vote share than clean ones.
    """
    (n_clean, n_toxic), (clean_sum, toxic_sum) = counts.sum(axis=0), (
        shares * counts
    ).sum(axis=0)
    is_informative = toxic_sum * n_clean > clean_sum * n_toxic
    prior, l2_reg = np.array(PLATT_PRIOR), 0.1
    design = np.column_stack([np.ones(shares.size), shares.ravel() * is_informative])
    is_toxic = np.tile([0, 1], len(shares))
    weight = counts.ravel()
    coefs = np.zeros(2)
    for _ in range(100):
        predicted = _logistic(design @ coefs)
        gradient = design.T @ (weight * (predicted - is_toxic)) + l2_reg * (
            coefs - prior
        )
        hessian = (
            design.T * weight * predicted * (1 - predicted)
        ) @ design + l2_reg * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return coefs * [1, is_informative]
