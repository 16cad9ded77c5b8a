"""Score text quality by similarity-weighted votes of labelled neighbours.

A text's terms describe what it says and how it is written: its words and pairs of words,
hashed, and besides them the shape of each word (case, digits, punctuation), pairs of
shapes, words that repeat at once, and how varied the words are. Term weights of a bounded sample of labelled texts are reduced to a few
latent dimensions (truncated SVD). The reduced sample is small and goes to every task,
which compares each document with all of it, in blocks, by exact cosine products; the
most similar neighbours vote with their similarity as weight.

Fitting holds at most ``sample_docs`` labelled rows, as the terms that they have, and never
a dense table of them; scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.common import texts_of

SHAPE_TERMS = 2048  # hashed shapes, their pairs, repeats and variety
WORD_TERMS = 2048  # hashed words; as many again for their pairs
TERMS = SHAPE_TERMS + 2 * WORD_TERMS
SAMPLE_DOCS = 4000
_LATENT = 48
_NEIGHBOURS = 15
_BLOCK = 256
_MARKS = "".join(map(chr, [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]))


def word_shape(word: str) -> str:
    """Letter case, with or without digits, and up to two marks at either end."""
    bare = word.strip(_MARKS)
    at = word.find(bare)
    case = "a" if bare.islower() else "A" if bare.isupper() else "Aa" if bare.istitle() else "x"
    digits = "" if bare.isalpha() else "0"
    return f"{word[:at][:2]}{case}{digits}{word[at + len(bare):][:2]}"


class _Words(dict):
    """Hash of each word, without case and outer marks, above the term number of its shape; kept for words seen before."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        shape = zlib.crc32(word_shape(word).encode()) % (SHAPE_TERMS // 2)
        self[word] = both = zlib.crc32(word.strip(_MARKS).lower().encode()) * (SHAPE_TERMS // 2) + shape
        return both


def term_weights(text: str, known: _Words) -> np.ndarray:
    """Square roots of term shares: shapes, their pairs and repeats, then words, then pairs of words."""
    words = text.split()
    out = np.zeros(TERMS, np.float32)
    n = len(words)
    half = SHAPE_TERMS // 2
    if n:
        both = np.fromiter(map(known.__getitem__, words), np.int64, n)
        word, shape = np.divmod(both, half)
        out[:half] = np.bincount(shape, minlength=half)
        pairs = (shape[:-1] * 31 + shape[1:] * 17) % (half - 32)
        out[half : SHAPE_TERMS - 32] = np.bincount(pairs, minlength=half - 32)
        named = np.fromiter(map(hash, words), np.int64, n)
        out[SHAPE_TERMS - 32] = 4 * np.count_nonzero(named[1:] == named[:-1])
        out[SHAPE_TERMS - 31 + min(15, int(16 * len(np.unique(named)) / n))] = n
        out[SHAPE_TERMS:-WORD_TERMS] = np.bincount(word % WORD_TERMS, minlength=WORD_TERMS)
        out[-WORD_TERMS:] = np.bincount((word[:-1] * 31 + word[1:] * 17) % WORD_TERMS, minlength=WORD_TERMS)
        out /= n
    out[SHAPE_TERMS - 1] = 0.01 / (1 + n)  # so that an empty text has a direction too
    return np.sqrt(out)


@dataclass(frozen=True)
class QualityModel:
    """Latent directions, and the labelled sample projected on them with unit length."""

    weights: np.ndarray
    directions: np.ndarray
    sample: np.ndarray
    labels: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        latent = (terms * self.weights) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Share of the label 1 among the nearest neighbours, weighted by similarity."""
        cosine = self.project(terms) @ self.sample.T
        k = min(_NEIGHBOURS, cosine.shape[1])
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        # Powers make the closest count most; the small constant keeps a vote without any similarity.
        votes = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 8 + 1e-6
        return np.clip((votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1), 0, 1)


class _SampleTerms:
    """Term weights of the sample: which terms each row has, and their weights."""

    def __init__(self, terms: pa.ChunkedArray, weights: pa.ChunkedArray) -> None:
        self.terms, self.weights = terms, weights

    def __len__(self) -> int:
        return len(self.terms)

    def blocks(self) -> Iterator[np.ndarray]:
        """Dense blocks of rows, one after the other."""
        for start in range(0, len(self), _BLOCK):
            terms, weights = (column.slice(start, _BLOCK) for column in (self.terms, self.weights))
            block = np.zeros((len(terms), TERMS), np.float32)
            for row, at, found in zip(block, terms, weights):
                row[np.frombuffer(at.as_py(), np.uint16)] = np.frombuffer(found.as_py(), np.float32)
            yield block


def latent_directions(sample: _SampleTerms, weights: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of the weighted sample, by subspace iteration from a fixed start."""
    basis = np.random.default_rng(0).standard_normal((TERMS, rank)).astype(np.float32)
    for _ in range(8):
        product = np.zeros_like(basis)
        for block in sample.blocks():
            block *= weights
            product += block.T @ (block @ basis)
        basis, _ = np.linalg.qr(product)
    return basis


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on all rows of (text, label), such as ``labelled_sample`` gives; at least one is needed."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in batches:
            rows = [term_weights(text, known) for _, texts in texts_of(batch.column("text")) for text in texts]
            at = [np.flatnonzero(row) for row in rows]
            columns = [[a.astype(np.uint16).tobytes() for a in at], [row[a].tobytes() for row, a in zip(rows, at)]]
            arrays = [pa.array(column, pa.binary()) for column in columns]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *arrays], ["label", "terms", "weights"])

    rows = labelled.mapInArrow(terms, "label int, terms binary, weights binary").toArrow()
    if not len(rows):
        raise ValueError("no labelled documents to learn from")
    sample = _SampleTerms(rows["terms"], rows["weights"])
    holders = sum(np.count_nonzero(block > 0.02, axis=0) for block in sample.blocks())
    weights = np.log((1 + len(sample)) / (1 + holders)).astype(np.float32) + 1
    directions = latent_directions(sample, weights, _LATENT)
    latent = QualityModel(weights, directions, np.empty(0), rows["label"].to_numpy().astype(np.float32))
    return replace(latent, sample=np.concatenate([latent.project(block) for block in sample.blocks()]))


def labelled_sample(docs: DataFrame, labels: DataFrame, *, sample_docs: int = SAMPLE_DOCS, seed: int = 42) -> DataFrame:
    """At most ``sample_docs`` rows (text, label) of the labelled documents, up to half of each label.

    ``labels`` has (doc_id, label); rows are chosen by a hash of doc_id, so reruns agree.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int"))
    halves = [known.where(F.col("label") == label).orderBy(order, "doc_id").limit(sample_docs // 2) for label in (0, 1)]
    # At most ``sample_docs`` narrow rows, so they can go to every task that reads texts.
    chosen = halves[0].union(halves[1]).withColumnRenamed("doc_id", "labelled_id")
    texts = docs.select("doc_id", "text")
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "label")


def _batch_scores(batch: pa.RecordBatch, model: QualityModel, known: _Words) -> np.ndarray:
    blocks = texts_of(batch.column("text"), _BLOCK)
    scores = [model.scores(np.stack([term_weights(text, known) for text in texts])) for _, texts in blocks]
    return np.concatenate(scores).astype(np.float64) if scores else np.empty(0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and a score from 0 to 1 for every whole text, higher where label 1 is likelier.

    Null counts as empty; an empty text is scored like the labelled texts nearest to it,
    the shortest ones. Repeated rows are scored one by one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in batches:
            found = _batch_scores(batch, shared.value, known)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good_documents(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose score is at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in batches:
            yield batch.filter(pa.array(_batch_scores(batch, shared.value, known) >= least))

    return docs.mapInArrow(keep, docs.schema)
