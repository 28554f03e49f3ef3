"""A sparse logistic regression on hashed n-grams, fitted in memory and applied in batches.

Each feature is the share of a document's n-grams that fall in one hash
bucket, times a weight for the bucket.  A document's score is therefore the mean
of a table's entries over its n-grams, which needs no vector per document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from ledgerwash.llm.words import Texts

_U = np.uint32
BITS = 16
#: Features of each kind; n-grams that would run over a text's end have the last, which never counts.
FEATURES = (1 << BITS) + 1


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character, with A-Z as a-z, and where each text's begin."""
    data = np.append(texts.data, np.zeros(4, np.uint8))
    lead = (texts.data & 0xC0) != 0x80
    at = np.flatnonzero(lead)
    size = np.diff(at, append=len(texts.data))
    code = data[at].astype(_U)
    code += ((code >= 65) & (code <= 90)).astype(_U) * _U(32)
    for k in (1, 2, 3):
        code |= np.where(size > k, data[at + k], np.uint8(0)).astype(_U) << _U(8 * k)
    return code, np.searchsorted(at, texts.offsets)


def grams(code: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
    """The feature of the n-gram that starts at each character."""
    value = np.full(len(code), 0x811C9DC5 + size, _U)
    for k in range(size):
        value[: len(code) - k] = (value[: len(code) - k] ^ code[k:]) * _U(0x9E3779B1)
        value ^= value >> _U(15)
    value >>= _U(32 - BITS)
    for k in range(1, size):
        ends = begins[1:] - k
        value[ends[ends >= begins[:-1]]] = FEATURES - 1
    return value


def means(table: np.ndarray, features: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Mean of the features' rows of ``table`` over each text; 0 for one without features."""
    out, full = np.zeros((len(begins) - 1, table.shape[1])), np.flatnonzero(np.diff(begins))
    if len(full):
        for k in range(table.shape[1]):
            out[full, k] = np.add.reduceat(np.ascontiguousarray(table[:, k])[features], begins[full], dtype=np.float64)
        out[full] /= np.diff(begins)[full, None]
    return out


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


@dataclass
class Example:
    """Feature numbers, their values, and the class's number."""

    features: np.ndarray
    values: np.ndarray
    label: int


def packed(features: list[np.ndarray], shares: list[np.ndarray]) -> list[pa.Array]:
    """Two binary columns of feature numbers and values, so that collecting them makes no Python object for each number."""
    return [pa.array([x.astype(kind).tobytes() for x in column], pa.binary()) for column, kind in ((features, np.int32), (shares, np.float32))]


def unpacked(row: Row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["features"], np.int32), np.frombuffer(row["shares"], np.float32)


def follow_the_leader(examples: list[Example], features: int, classes: int, epochs: int = 4, rate: float = 0.5,
                      l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights by follow-the-regularised-leader steps with elastic-net penalties."""
    z, n = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            x = examples[k]
            at_z, at_n = z[x.features], n[x.features]
            w = weights(at_z, at_n)
            slope = softmax(x.values @ w)
            slope[x.label] -= 1
            slope = x.values[:, None] * slope
            more = at_n + slope**2
            z[x.features] = at_z + slope - (np.sqrt(more) - np.sqrt(at_n)) / rate * w
            n[x.features] = more
    return weights(z, n)


def temperature(examples: list[Example], weights: np.ndarray) -> float:
    """The divisor of scores under which held-back examples are most likely."""
    if not examples:
        return 1.0
    scores = np.array([x.values @ weights[x.features] for x in examples])
    labels = np.array([x.label for x in examples])
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 20, 120), key=loss))
