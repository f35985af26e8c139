"""Very long words and texts that repeat one character. All texts are made up for the test."""

import numpy as np
import pyarrow as pa

from clickwise.llm import decontamination, language_model
from clickwise.llm.decontamination import Passages
from clickwise.llm.language_model import Lattice


def small_lattice() -> Lattice:
    """Single bytes and a few longer pieces, weighted by their place."""
    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ab", b"abc", b"ca", b"bcab"]
    hashes = []
    for piece in pieces:
        value = 0
        for byte in piece:
            value = (value * int(language_model._BASE) + byte + 1) % 2**64
        hashes.append(value)
    order = np.argsort(np.array(hashes, np.uint64))
    weights = np.arange(1.0, len(pieces) + 1)[order]
    return Lattice(np.array(hashes, np.uint64)[order], np.log(weights / weights.sum()), 4)


def test_long_words_score_like_short_ones(monkeypatch):
    lattice, spelled = small_lattice(), b"abcabcaAbX" + b"abca" * 20
    data, starts, ends = np.frombuffer(spelled, np.uint8), np.array([0, 0, 10]), np.array([10, len(spelled), 11])
    plain = lattice.words(data, starts, ends)
    uses = lattice.words(data, starts, ends, np.array([1.0, 2.0, 3.0]))
    monkeypatch.setattr(language_model, "LONG_WORD", 1)
    np.testing.assert_allclose(lattice.words(data, starts, ends), plain)
    np.testing.assert_allclose(lattice.words(data, starts, ends, np.array([1.0, 2.0, 3.0])), uses, atol=1e-12)


def test_word_of_many_bytes_has_a_score():
    data = np.frombuffer(b"abcx" * 50_000, np.uint8)
    assert -1e7 < lattice_score(data) < -1e5


def lattice_score(data: np.ndarray) -> float:
    return small_lattice().words(data, np.array([0]), np.array([len(data)]))[0]


def test_repeated_characters_are_counted_by_parts(monkeypatch):
    passages = Passages.build(pa.array([7, 8]), pa.array([" " * 60, "one line that no other text has, ever" + "-" * 30]))
    texts = pa.array(["a" + " " * 400, None, "", "so: one line that no other text has, ever" + "-" * 50, "-" * 300])
    whole = passages.find(texts)
    assert list(zip(*(x.tolist() for x in whole))) == [(0, 0, 0), (3, 1, 0)]
    monkeypatch.setattr(decontamination, "MOST_AT_ONCE", 97)
    for parts, all_at_once in zip(passages.find(texts), whole):
        np.testing.assert_array_equal(parts, all_at_once)
