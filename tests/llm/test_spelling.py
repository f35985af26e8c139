"""Near words against a comparison of all pairs, and the forms that follow from them."""

import random
from collections import Counter

import pytest

from clickwise.llm import spelling
from clickwise.llm.spelling import follow, group_spellings, near_words, words_of


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def edited(rng: random.Random, word: str) -> str:
    k, letter = rng.randrange(len(word) + 1), rng.choice("abcdeé")
    return word[:k] + rng.choice([letter + word[k:], word[k + 1:], letter + word[k + 1:]])


@pytest.fixture(scope="module")
def vocabulary():
    """Invented words of few letters, so that grams are frequent, with edits of them and some very long ones."""
    rng = random.Random(11)
    base = ["".join(rng.choice("abcde") for _ in range(rng.randint(7, 12))) for _ in range(700)]
    base += ["pre" + w + "ation" for w in base[:150]] + ["a" * n for n in range(7, 12)]
    base += ["".join(rng.choice("abcdé") for _ in range(n)) for n in (49, 50, 51, 52, 53, 400, 3000)]
    return sorted({w for w in base + [edited(rng, w) for w in base for _ in range(2)] if len(w) >= 7})


@pytest.mark.parametrize("frequent", [5, 64])
def test_near_words_are_those_of_all_pairs(spark, scratch, monkeypatch, vocabulary, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    words = spark.createDataFrame([(w, k) for k, w in enumerate(vocabulary)], "word string, n long")
    found = [(r.word, r.other) for r in near_words(words, scratch).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in vocabulary for b in vocabulary if one_edit(a, b)}


def test_forms_and_roots(spark):
    counts = {"separate": 500, "seperate": 40, "seperrate": 3, "separat": 2, "another": 30, "anothér": 3, "anothex": 4, "onceonly": 1, "short": 90, "letters": 20, "lettern": 20, "letterx": 2}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")] * 5
    found = {r.word: tuple(r[1:]) for r in group_spellings(spark.createDataFrame(rows, "word string, n string")).collect()}
    assert found == {
        "separate": (None, "separate", 500, 2, None), "seperate": ("separate", "separate", 40, 2, 500), "seperrate": ("seperate", "separate", 3, 1, 40),
        "separat": ("separate", "separate", 2, 1, 500), "another": (None, "another", 30, 2, None), "anothér": ("another", "another", 3, 1, 30),
        "anothex": (None, "anothex", 4, 1, None), "letters": (None, "letters", 20, 2, None), "lettern": (None, "lettern", 20, 2, None),
        "letterx": ("lettern", "lettern", 2, 2, 20)}


def test_long_chains_of_forms_end(spark, scratch):
    forms = spark.createDataFrame([(str(k), str(k + 1)) for k in range(9)], "word string, form string")
    assert {r.word: r.root for r in follow(forms, scratch).collect()} == {str(k): "9" for k in range(9)}


def test_words_are_whole_runs_of_latin_letters(spark):
    texts = [None, "", "Große ÄPFELchen, Straßen-bahn x_variable1 ΑΒΓΔΕΖΗΘ short\tlettersÿ÷lettersĀabcdefg", "word " * 3]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert Counter(r.word for r in words_of(rows).collect()) == Counter(["Äpfelchen", "straßen", "variable", "lettersÿ÷letters", "abcdefg"])
    assert group_spellings(words_of(rows.where("false"))).collect() == []
