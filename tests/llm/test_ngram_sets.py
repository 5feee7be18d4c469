"""Sets of word n-grams."""

from __future__ import annotations

import numpy as np

from recordgate.llm.similar_sets import ngrams


def test_ngrams_are_sorted_and_distinct():
    words = "a b c d a b c d a b c d e".split()
    found = ngrams(" ".join(words))
    assert len(found) == len({tuple(words[i : i + 4]) for i in range(len(words) - 3)})
    assert np.array_equal(found, np.unique(found))
    assert np.array_equal(found, ngrams("A  B\tc d\n" + " ".join(words[4:])))
    assert [len(ngrams(text)) for text in (None, "", " \n", "a", "a a a a a")] == [0, 0, 0, 1, 1]
