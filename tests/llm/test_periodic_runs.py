"""Runs of repeated words against a search that tries every start and period."""

import random

import numpy as np
import pytest

from billforge.llm.periodic_runs import LEAST, TIMES, find_runs, periodic_runs, run_digest


def every_run(words):
    """Extend each period as far as it goes from each place, and keep the smallest period of a stretch."""
    found = {}
    for p in range(1, len(words) // TIMES + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(LEAST, TIMES * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 8])
def test_runs_equal_a_search_of_all_places(letters):
    draw = random.Random(letters)
    for _ in range(400):
        words = [draw.randrange(letters) for _ in range(draw.randrange(60))]
        if draw.random() < 0.7 and words:
            unit = words[: draw.randrange(1, 9)]
            words = words[: draw.randrange(len(words))] + unit * draw.randrange(3, 9) + words
        numbers = np.unique(np.array(words, np.int64), return_inverse=True)[1]
        assert find_runs(numbers) == every_run(words), words


def test_a_long_text_of_one_word_is_one_run():
    assert find_runs(np.zeros(200_000, np.int32)) == [(0, 200_000, 1)]


def test_texts_lose_all_but_the_first_period(spark):
    rows = [(1, "x  a b a b\na b a b a y", "c"), (2, None, "c"), (3, "", None), (4, "é é\té é é é", "c"), (4, "é é\té é é é", "c"), (None, "a\u00a0a a a", "c")]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()))
    assert got == [
        (0, 3, [], "a\u00a0a a a"), (1, 11, [(1, 9, 2)], "x a b y"), (2, 0, [], ""), (3, 0, [], ""),
        (4, 6, [(0, 6, 1)], "é"), (4, 6, [(0, 6, 1)], "é"),
    ]
    digest = {r.doc_id: r for r in run_digest(found).collect()}
    assert (digest[1].n_runs, digest[1].start, digest[1].length, digest[1].period, digest[1].exponent_milli) == (1, 1, 9, 2, 4500)
    assert digest[2].start is None and digest[2].runs_sha256 == digest[3].collapsed_sha256
    assert run_digest(found.limit(0)).count() == 0
