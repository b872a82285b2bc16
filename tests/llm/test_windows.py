"""Texts are taken in groups and windows of bounded size, and nothing is lost or changed by it."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from billforge.llm import quality_classifier, repeated_passages, textbatch


@pytest.mark.parametrize("window", [1, 150, 1000])
def test_every_string_starts_in_one_window(monkeypatch, window):
    monkeypatch.setattr(repeated_passages, "WINDOW", window)
    draw = random.Random(window)
    texts = [None, "", "x" * 99, "y" * 100, *("".join(draw.choices("abc", k=draw.randrange(1500))) for _ in range(12))]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    got, size = Counter(), 0
    for ids, begin, data, offsets in repeated_passages._windows(iter([batch])):
        size = max(size, len(data))
        for i, doc in enumerate(ids):
            part = data[offsets[i] : offsets[i + 1]].tobytes()
            got.update((int(doc), int(begin[i]) + a, part[a : a + 100]) for a in range(len(part) - 99))
    want = Counter((i, a, t[a : a + 100].encode()) for i, t in enumerate(texts) if t for a in range(len(t) - 99))
    assert got == want and size <= 2 * window + 200


def test_features_come_from_small_groups_of_texts():
    draw = random.Random(1)
    texts = [None, "", *(" ".join(draw.choices(["ab", "cdefgh", "#x", "y"], k=draw.randrange(9000))) for _ in range(60))]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["doc_id", "text"])

    def features(size):
        found, largest = [], 0
        for ids, data, offsets in textbatch.texts(iter([batch]), size):
            owner, feature, value = quality_classifier.text_features(data, offsets)
            found += zip(ids[owner].tolist(), feature.tolist(), value.tolist(), strict=True)
            largest = max(largest, len(data))
        return found, largest

    whole, small = features(1 << 30), features(quality_classifier.GROUP_BYTES)
    assert small[0] == whole[0] and small[1] <= 1 << 17 < whole[1]
