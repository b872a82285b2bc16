"""Operators on texts against brute-force versions, on small rows with odd ones among them."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from billforge.llm import (
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sentencepiece_text,
)
from billforge.llm.suffix_array import maximal_repeats

SCHEMA = "doc_id long, text string, size int, first int, places string"  # clashes with names used inside


def made_up(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base, passage = made_up(1, 120), made_up(2, 40)
    found = {
        0: base, 1: base, 2: base + " end", 3: None, 4: "", 5: " \n\t", 6: "one", 7: "one", 8: made_up(3, 60) + passage,
        9: passage + made_up(4, 60), 10: passage * 3, 11: "é漢🙂" * 90, 12: "x" + "é漢🙂" * 90, 13: made_up(5, 30_000),
        14: "a b c d e f g h " * 40, 15: "line one\nline one\n\nline two | # $\nline one", 16: made_up(6, 50),
    }
    words = base.split()
    for i in range(20, 60):  # near copies of each other, not all similar enough to all
        copy = list(words)
        for at in random.Random(i).sample(range(len(copy)), 2):
            copy[at] = f"changed{i}"
        found[i] = " ".join(copy)
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2, "x") for i, t in texts.items()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_classes(docs, texts, empty):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: root(i) for i in sets}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if root(i) == i} and kept.columns == docs.columns
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_sketches_estimate_weighted_similarity():
    element = np.arange(1, 401, dtype=np.uint64)
    one, two = np.full(400, 1.5), np.where(np.arange(400) < 200, 1.5, 0.5)
    owner = np.repeat([0, 1], 400)
    sketch = near_duplicates.dart_sketches(owner, np.tile(element, 2), np.concatenate((one, two)), 3, 2000)
    expected = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((sketch[0] == sketch[1]).mean() - expected) < 0.04
    assert (sketch[2] == 0).all()


def repeats_removed(texts):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(data[s : s + 100])
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        out[i] = (len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone]))
    return out


def test_repeated_passages(docs, texts, empty, monkeypatch):
    rows = repeated_passages.remove_repeated_passages(docs).collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in rows}
    expected = repeats_removed(texts)
    assert found == expected
    stripped = {r.doc_id: r.text for r in repeated_passages.strip_repeated_passages(docs).collect()}
    assert stripped == {
        i: expected[i][3].decode(errors="ignore") if expected[i][1] else texts[i] for i in texts
    }
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    again = repeated_passages.remove_repeated_passages(docs.where("doc_id = 0").union(docs.where("doc_id = 0")))
    assert [r.n_removed for r in again.collect()] == [0, 0]


def test_passage_of_very_many_documents(spark, docs, texts, monkeypatch):
    compared, limit = repeated_passages._compared, 20_000

    def bounded(batches):
        size = Counter()

        def counted():
            for batch in batches:
                for anchor, part in zip(batch["anchor"].to_pylist(), batch["bytes"].to_pylist(), strict=True):
                    size[anchor] += len(part)
                    assert size[anchor] <= limit, "one anchor fills an array"
                yield batch

        yield from compared(counted())

    monkeypatch.setattr(repeated_passages, "_compared", bounded)
    monkeypatch.setattr(repeated_passages, "ARRAY_BYTES", limit)
    passage = made_up(7, 40)
    many = {i: made_up(1000 + i, 20) + passage + made_up(5000 + i, 20) for i in range(800)}
    rows = spark.createDataFrame(list(many.items()), "doc_id long, text string").repartition(8)
    result = lambda table: {
        r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept))
        for r in repeated_passages.remove_repeated_passages(table).collect()
    }
    assert result(rows) == repeats_removed(many)
    monkeypatch.setattr(repeated_passages, "ARRAY_BYTES", 0)  # all strings by hash
    assert result(docs) == repeats_removed(texts)


def test_maximal_repeats():
    data = np.frombuffer(b"xabcdabcd" + b"abcdy" + b"zabcd", np.uint8)
    ends = np.repeat([9, 14, 19], [9, 5, 5])
    found = {(n, *sorted(places.tolist())) for n, places in maximal_repeats(data, ends, 3)}
    assert found == {(4, 1, 5, 9, 15)}


def test_statistics_and_rules(spark, docs, texts, empty):
    found = {r.doc_id: r for r in quality_rules.text_statistics(docs).collect()}
    for i, text in texts.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        twice = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)
        )
    junk = [(i, made_up(i, 60).replace(" ", "%% " if i % 4 == 0 else " ")) for i in range(100, 400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in junk] + [(100, None)], "doc_id long, quality int")
    judged = quality_rules.judge_documents(spark.createDataFrame(junk, "doc_id long, text string"), labels)
    assert all(r.kept == (r.doc_id % 4 > 0) for r in judged.collect())
    assert quality_rules.judge_documents(empty, labels).count() == 0
    assert quality_rules.select_documents(docs, labels.limit(0)).columns == docs.columns


def test_grades_on_held_out_documents(spark, empty):
    # made-up insults mark one grade, symbols another
    def text(i):
        words = made_up(i, 40).split()
        if i % 3 == 0:
            words[i % 40] = "zzinsult" + "abc"[i % 2]
        return " ".join(w + "%%" * (i % 3 == 1) for w in words)

    rows = spark.createDataFrame([(i, text(i)) for i in range(900)] + [(-1, None), (-2, "")], "doc_id long, text string")
    grades = spark.createDataFrame([(i, i % 3) for i in range(600)] + [(5, None)], "doc_id long, grade int")
    model = quality_classifier.train(rows, grades, levels=3)
    found = {r.doc_id: r for r in quality_classifier.score(rows, model).collect()}
    right = [(found[i].top_probability >= 0.5) == (i % 3 == 2) for i in range(600, 900)]
    assert np.mean(right) > 0.95 and found[-1].expected_grade == found[-2].expected_grade
    kept = {r.doc_id for r in quality_classifier.select_documents(rows, model).collect()}
    assert kept == {i for i, r in found.items() if r.top_probability >= 0.5}
    untrained = quality_classifier.train(empty, grades.limit(0), levels=3)
    assert quality_classifier.score(empty, untrained).count() == 0


def test_packing(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(docs, path), partition_pieces=30).collect()
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.piece for r in pieces] == list(range(len(pieces))) and all(r.length == 1024 for r in pieces[1:])
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        assert sum(n for _, n in places) <= 1024
    sizes = np.array([r.length for r in rows])
    assert packing.fewest_bins(sizes, 1024) <= len(by_sequence) <= packing.fewest_bins(sizes, 1024) + 2
    assert packing.packed_documents(empty, path).count() == 0


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(3)
    for _ in range(200):
        sizes = rng.integers(1, 101, rng.integers(1, 60))
        bins, offset, free = packing.best_fit_decreasing(sizes, 100)
        assert packing.fewest_bins(sizes, 100) <= len(free) and (free >= 0).all()
    assert packing.fewest_bins(np.array([60] * 5), 100) == 5
    assert packing.fewest_bins(np.array([34] * 7), 100) == 4


def test_sentencepiece(docs, texts, empty):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sentencepiece_text.encode_texts(docs, path, verify=True)
    for r in encoded.collect():
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == reference.encode(texts[r.doc_id] or "")
    decoded = {r.doc_id: r.text for r in sentencepiece_text.decode_texts(encoded, path).collect()}
    assert decoded == {i: t or "" for i, t in texts.items()}
    assert sentencepiece_text.encode_texts(empty, path).count() == 0


def test_every_word_is_verified():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for text, wrong in (("river", "▁river"), ("stone", "▁stone"), ("x\nriver", "river")):
        encoder = sentencepiece_text.SentencePieceText(path, verify=True)
        right = encoder._words
        encoder._words = lambda words: [x * (1 + (w == wrong)) for w, x in zip(words, right(words), strict=True)]
        with pytest.raises(ValueError, match="ids differ"):
            encoder.encode([text])


def test_pieces_are_decoded_again(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.text_sha256 for r in sentencepiece_text.document_pieces(spark, str(tmp_path)).collect()}
    assert found == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}


def test_digest_names_what_is_left(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for r in repeated_passages.passage_digest(spark, str(tmp_path)).where("doc_id IN (1, 3)").collect():
        assert r.kept_sha256 == hashlib.sha256(b"").hexdigest()
