"""Small hand-made models of both kinds against the sentencepiece library."""

import struct

import pytest
import sentencepiece

from billforge.llm.sentencepiece_text import BPE, UNIGRAM, SentencePieceText


def field(number, value):
    if isinstance(value, int):
        return bytes([number << 3 & 127 | 128, number << 3 >> 7, value]) if number > 15 else bytes([number << 3, value])
    kind = 5 if isinstance(value, float) else 2
    return bytes([number << 3 | kind]) + (struct.pack("<f", value) if kind == 5 else bytes([len(value)]) + value)


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize("fallback", [False, True])
def test_ids_equal_the_library(tmp_path, kind, fallback):
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256) if fallback]
    words = ["▁a", "ab", "▁ab", "c", "a", "b", "▁", "s", "<", ">"]
    pieces += [(w, -1.0 - i, 1) for i, w in enumerate(words)]
    content = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, k)) for p, s, k in pieces)
    content += field(2, field(3, kind) + field(35, int(fallback))) + field(3, field(1, b"identity") + field(3, 1) + field(4, 1))
    path = tmp_path / "small.model"
    path.write_bytes(content)
    theirs = sentencepiece.SentencePieceProcessor(model_file=str(path))
    mine = SentencePieceText(str(path))
    for text in ["ab abc  a", "a\nb", "\n", "a x\ny é", "", "<s> a", "zz\n\nab"]:  # made up to hold unknown and control text
        assert memoryview(mine.encode([text])[0]).cast("I").tolist() == theirs.encode(text), text
