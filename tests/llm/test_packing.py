"""Packing: every id in exactly one piece, gapless sequences, hardly any padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from civicgrid.llm import packing
from civicgrid.llm.packing import SequencePacker, WordEncoder, pack_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="no tokenizer files")


def check_sequences(pieces, length):
    """``pieces`` are (sequence, offset, size); returns how many tokens are padding."""
    filled = defaultdict(list)
    for sequence, offset, size in pieces:
        filled[sequence].append((offset, size))
    padding = 0
    for parts in filled.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at and size > 0
            at += size
        assert at <= length
        padding += 0 if at & (at - 1) == 0 else length - at
    return padding


@pytest.mark.parametrize("most", [3, 40, 64, 300])
def test_packer_keeps_every_token(most):
    rng = random.Random(most)
    packer, rows, docs = SequencePacker(64, 7), [], {}
    for doc in range(400):
        docs[doc] = np.array([rng.randrange(1 << 32) for _ in range(rng.randint(1, most))], "<u4").tobytes()
        rows += packer.add(doc, docs[doc])
    rows += packer.flush()
    joined = defaultdict(bytes)
    for doc, start, ids, *_ in sorted(rows):
        assert start * 4 == len(joined[doc])
        joined[doc] += ids
    assert joined == docs
    assert check_sequences([(s, o, len(i) // 4) for _, _, i, s, o in rows], 64) == 0
    assert min(r[3] for r in rows) == 7


def test_rule_takes_the_level_with_the_smallest_sum_of_squares():
    packer = SequencePacker(10, 0)
    open_levels = []
    for size in (3, 3, 3, 4, 1):
        rows = list(packer.add(0, b"\0\0\0\0" * size))
        open_levels.append([level for level, n in enumerate(packer.levels) for _ in range(n)])
    # Moving the one open sequence leaves the sum as it is and a new one adds to it; 9 + 1 fills one up.
    assert open_levels == [[3], [6], [9], [4, 9], [4]]
    assert [len(r[2]) // 4 for r in rows] == [3, 3, 3, 1]


@needs_tokenizer
def test_word_by_word_encoding_is_the_tokenizers_own():
    texts = [
        "Hello, World's  end of time ÀÉ é ́x <|endoftext|>a b", "ΟΔΟΣ ΣΑΣ. I'll we've 123 45 \t\n x\x1cy \x85z", "", "   ", "日本語 текст 🙂🙂 ​ a　b",
        "the " * 5000,
    ]
    whole = Tokenizer.from_file(PATH)
    texts += ["End. END!! end,.; x's. ça? 12. a.b c|. <|endoftext|>. don't!", "Σ. ΟΣ! e\u0301. \u0301! ﬁn. İ."]
    for text, ids in zip(texts, WordEncoder(PATH).encode(pa.array(texts))):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_words_met_often_are_encoded_once(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 8)
    encoder, whole, seen = WordEncoder(PATH), Tokenizer.from_file(PATH), []

    class Recorded:
        def encode_batch_fast(self, texts, **options):
            seen.extend(w for text in texts for w in text.split())
            return whole.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recorded()
    for turn in range(40):
        text = f"Often, läßt слово {'abcdefgh'[turn % 8] * (turn + 1)} {turn}.5"
        (ids,) = encoder.encode(pa.array([text]))
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
    assert [seen.count(w) for w in ("often", "läßt", "слово")] == [1, 1, 1]
    assert len(encoder.known) < 8 + 5


def test_tokenizer_without_marks_at_word_ends(tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "one": 1, "two": 2, ".": 3}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "words.json"))
    ids = WordEncoder(str(tmp_path / "words.json")).encode(pa.array(["two one. three", None, "one"]))
    assert [i.tolist() for i in ids] == [[2, 1, 3, 0], [], [1]]


@needs_tokenizer
def test_table_of_pieces(spark):
    rng = random.Random(5)
    texts = [None, "", *(" ".join(rng.choices(["one", "two", "three"], k=rng.choice((1, 50, 900, 5000)))) for _ in range(80))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(2, texts[2], "again"), (None, "null id", "x")], "doc_id long, text string, length string")
    got = pack_documents(docs, PATH).toPandas()
    assert check_sequences(zip(got.sequence_id, got.offset, got.length), 2048) == 0
    whole = Tokenizer.from_file(PATH)
    for doc, text in enumerate(texts):
        rows = got[got.doc_id == doc].sort_values("start")
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        if doc != 2:
            assert b"".join(rows.ids) == ids.tobytes()
        assert (rows.doc_tokens == len(ids)).all()
        assert [zlib.crc32(i) for i in rows.ids] == list(rows.ids_crc32)
    assert got.length.sum() == sum(got.drop_duplicates("doc_id").doc_tokens) + got[got.doc_id == 2].doc_tokens.iloc[0]
    assert pack_documents(docs.limit(0), PATH).count() == 0
