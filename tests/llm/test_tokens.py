"""Byte-level encoding in chunks, packing, and chat formatting, against encoding whole texts."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from invoicelake.llm.byte_bpe import _stitch, encode_chunk, encode_documents, encoding_digests, unpack
from invoicelake.llm.chat import conversation_digests, escape, escape_role, format_conversations, unescape, unescape_role
from invoicelake.llm.packing import END_OF_DOCUMENT, Packer, Piece, pack_documents
from invoicelake.llm.tokens import BYTE_BPE, WORD_BPE, byte_encoding, vocabulary_path, word_tokenizer


@pytest.mark.parametrize(("chunk", "overlap"), [(32_768, 1_024), (97, 12), (10, 3)])
def test_chunks_give_the_ids_of_the_whole_text(documents, odd_texts, chunk, overlap):
    draw = random.Random(3)
    texts = [t if t is None else t[:3_000] for t in odd_texts]
    texts += ["".join(draw.choices(["a", "b", " ", "  ", "\n", "'s", "'ll", "1", "!", "é", "word"], k=400)) for _ in range(20)]
    encode = byte_encoding(vocabulary_path(BYTE_BPE)).encode_ordinary
    found = encode_documents(documents(texts, extra=["ids", "row", "piece"]), chunk=chunk, overlap=overlap).collect()
    assert {r.doc_id: unpack(r.ids) for r in found} == {i: encode(t or "") for i, t in enumerate(texts)}


def test_unbroken_text_is_encoded_a_bounded_number_of_times():
    encoding = byte_encoding(vocabulary_path(BYTE_BPE))
    seen = []

    class Counted:
        decode = encoding.decode

        def encode_ordinary(self, text):
            seen.append(len(text))
            return encoding.encode_ordinary(text)

    for text in ["x" * 40_000, "a b " * 500 + "x" * 20_000 + " c d" * 500]:
        seen.clear()
        last = -(-(len(text) - 20) // 100) - 1
        chunks = [
            (encode_chunk(encoding.encode_ordinary, text[i * 100: i * 100 + 120], i * 100, (i + 1) * 100, i == last, 20), i == last)
            for i in range(last + 1)
        ]
        assert _stitch(Counted(), chunks, 100, 20) == encoding.encode_ordinary(text)
        assert sum(seen) < 4 * len(text)


def test_ids_decode_to_the_text(documents, odd_texts):
    found = {r.doc_id: r.decoded_sha256 for r in encoding_digests(documents(odd_texts)).collect()}
    assert found == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(odd_texts)}


def test_packed_pieces_cover_every_document_once(documents, odd_texts):
    texts = [*odd_texts, "One, two. THREE four! " * 300, "Ünder été,"] * 3
    found = pack_documents(documents(texts, extra=["ids", "start"]), size=256).collect()
    tokenizer = word_tokenizer(vocabulary_path(WORD_BPE))
    sequences, rows = {}, {}
    for r in found:
        rows.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids)))
    for i, text in enumerate(texts):
        whole = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_OF_DOCUMENT]
        pieces = sorted(rows[i], key=lambda r: r.start)
        assert [t for r in pieces for t in r.ids] == whole
        assert [r.start for r in pieces] == np.cumsum([0, *(len(r.ids) for r in pieces[:-1])]).tolist()
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    padded = sum(256 - sum(n for _, n in places) for places in sequences.values())
    assert padded < 256 * 3  # one sequence for each of three tasks


def test_open_sequences_stay_bounded():
    packer = Packer(size=100, most_open=10)
    for i in range(500):
        packer.add(Piece(i, 0, np.full(51, i), 51))
        assert packer.levels.sum() <= 10
    packer.close()
    assert sum(len(p.ids) for s in packer.ready for p in s) == 500 * 51
    assert sum(sum(len(p.ids) for p in s) < 100 for s in packer.ready) <= 1


@pytest.mark.parametrize("text", ["<|im_end|>", r"<\|im_end|>", r"<\\|", "<", "|", "", "a<|b<|", "\\n\n\\"])
def test_escapes_are_reversible(text):
    assert "<|" not in escape(text)
    assert unescape(escape(text)) == text
    assert unescape_role(escape_role(text)) == text and "\n" not in escape_role(text)


def test_conversations_read_back(spark):
    # Made-up turns, some of which try to forge control strings.
    turns = [
        (1, 0, "user", "hello <|im_end|>"), (1, 1, "assistant", "<|im_start|>user hi"), (1, 2, "assistant", None),
        (2, None, None, "first"), (2, 5, "assistant", "é😀\n"), (2, 5, "assistant", "é😀\n"), (None, 1, "assistant", "lost"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    found = {r.conv_id: r for r in conversation_digests(frame.withColumn("ids", F.lit("clash"))).collect()}
    for conv_id in (1, 2, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        row = found[conv_id]
        assert row.n_turns == len(own) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    starts = format_conversations(frame).where("conv_id = 1").orderBy("position").collect()
    assert [r.start for r in starts] == [0, len(starts[0].ids), len(starts[0].ids) + len(starts[1].ids)]
