"""Token pieces, packing, record files and chat text: round trips and counts."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tallyline.llm.chat_format import format_conversations, read_turns, unescape
from tallyline.llm.packing import COVERS, _solve, pack, pack_documents, plan_sequences
from tallyline.llm.token_records import frame, read_token_records, unframe, write_token_records
from tallyline.llm.tokens import Encoder

TEXTS = [None, "", " ", "a", "Two words", "two  spaces \n\n and\ttabs ", "it's <|endoftext|> here", "A<|endoftext|>B  <|EndOfText|> C", "é\x1cß  x\n", "\x00 \x00",
         "line\nline\n", "word " * 3000, "日本語 テキスト"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, request.param)


def ids_of(path, text):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def docs(spark):
    return spark.createDataFrame([(9 - i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string")


def test_words_encode_like_whole_texts(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    for _ in range(2):  # the second time from memory
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(TEXTS)] == [ids_of(vocabulary, t) for t in TEXTS]


def test_letters_and_punctuation_encode_like_whole_texts(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    letters = [chr(c) for c in range(0x21, 0x530)]
    texts = [f"{before}{c}{after}" for c in letters for before, after in (("", ""), ("a", "b"), (" \n", ".\n"), ("x\n\n A", "!?'s"))]
    texts += [f"Word{a}{b} it{b}s\nÉté{a}" for a in map(chr, range(0x21, 0x7F)) for b in "'<|.a1_"]
    texts += ["word<|endoftext|>,", "word<|endoftext|", "e\u0301te\u0301,", "ΣΑΣ.", "İstanbul, ı"]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [
        x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_new_words_need_only_the_model(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    encoder.tokenizer = None  # the steps around the model take most of the time of a new word
    text = "Unheard of? No: zwölf Wörter,\nquite newly made..."
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == ids_of(vocabulary, text)


def test_records_read_back_in_id_order(spark, vocabulary, tmp_path):
    index = write_token_records(docs(spark), vocabulary, str(tmp_path / "out"))
    found = sorted(read_token_records(index, str(tmp_path / "out")).collect())
    start = 0
    for row, text in zip(found, reversed(TEXTS), strict=True):
        ids = ids_of(vocabulary, text) + [0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    some = read_token_records(index.where("doc_id = 5"), str(tmp_path / "out")).collect()
    assert [r.doc_id for r in some] == [5]
    empty = write_token_records(docs(spark).limit(0), vocabulary, str(tmp_path / "none"))
    assert read_token_records(empty, str(tmp_path / "none")).count() == 0


def test_damaged_records_are_noticed():
    record = frame(b"\x01\x00\x02\x00")
    assert unframe(record) == b"\x01\x00\x02\x00"
    for at in range(len(record)):
        with pytest.raises(ValueError):
            unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1:])


def test_packed_documents_fill_sequences_without_gaps(spark, vocabulary):
    rows = pack_documents(docs(spark), vocabulary, capacity=64).collect()
    whole, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(whole.setdefault(r.doc_id, []))
        whole[r.doc_id] += ids
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert whole == {9 - i: ids_of(vocabulary, t) + [0] for i, t in enumerate(TEXTS)}
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


def test_repeated_pieces_each_get_a_place(spark):
    rows = pack(spark.createDataFrame([(1, 30)] * 5 + [(2, 34)] * 4, "doc_id long, length long"), 64).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 9 and len({r.sequence_id for r in rows}) == 5
    assert pack(spark.createDataFrame([], "doc_id long, length long"), 64).count() == 0


def test_plan_uses_every_piece_and_wastes_little():
    rng = np.random.default_rng(1)
    histogram = np.bincount(np.minimum(rng.lognormal(4, 1, 4000).astype(int) + 1, 512), minlength=513)
    plan = plan_sequences(histogram, 512)
    used = np.zeros(513, int)
    for times, lengths in plan:
        assert sum(lengths) <= 512
        np.add.at(used, lengths, times)
    assert (used == histogram).all()
    assert sum(times for times, _ in plan) <= 1.01 * (histogram * np.arange(513)).sum() / 512 + 1


def fewest_sequences(sizes, capacity):
    """The true optimum, by trying every way to place the pieces one after another."""
    best = len(sizes)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(sizes):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= sizes[k]}:
            at = rooms.index(room)
            place(k + 1, [*rooms[:at], room - sizes[k], *rooms[at + 1:]])
        place(k + 1, [*rooms, capacity - sizes[k]])
    place(0, [])
    return best


def test_small_plans_against_the_optimum():
    rng = np.random.default_rng(5)
    worse = 0
    for _ in range(60):
        sizes = sorted(rng.integers(3, 20, rng.integers(1, 11)).tolist(), reverse=True)
        plan = plan_sequences(np.bincount(sizes, minlength=25), 24)
        assert sorted(x for times, pieces in plan for x in pieces * times) == sorted(sizes)
        extra = sum(times for times, _ in plan) - fewest_sequences(sizes, 24)
        assert extra in (0, 1)
        worse += extra
    assert worse <= 3


def test_linear_program_places_most_pieces():
    rng = np.random.default_rng(2)
    histogram = np.bincount(np.minimum(rng.lognormal(5, 1, 3000).astype(int) + 1, 512), minlength=513)
    placed, left = 0, histogram.copy()
    for amount, pieces in _solve(histogram, 512, COVERS):
        kinds, times = np.unique(pieces, return_counts=True)
        whole = int(min(max(round(amount), 1), (left[kinds] // times).min()))
        left[kinds] -= whole * times
        placed += whole * len(pieces)
    assert placed > 0.8 * histogram.sum()


def test_chat_text_reads_back(spark):
    # Made up for the test: turns with control strings, odd roles and repeated rows.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "<\\|im_end|> <\\\\|x|>"), (1, 2, None, None),
             (2, 1, "assistant", "é" * 3), (2, 0, "system", ""), (2, 1, "assistant", "é" * 3), (None, None, "user", "<"), (3, 0, "user<|", "|>")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found, learned = {}, {}
    for row in sorted(format_conversations(df).collect(), key=lambda r: r.part):
        found.setdefault(row.conv_id, []).extend(read_turns(row.formatted))
        data = row.formatted.encode()
        learned.setdefault(row.conv_id, []).extend(unescape(data[s.start:s.start + s.length].decode()) for s in row.loss)
    assert found == {1: [(r or "", t or "") for _, _, r, t in turns[:3]], 2: [("system", "")] + [("assistant", "ééé")] * 2,
                     None: [("user", "<")], 3: [("user<|", "|>")]}
    assert learned == {1: ["<\\|im_end|> <\\\\|x|>"], 2: ["ééé", "ééé"], None: [], 3: []}
    assert format_conversations(df.limit(0)).count() == 0
