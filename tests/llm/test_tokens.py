"""Token files, token counts and SentencePiece ids against the tokenizers' own results."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from terrace.llm.byte_level import WordCache
from terrace.llm.sentencepiece_trie import PieceTrie, decoded, encoded, with_piece_ids
from terrace.llm.tables import tokenizer_file
from terrace.llm.token_counts import count_tokens
from terrace.llm.token_files import decode_block, encode_block, pack, read_token_files, unpack, write_token_files

BYTE_LEVEL, PIECES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
FRAGMENTS = [" ", "  ", "\n", "\n\n", "\t", "a", "Bc", "'s", "é", "12", "!?", ",", ".", "<|endoftext|>", "\0", "\x1c", "\x85", "　", "漢", "\U0001f44d", "▁", "\r\n", "ing", " the", ">\r"]


def made_up_texts(n: int) -> list[str]:
    chance = random.Random(5)
    return ["".join(chance.choices(FRAGMENTS, k=chance.randint(0, 12))) for _ in range(n)]


def test_packed_integers_come_back():
    chance = np.random.default_rng(1)
    for bits in (1, 5, 16, 17, 31, 60):
        for n in (0, 1, 59, 500):
            values = chance.integers(0, 1 << bits, n, dtype=np.uint64) >> chance.integers(0, bits, n).astype(np.uint64)
            assert (unpack(pack(values), n) == values).all()
    with pytest.raises(ValueError):
        pack(np.array([1 << 60], np.uint64))


def test_a_block_keeps_ids_and_never_holds_the_end_mark():
    ids = [np.array(x, "<u4").tobytes() for x in ([], [2**32 - 1] * 9, [1, 2, 3])]
    block = encode_block([None, -1, 2**62], ids, 7, 1000)
    file, before, doc_ids, lengths, values = decode_block(block)
    assert (file, before, doc_ids, lengths.tolist()) == (7, 1000, [None, -1, 2**62], [0, 9, 3])
    assert values.tobytes() == b"".join(ids) and b"\xff" * 8 not in block


def test_word_cache_equals_the_tokenizer():
    tokenizer, words = Tokenizer.from_file(BYTE_LEVEL), WordCache(BYTE_LEVEL, len, limit=50)
    for text in made_up_texts(3000):
        assert sum(words.values(text)) - words.line_break == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_token_files_and_counts(spark, odd_docs, no_docs, tmp_path):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    write_token_files(odd_docs, str(tmp_path / "ids"), BYTE_LEVEL, end_id=2)
    found = sorted((r.doc_id is not None, r.doc_id, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, str(tmp_path / "ids")).collect())
    expected = []
    for row in odd_docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        sums = zlib.crc32(np.array([*ids, 2], "<u4"))
        expected.append((row.doc_id is not None, row.doc_id, len(ids) + 1, sums))
    assert found == sorted(expected)
    counted = count_tokens(odd_docs, BYTE_LEVEL, count_col="score")
    assert counted.columns == odd_docs.columns
    assert sorted(r.score + 1 for r in counted.collect()) == sorted(n for _, _, n, _ in expected)
    write_token_files(no_docs, str(tmp_path / "none"), BYTE_LEVEL, end_id=2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == count_tokens(no_docs, BYTE_LEVEL).count() == 0


def test_trie_pieces_equal_the_library():
    library, trie = SentencePieceProcessor(model_file=PIECES), PieceTrie(PIECES, limit=100)
    texts = made_up_texts(3000)
    for at in range(0, len(texts), 500):
        for text, ids in zip(texts[at : at + 500], trie.encode(texts[at : at + 500]), strict=True):
            ids = np.frombuffer(ids, "<i4").tolist()
            assert ids == library.encode(text) and trie.decode(ids) == library.decode(ids), repr(text)


def test_neighbouring_pieces_are_judged_without_merging_their_joint_text():
    trie, merged = PieceTrie(PIECES), []
    merge = trie._merged
    trie._merged = lambda text: merged.append(text) or merge(text)
    trie.encode(made_up_texts(50))
    assert merged and all(text in trie._ids or len(text) == 1 for text in merged)
    chance, pieces = random.Random(5), sorted(piece for piece in trie._ids if len(piece) < 5)
    pairs = [(chance.choice(pieces), chance.choice(pieces)) for _ in range(5_000)]
    pairs += [(piece[:at], piece[at:]) for piece in pieces[:2_000] for at in range(1, len(piece)) if {piece[:at], piece[at:]} <= trie._ids.keys()]
    assert [trie._follows(*pair) for pair in pairs] == [merge("".join(pair)) == [*pair] for pair in pairs]


def test_piece_ids_round_trip(odd_docs, no_docs):
    rows = odd_docs.select("text", encoded(odd_docs.text, PIECES).alias("ids")).select("*", decoded(encoded(odd_docs.text, PIECES), PIECES).alias("back")).collect()
    assert all(row.back == (row.text or "") for row in rows)
    assert with_piece_ids(odd_docs, PIECES).columns == odd_docs.columns
    assert with_piece_ids(no_docs, PIECES).count() == 0
