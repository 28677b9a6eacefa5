"""The piece encoder against the SentencePiece library, which reads the same model."""

import os
import random
from functools import lru_cache

import numpy as np
import pytest
import sentencepiece

from tidemark.llm.merges import Memo
from tidemark.llm.pieces import MODEL_FILE, Normaliser, Pieces, character_map, encode_and_decode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
# Made-up texts: scripts without spaces, control strings, runs of spaces and signs that stand for spaces.
PARTS = ["a", "b", " ", "\n", "é", "🙂", "the", "▁", "\t", "1", "漢", "ing", "½", "ﬁ", "<s>", "Å"]
RANDOM = random.Random(5)
TEXTS = ["", " ", "   a  b ", "▁x ▁▁", "a\r\nb", "<unk> <0x41>", "\x00a", "a" * 3000] + [
    "".join(RANDOM.choices(PARTS, k=RANDOM.randint(1, 50))) for _ in range(400)]


read_map = lru_cache(character_map)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def coder():
    with open(MODEL, "rb") as file:
        return Pieces(file.read())


def test_ids_and_places_equal_the_library(library, coder):
    for text in TEXTS:
        ids, ends = coder.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True), text
        places = [piece.end for piece in library.encode(text, return_type="proto").pieces]
        assert ends.tolist() == [0, *places, len(text.encode())], text


def test_any_ids_decode_as_in_the_library(library, coder):
    for _ in range(2000):
        ids = [RANDOM.choice([0, 1, 2, RANDOM.randint(3, 258), RANDOM.randint(3, 258), RANDOM.randint(259, 31999)]) for _ in range(RANDOM.randint(0, 8))]
        assert coder.decode(np.array(ids, np.int64)) == library.decode(ids), ids


@pytest.mark.parametrize("rule", ["nmt_nfkc", "identity"])
@pytest.mark.parametrize("prefix", [True, False])
@pytest.mark.parametrize("single_spaces", [True, False])
def test_compiled_maps_normalise_with_places(rule, prefix, single_spaces):
    from sentencepiece import sentencepiece_model_pb2 as proto

    theirs = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=prefix, escape_whitespaces=True,
                                                   remove_extra_whitespaces=single_spaces)
    compiled = proto.ModelProto.FromString(theirs.serialized_model_proto()).normalizer_spec.precompiled_charsmap
    ours = Normaliser(read_map(compiled), prefix, single_spaces)
    for text in TEXTS:
        normal, places = ours(text)
        if places is None:
            places = [max(i - prefix, 0) for i in range(len(normal) + 1)] if normal else [0]
        assert (normal, list(places)) == theirs.normalize(text, with_offsets=True), text


def test_column_packs_ids_and_keeps_null_texts(spark, library):
    rows = spark.createDataFrame([(0, None), (1, "Hi there"), (2, "")], "id int, text string")
    found = {r["id"]: r["coded"] for r in rows.select("id", encode_and_decode(rows["text"], MODEL).alias("coded")).collect()}
    assert np.frombuffer(found[1]["ids"], "<u4").tolist() == library.encode("Hi there", add_bos=True, add_eos=True)
    assert found[1]["decoded"] == "Hi there" and found[1]["ends"][-1] == 8
    assert found[0] == found[2] and found[0]["ends"] == [0, 0] and found[0]["decoded"] == ""


def test_word_memory_keeps_its_limit_on_long_words():
    memo = Memo(lambda word: word.encode() * 3, most_bytes=1 << 20)
    for i in range(20_000):
        assert memo[f"{i}" + "漢" * 40].startswith(str(i).encode())
        held = sum(Memo.ENTRY_BYTES + 2 * len(k) + len(v) for part in (memo, memo.older) for k, v in part.items())
        assert i % 500 or held < 1.1 * (1 << 20)
    memo.forget()
    assert not memo and not memo.older
