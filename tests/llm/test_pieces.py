import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from timeslice.llm.pieces import SPACE, PieceEncoder, decode_pieces, encode_pieces, read_model
from timeslice.llm.queries import piece_round_trip

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [" ", "  ", "\n", "\t", SPACE, "\x00", "a", "th", "er", "ing", "é", "e\u0301", "中", "文", "😀", "1", "23", ".", "<s>", "<0x41>", "</s>", "\u200b", "ß", "\r\n", "привет", "a" * 60, " " * 50]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def test_merging_alone_equals_the_library(library):
    rng = random.Random(3)
    encoder = PieceEncoder(read_model(PATH))

    class Silent:
        """Stands in for the library and agrees with whatever was learnt."""

        def encode(self, words, num_threads):
            before = encoder.merge(SPACE) + encoder.merge("\n")
            return [before + np.frombuffer(encoder.known[word[1:].replace(" ", SPACE)], np.int32).tolist() for word in words]

    encoder.library = Silent()
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == library.encode(texts)


def test_long_and_short_words_follow_the_same_order(library):
    encoder = PieceEncoder(read_model(PATH))
    for text in ("internationalisation" * 400, "a" * 9999, " " * 777 + "x"):
        assert encoder.merge(SPACE + text.replace(" ", SPACE)) == library.encode(text)


def test_round_trip(spark, documents, rows, no_documents, library):
    got = decode_pieces(encode_pieces(documents, PATH), PATH).collect()
    assert sorted((r.id, r.ids, r.text) for r in got) == sorted((i, ids := library.encode(text or ""), library.decode(ids)) for i, text, *_ in rows)
    assert decode_pieces(encode_pieces(no_documents, PATH), PATH).count() == 0


def test_repeated_and_missing_ids_are_encoded_like_any_other(spark):
    frame = spark.createDataFrame([(None, "one"), (1, "one"), (1, "two"), (1, "two")], "doc_id bigint, text string")
    assert [r.id for r in encode_pieces(frame, PATH).orderBy("id").collect()] == [None, 1, 1, 1]


def test_digests(spark, rows, documents, tmp_path, library):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc, text, *_ in rows:
        ids = library.encode(text or "")
        expected.append((doc, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    assert sorted(map(tuple, piece_round_trip(spark, str(tmp_path)).collect())) == sorted(expected)
