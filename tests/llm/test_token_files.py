import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from timeslice.llm.token_files import read_manifest, read_tokens, write_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, documents, rows, tmp_path):
    extra = [(5, "tab\x1fsep don't　stop\r\nnow's 12 á <|endoftext|>  x"), (6, "ΣΑΣ İstanbul"), (7, "İ% İ!, \u0958. é%"), (8, "Up <|ENDOFTEXT|> Down\n<|StartOfText|>, <|endoftext|>A<|ENDOFTEXT|>")]
    frame = documents.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id bigint, text string"))
    write_tokens(frame, str(tmp_path / "store"), PATH, 2)
    tokenizer, start, expected = Tokenizer.from_file(PATH), 0, []
    for doc, text, *_ in sorted([*rows, *extra], key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    assert [tuple(r) for r in read_tokens(spark, str(tmp_path / "store")).orderBy("id").collect()] == expected
    assert sum(p["n_ids"] for p in read_manifest(str(tmp_path / "store"))) == start


def test_empty_table_gives_an_empty_store(spark, no_documents, tmp_path):
    assert write_tokens(no_documents, str(tmp_path / "store"), PATH, 2) == []
    assert read_tokens(spark, str(tmp_path / "store")).count() == 0
