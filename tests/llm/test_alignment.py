import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from timeslice.llm.alignment import align_tokens, score_links
from timeslice.llm.queries import token_alignment

A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PARTS = [" ", "  ", "\n", "\n\n", "\t", "\x1c", "'s", "'", "the", "ing", "é", "e\u0301", "中文", "😀", "123", "²", "...", "<s>", "<|endoftext|>", "\u200b", "\u3000", "привет", "a" * 70]
COLUMNS = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(A_PATH)
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=B_PATH)


def expected(tokenizers, rows):
    """Every link of every text, one by one."""
    a, b = tokenizers
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(sorted({*range(256)} - {*shown}))}
    all_links, stats = [], []
    for doc, text in rows:
        whole = (" " + (text or "")).encode()
        tokens_a = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(whole.decode(), add_special_tokens=False).ids]
        tokens_b = [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("\u2581", " ").encode()) for i in b.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != whole for side in (tokens_a, tokens_b)):
            tokens_a = tokens_b = []
        ends = []
        for side in (tokens_a, tokens_b):
            at = 0
            ends.append([at := at + len(token) for _, token in side])
        cuts = sorted({*ends[0]} & {*ends[1]})
        groups = [([], []) for _ in cuts]
        for k, side in enumerate((tokens_a, tokens_b)):
            for (i, _), end in zip(side, ends[k]):
                groups[bisect_left(cuts, end)][k].append(i)
        all_links.append(Counter((x, y) for one, other in groups for x in one for y in other))
        stats.append((doc, len(tokens_a), len(tokens_b), len(groups), ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)))
    counts = Counter(pair for links in all_links for pair in links)
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(n, most.get(x, 0))
    return sorted(
        ((doc, n_a, n_b, n_groups, sum(links.values()), sum(n for p, n in links.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in links.items()), groups)
        for (doc, n_a, n_b, n_groups, groups), links in zip(stats, all_links)), key=repr
    )


@pytest.mark.parametrize("broadcast_rows", [4_000_000, 0])
def test_equals_links_found_one_by_one(spark, tokenizers, broadcast_rows):
    rng = random.Random(11)
    rows = [(i, "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 15)))) for i in range(400)]
    rows += [(7, "repeated id"), (7, "repeated id"), (None, "no id"), (500, None), (501, "the sign \u2581 itself"), (502, "\u00e9\u4e2d" * 3000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as id", "2 as a", "3 as row", "4 as count")
    got = score_links(align_tokens(frame, A_PATH, B_PATH), broadcast_rows).select(*COLUMNS).collect()
    assert sorted(map(tuple, got), key=repr) == expected(tokenizers, rows)


def test_empty_table(spark, no_documents):
    assert score_links(align_tokens(no_documents, A_PATH, B_PATH)).count() == 0


def test_digests(spark, rows, documents, tmp_path, tokenizers):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    want = [(*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest()) for row in expected(tokenizers, [row[:2] for row in rows])]
    assert sorted(map(tuple, token_alignment(spark, str(tmp_path)).collect())) == sorted(want)
