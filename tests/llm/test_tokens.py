import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.packing import pack_documents
from tidemark.llm.token_files import decode_ranks, encode_ranks, read_token_files, with_token_starts, write_token_files
from tidemark.llm.token_ids import encoder, tokenizer_file

TEXTS = ["", None, "  ", "a\n\n b  c ", "don't 's ssh !'s '", "İstanbul ΣΑΣ", "<|endoftext|> hi", "a <unk> <UNK></w> <s>", "日本語 テスト 12345",
         "é \t tab\r\n", "🙂 ok", " 's", "The cat, the CAT. " * 900]


def expected(name, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in TEXTS]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizer(name):
    ids, counts = encoder(tokenizer_file(name)).encode([t or "" for t in TEXTS], 7)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected(name, 7)


def test_ranks_survive_a_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2 ** 24, 2 ** 32 - 1, 5, 1], np.uint32)
    counts = np.array([7, 0, 2])
    found = [decode_ranks(c, d, n).tolist() for c, d, n in zip(*encode_ranks(ranks, counts), counts)]
    assert found == [ranks[:7].tolist(), [], [5, 1]]
    joined = [b"".join(part) for part in encode_ranks(ranks, counts)]
    assert decode_ranks(*joined, counts).tolist() == ranks.tolist()


def test_packed_sequences_hold_every_token_once(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    pieces = pack_documents(docs, size=64).toPandas()
    whole = expected("word_bpe_49k.json", 1)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == whole[doc_id]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
        assert own.length.sum() in {1, 2, 4, 8, 16, 32, 64}


def test_token_files_give_the_ids_back(spark, workdir):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    write_token_files(docs, os.path.join(workdir, "files"))
    rows = with_token_starts(read_token_files(spark, os.path.join(workdir, "files"))).orderBy("doc_id").collect()
    ids, start = expected("byte_bpe_50k.json", 2), 0
    for row, own in zip(rows, ids, strict=True):
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, own)
        start += len(own)
