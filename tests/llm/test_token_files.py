import io
import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tessera.llm import token_files as T
from tessera.session import new_work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_every_document_in_order(spark, some_docs, odd_docs):
    # Made-up spacing and control characters next to white space.
    more = spark.createDataFrame([(500, "a  b\n\n c \x1c\nd  e"), (501, " lead"), (501, "!\x1f x  y"), (502, "hello <|endoftext|> x<|endoftext|>"), (503, "it's, it'S' x'. don't've... a_, É!? 'tis' 5%, \n(so)- w,x;\nend.'s"), (None, "no id")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more).unionByName(some_docs.selectExpr("doc_id + 1000 AS doc_id", "text"))
    folder = new_work_dir(spark, "token-test")
    files = T.write_token_files(docs, folder, TOKENIZER, end_id=2)
    got = sorted(T.read_token_files(files, folder).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, (r.text or "").encode()))
    start = 0
    assert len(got) == len(rows)
    for g, r in zip(got, rows):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (g.doc_id, g.start, g.n_tokens, g.ids_crc32) == (r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())), r
        start += len(ids)


def test_a_full_cache_changes_no_ids(monkeypatch):
    monkeypatch.setattr(T, "CACHED_PIECES", 8)
    encoder, tokenizer = T.PieceEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    for text in ("one two, three. four", "five one six", "seven eight nine! ten", "one two, three. nine", "a b c d e f g h i j k l"):
        assert list(encoder.encode([text])) == [np.array(tokenizer.encode(text).ids, "<u4").tobytes()]


def test_one_document_is_read_from_its_own_frame():
    out = io.BytesIO()
    writer = T.TokenFileWriter(out)
    for k in (3, 5, 5, 9):
        writer.add(k, np.full(1000, k, "<u4").tobytes())
    writer.close()
    content = bytearray(out.getvalue())
    assert len(zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True).read()) == 16000
    damaged = content.copy()
    damaged[6] ^= 255  # the first frame, damaged on purpose
    file = T.TokenFile(io.BytesIO(damaged))
    assert [x[0] for x in file.find(5)] == [5, 5] and file.find(4) == []
    with pytest.raises((ValueError, zstandard.ZstdError)):
        file.tokens(0)
    with pytest.raises(ValueError):
        T.TokenFile(io.BytesIO(content[:-1]))


def test_empty_table(spark, odd_docs):
    folder = new_work_dir(spark, "token-test")
    assert T.read_token_files(T.write_token_files(odd_docs.limit(0), folder, TOKENIZER, 2), folder).count() == 0
