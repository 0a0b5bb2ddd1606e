import os

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as pb

from tessera.llm import pieces as P

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return P.PieceModel.load(MODEL)


def unigram_processor(model):
    """The library's own unigram search over the same pieces and scores."""
    proto = pb.ModelProto.FromString(open(MODEL, "rb").read())
    for p, score in zip(proto.pieces, model.scores):
        p.score = float(score)
    proto.trainer_spec.model_type = 1
    return sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())


def score(model, ids):
    return sum(0.0 if k in model.byte_ids else float(model.scores[k]) for k in ids)


def test_splits_as_well_as_the_library(spark, model, some_docs, odd_docs):
    library = unigram_processor(model)
    docs = some_docs.select("doc_id", "text").unionByName(odd_docs.selectExpr("doc_id + 100000 AS doc_id", "text"))
    # Made-up spacing: runs of spaces, tabs and the marker itself.
    more = spark.createDataFrame([(-1, "  two   runs  of spaces "), (-2, "\ttab\n\n line"), (-3, "a▁b"), (-4, "\n"), (-5, " ")], "doc_id long, text string")
    rows = P.decode_pieces(P.encode_pieces(docs.unionByName(more), model), model).collect()
    assert len(rows) == docs.count() + 5
    for r in rows:
        # Splits of equal score are both right; sums are rounded differently.
        ids = library.encode(r.text or "")
        assert r.ids == ids or score(model, r.ids) > score(model, ids) - 1e-3, r.doc_id
        assert r.decoded == (r.text or "").replace("▁", " "), r.doc_id


def test_trie_finds_exactly_its_keys():
    keys = [b"a", b"ab", b"abc", b"b", b"\xff\x00", b"zz"]
    base, owner, value = P.double_array(keys, list(range(6)))

    def get(key):
        node = 0
        for c in key:
            to = base[node] + c
            if owner[to] != node:
                return -1
            node = to
        return value[node]

    assert [get(k) for k in keys] == list(range(6))
    assert get(b"abcd") == get(b"z") == get(b"\xff") == get(b"") == -1


def test_empty_table(model, odd_docs):
    assert P.encode_pieces(odd_docs.limit(0), model).count() == 0
