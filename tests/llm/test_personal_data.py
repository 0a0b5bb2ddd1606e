import re

import pytest

from tessera.llm import personal_data as P


def plain_spans(text):
    """The patterns as written, without shortcuts."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(d[::-1])) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (rule, ok) in enumerate(rules) for m in re.finditer(rule, text) if ok(m)]


# Made-up personal data with odd borders.
ODD = [
    "a@b.c@d.e f@g h@i.j.k. @x.y a@@b.c", "1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.4 1.2.3", "4111 1111-1111 1111 5 4111111111111111 4111111111111112",
    "+1 (743) 555-3824 +12 3 +1234567 +12345678 ++49 30 1234567.", "x+1@a-b.co.uk,y@z.com", "9" * 50, "a" * 20000 + "@", "1 " * 20000, "+1" + "-" * 9000, "日本 tel +81 3 1234 5678。",
]


@pytest.mark.parametrize("text", ODD)
def test_patterns_on_odd_texts(text):
    assert P.pattern_spans(text) == plain_spans(text)


def test_patterns_on_documents(some_docs):
    for r in some_docs.collect():
        assert P.pattern_spans(r.text) == plain_spans(r.text)


@pytest.fixture(scope="module")
def field(spark, sf001):
    return P.learned_field(spark.read.parquet(f"{sf001}/documents.parquet"))


def test_field_finds_held_out_data(spark, sf001, field):
    import os

    rows = spark.read.parquet(f"{os.path.dirname(sf001)}/sf0.1/documents.parquet").where("doc_id >= 1000 AND doc_id < 6000").collect()
    right = missed = extra = 0
    for spans, found in zip((P.pattern_spans(r.text) for r in rows), P.added_spans(field, [r.text for r in rows], [[] for _ in rows])):
        hit = {s for s in spans for f in found if s[0] == f[0] and s[1] < f[2] and f[1] < s[2]}
        right, missed = right + len(hit), missed + len(spans) - len(hit)
        extra += sum(not any(s[1] < f[2] and f[1] < s[2] for s in spans) for f in found)
    assert right > 0.95 * (right + missed), (right, missed, extra)


def test_field_adds_what_patterns_miss(field):
    text = "then call +1 (743) 555-38240000000 or the 999.12.13.14 with"
    assert P.pattern_spans(text) == []
    assert [s[0] for s in P.added_spans(field, [text, "no data in 3 words"], [[], []])[0]] != []


def test_field_learns_the_labelled_table():
    """Trained on every other example, it finds most of the rest, which the patterns miss."""
    known = P.labelled_examples()
    assert known[0] == ("Write to jane dot doe at example dot org before Friday.", [(0, 9, 40)])
    field, rest = P.train_field(10 * known[::2]), known[1::2]
    found = P.added_spans(field, [t for t, _ in rest], [[] for _ in rest])
    hit = [any(a < f[2] and f[1] < b for f in got) for (_, spans), got in zip(rest, found) for _, a, b in spans]
    assert sum(hit) > 0.7 * len(hit)
    assert sum(bool(got) for (_, spans), got in zip(rest, found) if not spans) <= 2


def test_search_equals_exhaustive_search():
    import itertools

    import numpy as np

    rng = np.random.default_rng(3)
    field = P.ChainField(3, 2)
    field.emit, field.move = rng.normal(size=(2, 3)), rng.normal(size=(3, 3))
    lengths = np.array([1, 4, 2, 5, 1])
    shapes = rng.normal(size=(lengths.sum(), 2))
    got, start = field.decode(shapes, lengths), 0
    for n in lengths:
        score = lambda y: sum((shapes[start + k] @ field.emit)[y[k]] for k in range(n)) + sum(field.move[a, b] for a, b in zip(y, y[1:]))
        assert tuple(got[start : start + n]) == max(itertools.product(range(3), repeat=int(n)), key=score)
        start += n


def test_odd_rows_and_redaction(spark, odd_docs, field):
    more = spark.createDataFrame([(900, "mail me.x@y.org now, 10.0.0.1!")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more)
    clean = {r.doc_id: r.text for r in docs.withColumn("text", P.redact(docs.text, field)).collect()}
    assert clean.pop(900) == "mail <email> now, <ip>!"
    assert clean == {r.doc_id: r.text for r in odd_docs.collect()}
    assert P.find_personal_data(docs.limit(0), field).count() == 0
