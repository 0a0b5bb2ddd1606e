from tessera.llm import repeated_lines as R


def units(text):
    """Cut ``text`` character by character: behind a line break, or a sentence's end and a space."""
    cuts, i = [0], 0
    while i < len(text):
        ends = text[i] == "\n" or (text[i] in ".!?" and text[i + 1 : i + 2].isspace())
        i += 1
        if ends:
            while i < len(text) and text[i].isspace():
                i += 1
            cuts.append(i)
    return [(a, b) for a, b in zip(cuts, [*cuts[1:], len(text)]) if a < b]


def brute(rows, min_words):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        run, removed = [], []
        for a, b in [*units(text or ""), (None, None)]:
            words = tuple(text[a:b].lower().split()) if a is not None else ()
            if words and words in seen:
                run.append((a, b, len(words)))
                continue
            if sum(u[2] for u in run) >= min_words:
                removed.append((run[0][0], run[-1][1]))
            run = []
            seen.add(words)
        kept = text
        for a, b in reversed(removed):
            kept = kept[:a] + kept[b:]
        out[doc_id] = (kept, removed)
    return out


def test_matches_one_pass_over_sorted_documents(some_docs, odd_docs):
    docs = some_docs.select("doc_id", "text").unionByName(odd_docs.selectExpr("doc_id + 100000 AS doc_id", "text"))
    for min_words in (1, R.MIN_WORDS):
        got = {r.doc_id: (r.text, [tuple(s) for s in r.removed]) for r in R.remove_repeated_lines(docs, min_words).collect()}
        assert got == brute([(r.doc_id, r.text) for r in docs.collect()], min_words)
        assert sum(len(s) for _, s in got.values()) > 10


def test_passage_that_starts_inside_a_line(spark):
    # Made-up texts: a passage copied into the middle of a line, and a phrase that only recurs.
    passage = " ".join(f"Sentence {k} of a passage that was copied elsewhere." for k in range(5))
    rows = [(1, f"{passage}\nAll rights reserved."), (2, f"Before it. {passage} After it.\nAll rights reserved.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in R.remove_repeated_lines(docs).collect()} == {1: rows[0][1], 2: "Before it. After it.\nAll rights reserved."}
    assert {r.doc_id: r.text for r in R.remove_repeated_lines(docs, min_words=1).collect()} == {1: rows[0][1], 2: "Before it. After it.\n"}


def test_odd_ids(spark, odd_docs):
    # Made-up rows: a repeated id, and none.
    line = "one line of more than eight words stands here twice"
    docs = spark.createDataFrame([(1, line), (1, line), (None, line + "\nrest"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text or "") for r in R.remove_repeated_lines(docs, 8).collect())
    assert got == [(0, ""), (0, "rest"), (1, line), (1, line)]
    assert R.remove_repeated_lines(odd_docs.limit(0)).count() == 0
