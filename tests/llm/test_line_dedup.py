import random

from pyspark.sql import functions as F

from txnrisk.llm.line_dedup import apply_bitmaps, keep_bitmaps


def brute_force(texts):
    """Kept lines of each document, by looking at every line of every document."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line):
        return line.strip("\t\n\x0b\x0c\r ").translate(lower)

    holders = {}
    for doc, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    return {doc: [line for line in (text or "").split("\n") if len(key(line)) < 20 or len(holders[key(line)]) < 3
                  or max(holders[key(line)]) == doc] for doc, text in enumerate(texts)}


def test_matches_brute_force(documents):
    rng = random.Random(1)
    lines = ["A line that many documents share", "  a LINE that many documents share\t", "É is not é in this long line here",
             "é is not é in this long line here", "short", "", "exactly twenty chars", "only nineteen chars"]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(0, 150))) for _ in range(60)] + [None, ""]
    docs = documents(texts)
    rows = apply_bitmaps(docs, keep_bitmaps(docs)).select("row.doc_id", "row.text", "n_lines", "n_dropped").collect()
    expected = brute_force(texts)
    assert len(rows) == len(texts)
    for row in rows:
        assert (row["text"] or "") == "\n".join(expected[row["doc_id"]])
        assert row["n_lines"] == len((texts[row["doc_id"]] or "").split("\n"))
        assert row["n_lines"] - row["n_dropped"] == max(len(expected[row["doc_id"]]), 0)


def test_a_line_of_one_document_repeated_often_stays(documents):
    docs = documents(["the very same line of text\n" * 100, "another text"])
    assert keep_bitmaps(docs).count() == 0


def test_odd_rows(odd_documents):
    out = apply_bitmaps(odd_documents, keep_bitmaps(odd_documents))
    assert out.count() == odd_documents.count()
    assert out.select("row.*").columns == odd_documents.columns
    empty = odd_documents.limit(0)
    assert apply_bitmaps(empty, keep_bitmaps(empty)).count() == 0


def test_repeated_rows_count_once(documents):
    line = "shared by two documents only"
    docs = documents([line, line, line], [1, 1, 2])
    assert apply_bitmaps(docs, keep_bitmaps(docs)).agg(F.sum("n_dropped")).first()[0] == 0
