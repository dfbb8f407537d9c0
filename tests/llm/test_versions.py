import random
from collections import Counter

from txnrisk.llm import versions


def test_difference_is_exact():
    rng = random.Random(9)
    for n in (0, 1, 5, 40, 400):
        a = [f"sentence {rng.randint(0, 2 * n)}." for _ in range(n)]
        b = a[:n // 2] + [f"other {rng.randint(0, n)}." for _ in range(n // 3)]
        left, right = versions.digests("\n".join(a)), versions.digests("\n".join(b))
        removed, added = versions.difference(left, right)
        assert Counter(removed) == Counter(left) - Counter(right)
        assert Counter(added) == Counter(right) - Counter(left)


def test_an_edit_changes_little_of_a_text_without_sentences():
    rng = random.Random(4)
    words = " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(1500))
    signs = "".join(chr(rng.randint(0x4e00, 0x9000)) for _ in range(3000))
    for text in (words, signs, "x" * 9000):
        half = len(text) // 2
        own, edited = versions.digests(text), versions.digests(text[:half] + "new" + text[half:])
        removed, added = versions.difference(own, edited)
        assert len(own) > 8 and len(removed) + len(added) < 0.3 * (len(own) + len(edited))
        assert b"".join(versions.pieces(text.encode())) == text.encode()
        assert all(piece.decode() for piece in versions.pieces(text.encode()))


def test_small_tables_admit_that_they_are_full():
    a, b = (versions.digests("\n".join(f"{side}{i}" for i in range(300))) for side in "ab")
    assert versions.peel(versions.sketch(a), versions.sketch(b)) is None


def test_peeling_ends_when_a_sum_passes_for_a_digest():
    for place in (1, 0):
        counts, sums = [0] * 24, [0] * 24
        counts[place] = 1  # with sum 0, which is a valid digest of cells 0, 8 and 16
        assert versions.peel((counts, sums), versions.sketch([])) is None


def test_likeness(documents):
    text = "First part.\nSecond part.\nThird part. Fourth part."
    docs = documents([text, None, "", "x" * 100_000, text]).withColumnRenamed("id", "other").replace("b", text, "other")
    rows = {r["doc_id"]: r for r in versions.compare_versions(docs, ["other"]).collect()}
    assert rows[0]["near_other"] == 1 and rows[0]["fingerprint"] == rows[4]["fingerprint"] == rows[0]["fingerprint_other"]
    assert rows[1]["near_other"] == 0 and len(rows[1]["added_other"]) == 4
    assert versions.compare_versions(docs.limit(0), ["other"]).count() == 0


def test_empty_versions_are_alike(documents):
    docs = documents([None]).withColumnRenamed("row", "other").replace("a", "", "other")
    assert versions.compare_versions(docs, ["other"]).first()["near_other"] == 1
