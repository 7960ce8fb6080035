"""Spelling variants against a comparison of every word with every other."""

import random

from marketloom.llm.spelling import spelling_variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts):
    out = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if one_edit(word, w))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    return out


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(120):
        word = "".join(rng.choices("abcdeàÿß", k=rng.randint(6, 9)))
        for _ in range(12):
            counts[word] = rng.choice([5, 6, 25, 30, 125, 150, 700, 4000])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "xy", "é"]) + word[at + rng.randint(0, 1) :]
    rows = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    expected = plain(counts)
    assert len(rows) == len(counts)
    assert sum(form is not None for form, *_ in expected.values()) > 100
    for r in rows:
        assert (r.form, r.n, r.n_near, r.form_n) == expected[r.word], r.word
        root = r.word
        while expected[root][0]:
            root = expected[root][0]
        assert r.root == root


def test_words_are_counted_over_whole_texts(spark):
    # Made-up texts: null, empty, no letters, capitals, accents, digits inside words, one very long.
    texts = [None, "", "12 !", "Spelling SPELLING spelling", "ÉTUDES études été", "spell1ngs", "spelling-spelling", "letters " * 50_000]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {r.word: r.n for r in word_counts(documents, fewest=1).collect()}
    assert found == {"spelling": 5, "Études": 1, "études": 1, "letters": 50_000}
    assert {r.word: r.n for r in word_counts(documents).collect()} == {"spelling": 5, "letters": 50_000}


def test_no_words_and_single_words(spark):
    schema = "word string, n long"
    assert spelling_variants(spark.createDataFrame([], schema)).count() == 0
    row = spelling_variants(spark.createDataFrame([("alone", 7)], schema)).first()
    assert (row.form, row.root, row.n_near) == (None, "alone", 0)
