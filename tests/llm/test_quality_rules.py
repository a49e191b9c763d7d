"""Quality rules on small made-up texts, against plain counts and known outcomes."""

import random
from collections import Counter

from duelstat.llm.quality_rules import judge_texts, repeated_words

DOCS = "doc_id long, text string, lang string, source string, n_words string, bounds string, l string, key string"


def table(spark, rows):
    """Rows of id, text, language and source, with extra columns named like the operator's own."""
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], DOCS)


def prose(seed, n, letters=5):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(letters - 1, letters + 1))) for _ in range(n))


def test_repeated_words_are_those_of_repeated_runs():
    draw = random.Random(1)
    for _ in range(500):
        words, width = draw.choices("abc", k=draw.randint(0, 40)), draw.choice([1, 2, 3, 5, 6, 8])
        runs = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        seen = Counter(runs)
        covered = {j for i, run in enumerate(runs) if seen[run] > 1 for j in range(i, i + width)}
        assert repeated_words(words, width) == len(covered)


def test_counts_of_odd_texts(spark):
    line = "one two three four five six seven eight"
    texts = [None, "", " \n\t ", f"{line}\n{line}\n\nA #1 é🎉\x1cb", "a\na \na\n \n "]
    rows = judge_texts(table(spark, [(i, t, None, None) for i, t in enumerate(texts)] * 2)).collect()
    found = {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept) for r in rows}
    assert len(rows) == 10 and found == {
        (0, 0, 0, 0, 0, 0, True, False), (1, 0, 0, 0, 0, 0, True, False), (2, 0, 0, 0, 0, 0, True, False),
        (3, 19, 71, 1, 1, 16, True, False), (4, 3, 3, 0, 1, 0, True, False),
    }


def test_cutoffs_follow_language_and_source(spark):
    rows = [(i, prose(i, 60, 5 if i % 2 else 12), "short" if i % 2 else "long", "web") for i in range(600)]
    odd = [(1000, prose(1, 60, 12), "short", "web"), (1001, prose(2, 60, 12), "long", "web"), (1002, prose(3, 60) + " ###" * 9, "short", "web")]
    few = [(2000, prose(4, 60, 12), "short", "book"), (2001, prose(5, 60, 5), "short", None), (2002, prose(6, 60, 8), None, None)]
    found = {r.doc_id: (r.kept, r.failed) for r in judge_texts(table(spark, rows + odd + few)).collect()}
    assert all(found[i] == (True, []) for i in range(600))
    assert found[1000] == (False, ["word_length"]) and found[1001] == (True, [])
    assert "symbol_share" in found[1002][1]
    # few texts of a source are judged by those of their language, or by all
    assert found[2000] == (False, ["word_length"]) and found[2001] == (True, []) and found[2002] == (True, [])


def test_a_repeated_passage_fails_the_fixed_rules(spark):
    passage = prose(7, 10)
    found = {r.doc_id: r.base_failed for r in judge_texts(table(spark, [(1, f"{passage} {prose(8, 40)} {passage}", "a", "b"), (2, f"{passage} {prose(8, 50)} {passage}", "a", "b")])).collect()}
    assert found == {1: True, 2: False}


def test_empty_table(spark):
    assert judge_texts(table(spark, [(1, "x", "a", "b")]).limit(0)).count() == 0


def test_very_long_text(spark):
    words = 200_000
    row = judge_texts(table(spark, [(1, prose(9, words), "a", "b")])).select("n_words", "kept").first()
    assert row == (words, True)
