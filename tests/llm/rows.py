"""Small tables for tests of the text operators. All texts, addresses and keys in them are made up."""

import random

SYLLABLES = "ka lo mi ren tu sa bel dor fin gar".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def documents(spark, texts, first=0):
    """``doc_id, text`` with further columns whose names operators use for their own."""
    rows = [(first + k, t, "x", 1, "y", 2.0) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, n_words int, root string, score double")


ODD_TEXTS = [None, "", " \n\t ", "one", "one", "é 😀 ▁ x", "tok " * 3000, "9" * 3000]
