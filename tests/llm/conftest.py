import random

import pytest

SCHEMA = "doc_id long, text string, source string, n_words string, row string"


def made_documents() -> list[tuple]:
    """Invented texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(7)
    vocabulary = [f"w{k}" for k in range(400)] + ["Été", "ÉTÉ", "x\x00y", "the", "The", "THE"]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, common = prose(60), prose(7)
    texts = []
    for k in range(60):
        words = prose(rng.choice([1, 3, 5, 12, 49, 50, 80, 200]))
        if k % 4 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[rng.randrange(5) :]
        if k % 3 == 0:
            words += common
        texts.append(words)
    for k in range(25):  # chains of near copies, each changed a little more
        words = list(texts[rng.choice([7, 12, 13]) if k < 8 else -1])
        for _ in range(rng.choice([0, 1, 2, 6])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(words)
    blanks = [" ", " ", "\n", "\t ", " \r\n", "\x0b"]
    rows = [(3 * k % 97, "".join(w + rng.choice(blanks) for w in words), rng.choice(["a", "b", "c", None]), "clash", "clash") for k, words in enumerate(texts)]
    long = " ".join(prose(30_000))
    odd = [(200, None, "a", None, None), (201, "", "a", "", ""), (202, " \n\t ", None, "x", "y"), (203, long, "long", "x", "y"), (204, "solo", "", "x", "y"), (205, "solo", "", "x", "y"), (206, "same word " * 300, "b", "x", "y")]
    return rows + odd


@pytest.fixture(scope="session")
def rows():
    return made_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark, rows):
    """The same documents with repeated rows and rows without an id."""
    return spark.createDataFrame([*rows, *rows[:9], (None, "no id here", None, None, None), (None, None, None, None, None)], SCHEMA)
