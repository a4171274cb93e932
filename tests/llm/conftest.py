import random

import pytest


@pytest.fixture(scope="session")
def corpus():
    """Made-up texts with copies, near copies, shared passages and odd rows; ids are not in order."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    passage, long = say(40), say(3000)
    near = long.split()
    near[1500] = "other"
    texts = [None, "", " \n\t", "one", "Eins zwei\ndrei", say(200), passage, say(30) + "\n" + passage + " " + say(20),
             passage + "  " + say(5), long, long, " ".join(near), long.replace(" ", "\n"), "a" * 5000, "a" * 400,
             "ab " * 300, " x y <|endoftext|> 12", "\U0001F600 " + say(14), say(13), None, say(90) * 2]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts))


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, "x", i, None) for i, t in corpus]
    return spark.createDataFrame(rows, "doc_id bigint, text string, node string, digest bigint, spans string").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
