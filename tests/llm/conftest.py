import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Texts made up for the tests: random words, shared passages, near and exact copies, and
    odd ones."""
    rng = random.Random(7)
    words = [f"w{i}é"[: rng.randint(2, 5)] + str(i % 40) for i in range(400)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    shared, line = say(60), say(12)
    made = [say(rng.randint(1, 150)) for _ in range(40)]
    made += [f"{say(20)} {shared} {say(30)}" for _ in range(6)] + [f"{say(9)}\n{line}\n{say(9)}" for _ in range(4)]
    base = say(200).split()
    for i in range(8):  # near copies of one text
        made.append(" ".join(base[: 20 * i] + ["changed"] + base[20 * i + 1 :]))
    made += [made[0]] * 3 + [made[1].upper(), None, "", " \t\n", "one", "one", "a b " * 300, "x" * 5000, say(20000)]
    return made


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en", None if t is None else len(t), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, version string")
