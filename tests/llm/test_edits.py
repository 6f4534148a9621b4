import random

from tavola.llm.edits import within_edits


def fewest_edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_edits_equal_brute_force():
    rng = random.Random(5)
    for _ in range(500):
        a = "".join(rng.choices("abé ", k=rng.randint(0, 14)))
        b = list(a)
        for _ in range(rng.randint(0, 6)):
            at = rng.randint(0, len(b))
            b[at : at + rng.randint(0, 1)] = rng.choices("abé ", k=rng.randint(0, 1))
        b = "".join(b)
        edits = fewest_edits(a, b)
        assert [within_edits(a, b, allowed) for allowed in range(15)] == [edits <= allowed for allowed in range(15)]
