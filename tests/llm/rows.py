"""Small made-up documents for the tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, cls string, hits int, slot int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(words))


def edited(text: str, at: list[int]) -> str:
    words = text.split(" ")
    for i in at:
        words[i] = "changed"
    return " ".join(words)


def documents(spark):
    """Copies, near copies, null and empty texts, one very long text, repeated rows and ids,
    a null id and source, and extra columns with names that operators might use."""
    base, passage = prose(1, 120), prose(2, 60)
    texts = {
        1: base, 2: base, 3: edited(base, [5]), 4: edited(base, [60]), 5: edited(base, [10, 40, 70, 100]),
        6: f"{prose(6, 80)} {passage} {prose(7, 30)}", 7: f"{passage} {prose(8, 90)}", 8: None, 9: "", 10: " \n\t ",
        11: "one two", 12: "One\nTWO", 13: "\n".join([prose(9, 12)] * 3 + ["", "x"]), 14: prose(10, 30_000),
        15: "é ü " * 40, 16: "###\n### $ $ $", 17: "a" * 5000,
    }
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 0, "r", "c", i, None) for i, t in texts.items()]
    rows += [rows[0], rows[5], (6, prose(11, 70), None, "s0", None, None, None, None, 3), (None, base, "en", "s1", 0, "", "", 0, 0)]
    return spark.createDataFrame(rows, SCHEMA)
