"""Small corpora for the tests of the corpus operations, and plain-Python versions of what those return."""

from __future__ import annotations

import random
import re

ASCII_LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
WHITE = " \t\n\x0b\x0c\r"
DOCS = "doc_id long, text string, source string, row string, hash long, words string"


def corpus(seed: int = 0) -> list[tuple]:
    """Made-up documents with copies, near copies, shared lines and passages, odd characters, nulls and empty texts."""
    rng = random.Random(seed)
    vocabulary = ["Ara", "bel", "cor", "über", "été", "Ñu", "x1", "ΣΑΣ", "日本", "fun", "gil", "hop", "ir", "jot", "kel", "lum"]

    def words(n: int) -> str:
        return " ".join(rng.choice(vocabulary) + str(rng.randrange(30)) for _ in range(n))

    passage, line = words(40), "  A Common line of the Site\t"
    texts: list[str | None] = [None, "", " \n\t ", "one", "\n\n", "a" * 450, "ab" * 300, f"{passage}"]
    for k in range(40):
        texts.append("\n".join([words(rng.randrange(5, 60)), line, words(20), passage if k % 4 == 0 else words(9), line.strip().upper()]))
    texts += [texts[10], texts[10], texts[11] + " extra", "new " + texts[11], re.sub("bel", "cor", texts[12], count=1), words(4000)]
    return [(i * 3 % 101, t, [None, "b", "a", "é"][i % 4], "r", i, "w") for i, t in enumerate(texts)]
