"""Small documents made up for the tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, source string, n_words string, document string"


def documents(seed: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("wood", "River", "Größe", "light", "été", "stone") for b in ("", "s", "ing", "er", "ly", ",", ".")]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 8, 60, 200]))) for _ in range(40)]
    for k in range(15):  # near copies: a few words changed
        near = texts[k].split()
        near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    passage = " ".join(rng.choices(words, k=70))
    texts += [f"{texts[k]} {passage} {texts[k + 1]}" for k in range(6)]
    texts += texts[:5] + ["", None, " \n\t ", "one", "a b c d", "x" * 3000, "word " * 2000, "\U0001f600 " * 40, "<|endoftext|> inside"]
    return [(k * 7 % 101, text, "a", "own", "own") for k, text in enumerate(texts)]
