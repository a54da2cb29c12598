"""Made-up texts for the tests of this folder."""

import random

# Made-up words, so that texts look like prose to the operators.
SYLLABLES = ["tion", "er", "an", "the", "in", "wh", "ou", "ed", "st", "or", "ing", "ha"]


def prose(seed: int, n_words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n_words))


def edited(text: str, seed: int, share: float) -> str:
    """The text with a share of its words replaced."""
    draw = random.Random(seed)
    return " ".join(f"x{draw.randint(0, 9999)}" if draw.random() < share else w for w in text.split(" "))
