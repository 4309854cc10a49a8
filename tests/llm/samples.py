"""Small test corpora. All texts are synthetic."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "1234 5678 !!",
    "It's  a\ttest,\n\n isn't it? Yes... (we'll see)",
    "naïve café, café. İstanbul ΟΔΟΣ straße ǅ",
    "wide  space \n　 and\u0085 more  \x1c x\x00y",
    "日本語のテキスト 😀😀 👩‍🔬, ﻿end",
    "a<|endoftext|>b <|startoftext|>, <|ENDOFTEXT|>.",
    "x" * 3000,
]

SYLLABLES = {
    "north": "sk tr ang ord ven hal rik sto ull grim".split(),
    "south": "ma lo ri ta ne zu bi co la mente".split(),
    "east": "ка ро ми ст на ле ду ше во ять".split(),
}


def words(count: int, seed: int, language: str = "north") -> list[str]:
    """Generate random words from the syllables of a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(count: int, seed: int, language: str = "north") -> str:
    """Generate `count` random words formatted as sentences, one per line."""
    tokens = words(count, seed, language)
    return "\n".join(
        " ".join(tokens[n : n + 15]).capitalize() + "." for n in range(0, count, 15)
    )
