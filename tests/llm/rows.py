"""Small tables of made-up text for the tests of this folder, and plain readings of the rules."""

from __future__ import annotations

import random
import re

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti", "ve") for b in ("", "ran", "del", "pos", "tum", "gis", "fal", "wor")]

#: Texts that any operator has to take: null, empty, blank, one word, long, non-Latin, odd spaces.
ODD_TEXTS = [None, "", "   \n\t ", "one", "One", "two words", "αβγ ΣΑΣ ΟΔΟΣ", "日本語 のテキスト", "a\x0bb\x1cc d e",
             "éa ́x", "🙂 👩‍👩‍👧 ok", "x" * 3000, " ".join(["same"] * 500), "line\n\nline\nline\r\nend\n"]


def text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(("", "", "", ",", ".")) for _ in range(words))


def edited(rng: random.Random, source: str, share: float) -> str:
    return " ".join(rng.choice(WORDS) + "x" if rng.random() < share else w for w in source.split(" "))


def shingles(value: str | None, width: int = 5) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
