"""How many edited benchmark items are found, by their length and share of edits."""

import random

import numpy as np
import pytest

from coldline.llm.benchmark_leaks import MAX_EDIT_SHARE, ItemIndex

SYLLABLES = "ka lo mi ra te shu ven dor pil gan wes tor ith one sab quo fel nar".split()


def _prose(rng, n_bytes):
    words = []
    while sum(map(len, words)) + len(words) <= n_bytes:
        words.append("".join(rng.choice(SYLLABLES) for _ in range(rng.choice([1, 1, 2, 3]))))
    return " ".join(words)[:n_bytes].strip()


def _edited(rng, text, share):
    letters = list(text)
    for _ in range(int(share * len(text))):
        at = rng.randrange(len(letters))
        letters[at] = rng.choice(["", letters[at] + rng.choice("abcde"), rng.choice("abcde")])
    return "".join(letters)


@pytest.mark.parametrize("length", [66, 90, 200])
def test_edited_items_are_found(length):
    # Invented items, each hidden with random edits in one invented document.
    rng = random.Random(length)
    items = [(i, _prose(rng, length)) for i in range(120)]
    index = ItemIndex(items)
    for share in (0.0, 0.05, 0.1, MAX_EDIT_SHARE):
        texts = [f"{_prose(rng, 300)} {_edited(rng, item, share)} {_prose(rng, 300)}".encode() for _, item in items]
        found = {(row, item) for row, item, _ in index.matches(
            np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), MAX_EDIT_SHARE)}
        right = sum((i, i) in found for i in range(len(items)))
        assert right >= (1.0 if share == 0 else 0.9) * len(items) and len(found) == right
