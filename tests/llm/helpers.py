"""Plain sequential versions of the corpus operators, and made-up texts."""

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def near_groups(texts, width, percent):
    """Smallest reachable id for each id, by comparing all pairs."""
    sets = {i: shingles(text, width) for i, text in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


def invented_words(count, seed):
    """Words made up for the tests."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(count)]


def edited(words, changes, seed):
    """A copy with some words replaced."""
    rng = random.Random(seed)
    words = list(words)
    for place in rng.sample(range(len(words)), changes):
        words[place] = f"changed{rng.randint(0, 10**6)}"
    return words
