"""Synthetic texts and reference implementations shared by the operator tests."""

import random
import re


def make_random_text(seed, num_words):
    """Generate a reproducible text of words built from random syllables."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru ta be so vi da".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "two WORDS",
    "Ünïcödé İstanbul \N{KELVIN SIGN}elvin 日本語 🙂 no\N{NO-BREAK SPACE}break nul\x00byte",
    "12345 !!! ...",
    "x" * 70_000,
    make_random_text(0, 120_000),
]


def plain_words(text):
    """Tokenize text into runs of ASCII alphanumerics and non-ASCII bytes, lowercasing only A-Z."""
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_connected_components(num_nodes, edges):
    """Return, for each node, the smallest node index in its connected component."""
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = parents[left] = parents[right] = low
    return [find_root(node) for node in range(num_nodes)]
