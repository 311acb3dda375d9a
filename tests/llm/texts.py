"""Synthetic text data for tests."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def random_text(seed, num_words):
    """Generate random words from a vocabulary large enough that texts rarely overlap."""
    rng = random.Random(seed)
    letters = (
        rng.choices("ghiklmnoprstu", k=rng.randint(2, 7)) for _ in range(num_words)
    )
    return " ".join(map("".join, letters))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "two words stay\x1fone\n\n\n",
    "Ünï 😀 çödé  \x00 İ 漢字 <|endoftext|> it's",
    "same " * 400,
    "a b " * 50 + "\nline\nline\n \n \nline",
    "x" * 30_000,
    random_text(1, 60_000),
    random_text(2, 30),
    random_text(2, 30),
]


def documents(spark, texts):
    """Create a documents DataFrame from a list of texts or a mapping of ID to text."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame(list(rows), "doc_id LONG, text STRING")


def split_words(text):
    return WORD.findall(text or "")


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
