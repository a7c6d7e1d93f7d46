"""Small test corpora. All text is synthetic."""

import random
from functools import cache

from tokenizers import Tokenizer

from starforge.llm.tokenization import Vocabulary
from starforge.operators.frames import create_small_dataframe

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row document key cell lot pool item count score spans fingerprint text_hash line lines "
    "probability root copy assessment words part"
).split()


def generate_random_words(seed, count):
    rng = random.Random(seed)
    letters = "bcdfgklmnprstaeiouéß"
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


WORDS = generate_random_words(0, 2000)


def prose(seed, word_count):
    return " ".join(random.Random(seed).choices(WORDS, k=word_count))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "One"),
    (5, "Tied twin TEXT of Ünïcode 😀 and 中文"),
    (6, "Tied twin TEXT of Ünïcode 😀 and 中文"),
    (7, "a repeated row\nwith two lines"),
    (7, "a repeated row\nwith two lines"),
    (8, "one id with this text"),
    (8, "and with quite another"),
    (None, "a row that has no id"),
    (None, None),
    (-(2**63), "spaces  twice   no-break  em\r\n\x0b tab\t end "),
    (2**63 - 1, "\n".join(prose(line, 50) for line in range(800))),
    (9, "x" * 30_000),
]


def documents(spark, rows):
    """Build a three-partition DataFrame of ``(doc_id, text)`` rows plus ``COLLIDING_COLUMNS``."""
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"`{name}` string" for name in COLLIDING_COLUMNS),
        ]
    )
    return create_small_dataframe(
        spark, [(*row, *COLLIDING_COLUMNS) for row in rows], schema
    ).repartition(3)


@cache
def vocabulary(name):
    return Vocabulary.from_file(name, end_id=2)


@cache
def _tokenizer(name):
    return Tokenizer.from_str(vocabulary(name).definition)


def reference_token_ids(name, text):
    """Encode the full text directly with the tokenizer and append the end token ID."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


def reference_connected_components(nodes, are_linked):
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    component_ids = {}
    for start in sorted(nodes):
        frontier = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in nodes
                if other not in component_ids and are_linked(node, other)
            ]
            component_ids.update(dict.fromkeys(neighbors, start))
            frontier += neighbors
    return component_ids


def reference_simhash(hashes):
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )
