"""Synthetic texts and reference implementations shared by the operator tests."""

from random import Random

import numpy as np
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  WORDS",
    "it's we'll  \n\n  they've\r\nI'M 'd",
    "Ünïcödé straße 東京 ट्रेन 🙂🙂 \u00a0 wide\u3000 space\u2003 x\x85 y\x1c z",
    "nul\x00 byte <|endoftext|> and<|endoftext|>\n<|endoftext|>",
    "12345 678.90 ٣٤٥ trailing   ",
]

# Short texts built from characters that are likely to expose text-splitting bugs.
edge_case_text_strategy = st.lists(
    st.sampled_from(
        [
            *"ab1.,'sé東 \n\t\r\x0b\x1c\x85\xa0\u2003\u3000…",
            "<|endoftext|>",
            "  ",
            "'ll",
        ]
    ),
    max_size=14,
).map("".join)


def generate_text(
    seed,
    num_words=120,
    syllables=("th", "er", "on", "an", "re", "he", "in", "ed", "st", "ing", "ly", "ou"),
):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, *rows):
    return make_df(spark, "doc_id long, text string", *rows)


def with_conflicting_columns(df, *names):
    """Add placeholder columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(names, F.lit("clutter")))


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
