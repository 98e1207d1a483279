"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Column names that the operators themselves use.
CONFLICTING_COLUMNS = [
    "shard",
    "node",
    "score",
    "row",
    "size",
    "length",
    "digest",
    "ids",
    "kept",
    "text_hash",
    "odd.name",
]
CONFLICTING_COLUMNS += [
    "carried",
    "copies",
    "n_removed",
    "component_id",
    "node_root",
    "toxic",
    "piece",
    "offset",
    "payload",
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a two-partition DataFrame with extra columns whose names collide with the operators' columns."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}é" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_adversarial_corpus(seed: int = 0) -> list[Doc]:
    """Build a corpus with exact duplicates, near-duplicate chains, shared passages, and periodic and very long texts.

    Document IDs are unordered and include negative, duplicate and null values.
    """
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "One",
        "two words",
        "two\n\nWORDS",
        "two words",
        "nul\x00byte " * 40,
    ]
    texts += [
        "ab " * 300,
        "x" * 3000,
        random_text(rng, 30_000),
        *(random_text(rng, 150, 2) for _ in range(6)),
    ]
    passage = random_text(rng, 70)
    for _ in range(25):
        excerpt = " ".join(passage.split()[rng.randrange(20) : 70 - rng.randrange(20)])
        texts.append(
            f"{random_text(rng, rng.randrange(40))} {excerpt} {random_text(rng, rng.randrange(40))}"
        )
    for num_words in (12, 60, 200):
        base = mutated = random_text(rng, num_words)
        texts += [
            base,
            base,
            f"{base}\n{base}",
            *(apply_random_edits(rng, base, rng.randrange(1, 7)) for _ in range(12)),
        ]
        texts += [
            mutated := apply_random_edits(rng, mutated, 1 + num_words // 70)
            for _ in range(8)
        ]
    rows: list[Doc] = list(
        zip(rng.sample(range(-5, 1000), len(texts)), texts, strict=True)
    )
    unrelated_text = random_text(rng, 80)
    return [
        *rows,
        (2000, unrelated_text),
        (2000, unrelated_text),
        (2000, random_text(rng, 30)),
        (None, passage),
        (None, None),
    ]


def shingles_of(text: str | None, width: int = 5) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_components(
    rows: list[Doc], threshold_percent: int = 80, width: int = 5
) -> list[int | None]:
    """Return the minimum document ID in each row's connected component, using all-pairs Jaccard similarity."""
    shingle_sets, labels = [shingles_of(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= threshold_percent * (
                len(left) + len(right) - overlap
            ):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    labeled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows, strict=True)
        if doc_id is not None
    ]
    return [
        min(
            (doc_id for doc_label, doc_id in labeled_ids if doc_label == label),
            default=None,
        )
        for label in labels
    ]
