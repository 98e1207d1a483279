"""MinHash signatures and near-duplicate detection with locality-sensitive hashing (LSH).

A signature holds a text's minimum shingle hash under each permutation ``a * x + b`` modulo 2**32. The probability
that two signatures match at a given position equals the Jaccard similarity of the texts. See Broder, "On the
Resemblance and Containment of Documents" (1997).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, struct

from foliomill.functions.columns import named
from foliomill.llm import arrays, linking
from foliomill.llm.runtime import prepare_workers, materialize_with_cleanup, stored
from foliomill.llm.texts import compute_shingle_sets, iter_slices
from foliomill.operators.groups import join_lookup, broadcast_if_small


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters. With the defaults, a pair with similarity 0.8 shares a band with 99.995% probability."""

    permutations: int = 128
    band_rows: int = 5
    shingle_words: int = 5
    seed: int = 0

    def signatures(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one signature per set in the concatenated ``hashes``. Empty sets get the maximum at every position."""
        random_bits = arrays.mix64(
            np.arange(1, self.permutations + 1, dtype=np.uint64)
            + np.uint64(self.seed << 32)
        )
        multipliers = random_bits.astype(np.uint32) | 1
        increments = (random_bits >> np.uint64(32)).astype(np.uint32)
        values = hashes.astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        starts = arrays.segment_offsets(sizes)[non_empty]
        permuted = np.empty_like(values)
        min_hashes = np.full((len(sizes), self.permutations), 0xFFFFFFFF, "<u4")
        for column, (multiplier, increment) in enumerate(
            zip(multipliers, increments, strict=True)
        ):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            min_hashes[non_empty, column] = np.minimum.reduceat(permuted, starts)
        return min_hashes

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Shingle the texts and return their :meth:`signatures`."""
        shingle_sets = (
            compute_shingle_sets(texts[chunk], self.shingle_words)
            for chunk in iter_slices(texts)
        )
        return np.concatenate(
            [self.signatures(hashes, sizes) for hashes, sizes in shingle_sets]
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature into an LSH bucket key."""
        num_bands = self.permutations // self.band_rows
        keys = arrays.mix64(np.arange(num_bands, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = arrays.mix64(
                keys + signatures[:, row * num_bands : (row + 1) * num_bands]
            )
        return keys.view(np.int64)


def compare_texts(
    df: DataFrame, *columns: str, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Compute and compare the MinHash signatures of text columns without a shuffle.

    Returns each input ``row`` as a struct, plus a ``compared`` array with one entry per column: its binary signature
    (``fingerprint``) and the fraction of positions that match the first column's signature (``likeness``). Null
    texts and texts with no words all get the same signature.
    """
    prepare_workers(df.sparkSession)

    def compare_signatures(*texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(texts).fill_null("").dictionary_encode()
        signatures = config.of_texts(encoded.dictionary)[
            encoded.indices.to_numpy().reshape(len(texts), -1).T
        ]
        similarity = (signatures == signatures[:, :1]).mean(axis=2).ravel()
        fingerprints = arrays.binary_column(
            signatures.ravel(), np.arange(len(similarity) + 1) * config.permutations
        )
        entries = pa.StructArray.from_arrays(
            [fingerprints, similarity], ["fingerprint", "likeness"]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(signatures) + 1) * len(texts), entries
        )

    compared = arrow_udf(
        compare_signatures, "array<struct<fingerprint: binary, likeness: double>>"
    )(*map(named, columns))
    return df.select(
        struct(*map(named, df.columns)).alias("row"), compared.alias("compared")
    )


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``component_id``, the smallest id in its connected component.

    Two rows are connected if their signatures share a band and the exact Jaccard similarity of their shingles is at
    least ``threshold``. Null texts and texts with no words never match. Rows with a null or duplicate id are
    compared like any others.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_components(texts, linking.as_fraction(threshold), config),
        "groups",
    )


def _find_components(
    texts: DataFrame, threshold: Fraction, config: MinHashConfig
) -> DataFrame:
    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, hashes, sizes, offsets in _iter_shingle_sets(batches, config):
            keys = config.band_keys(config.signatures(hashes, sizes))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "node": linking.compute_set_digests(hashes, offsets),
                    "profile": linking.build_suffix_profiles(
                        hashes, offsets[:-1], offsets[1:], sizes
                    ),
                    "keys": pa.ListArray.from_arrays(
                        np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
                    ),
                }
            )

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, sizes, offsets in _iter_shingle_sets(batches, config):
            nodes = linking.compute_set_digests(hashes, offsets)
            shingles = arrays.binary_column(hashes, offsets)
            yield pa.record_batch({"node": nodes, "size": sizes, "shingles": shingles})

    sketch_schema = (
        f"doc_id long, node binary, profile {linking.PROFILE_SCHEMA}, keys array<long>"
    )
    sketches = stored(texts.mapInArrow(build_sketches, sketch_schema), "sketches")
    nodes = (
        sketches.dropna(subset="node")
        .groupBy("node", "profile", "keys")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    bands = nodes.select(explode("keys").alias("key"), "node", "profile", "doc_id")
    shared_keys = broadcast_if_small(
        bands.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    postings = stored(bands.join(shared_keys, "key", "semi"), "bands")

    # Recompute shingles only for candidate texts, those that share a band.
    candidates = join_lookup(
        texts,
        broadcast_if_small(postings.select("doc_id").distinct()),
        ["doc_id"],
        "semi",
    )
    shingle_sets = candidates.mapInArrow(
        extract_shingles, "node binary, size long, shingles binary"
    ).distinct()
    roots = linking.find_component_roots(
        linking.materialize_shared_postings(postings, threshold),
        stored(shingle_sets, "distinct_sets"),
        threshold,
    )
    return linking.with_component(sketches.select("doc_id", "node"), roots).select(
        "doc_id", "component_id"
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], config: MinHashConfig
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids and the shingle set hashes, sizes and offsets for each batch slice."""
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            hashes, sizes = compute_shingle_sets(
                batch["text"][chunk], config.shingle_words
            )
            yield batch["doc_id"][chunk], hashes, sizes, arrays.segment_offsets(sizes)
