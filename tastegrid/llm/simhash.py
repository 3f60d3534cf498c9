"""Near-duplicate detection with SimHash, which gives similar texts fingerprints with a small Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.llm.batches import map_column
from tastegrid.llm.components import connected_components
from tastegrid.llm.corpus import IDENTITY_COLUMNS, with_row_identity
from tastegrid.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_edges
from tastegrid.operators.joins import UNBOUNDED, join_lookup
from tastegrid.settings import require
from tastegrid.sources.scratch import materialize, materialize_with_metrics

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer. A bit is set if it is set in over half of the shingles' XXH64 hashes."""
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id, component_size` for each input row of `doc_id, text`.

    ASCII letters are lower-cased, and a shingle is `shingle_words` consecutive words, or the whole text if shorter.
    Documents are connected if their fingerprints differ in at most `max_distance` bits. `component_id` is the smallest
    `doc_id` in the connected component, and `component_size` is its row count.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are not truncated.
    Duplicate rows and rows that share an id are all preserved. Null ids sort last, so `component_id` is null only if
    no row in the component has an id. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component: its first document, with all input columns."""
    duplicates, metrics = materialize_with_metrics(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter("component_size > 1")
        .groupBy(
            *IDENTITY_COLUMNS,
            expr("place = leader.place AND digest = leader.digest").alias("leads"),
        )
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1 OR NOT leads"),
        "redundant",
        n_leading="count_if(leads)",
    )

    def join_on_identity(lookup: DataFrame, n_lookup_rows: int, how: str) -> DataFrame:
        n_bytes = n_lookup_rows * NARROW_ROW_BYTES
        return join_lookup(
            with_row_identity(docs),
            lookup.select(IDENTITY_COLUMNS),
            IDENTITY_COLUMNS,
            n_bytes,
            how,
            key_counts=duplicates,
        )

    deduplicated = join_on_identity(duplicates, metrics["n_rows"], "left_anti")
    if metrics["n_leading"]:
        # The anti join drops every copy of a first document that has exact duplicates, so add one copy back.
        repeated_leaders = join_on_identity(
            duplicates.filter("leads"), metrics["n_leading"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_leaders.dropDuplicates(IDENTITY_COLUMNS)
        )
    return deduplicated.select("document.*")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's identity and fingerprint, with its component's size and first document (`leader`)."""
    require(shingle_words >= 1, "shingle_words must be at least 1")

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [fingerprint(text, shingle_words) for text in texts.to_pylist()],
                pa.int64(),
            )

    fingerprint_col = map_column(
        docs.sparkSession,
        col("document.text").cast("binary"),
        compute_fingerprints,
        "long",
    )
    hashed_docs = materialize(
        with_row_identity(docs).select(
            *IDENTITY_COLUMNS, "document.doc_id", fingerprint_col.alias("fingerprint")
        ),
        "fingerprints",
    )

    # Deduplicate fingerprints before the search, so any number of copies is searched as one row.
    row_identity = struct(*IDENTITY_COLUMNS, "doc_id")
    distinct_fingerprints, metrics = materialize_with_metrics(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(row_identity).alias("leader"), count("*").alias("n_rows")
        ),
        "distinct",
    )
    roots = connected_components(
        find_hamming_edges(distinct_fingerprints, metrics["n_rows"], max_distance)
    )
    with_roots = materialize(
        distinct_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint")),
        "roots",
    )
    components = with_roots.groupBy("root").agg(
        F.min("leader").alias("leader"), F.sum("n_rows").alias("component_size")
    )
    duplicate_groups = join_lookup(
        with_roots.select("fingerprint", "root"),
        components.filter("component_size > 1"),
        ["root"],
        UNBOUNDED,
    )
    return join_lookup(
        hashed_docs,
        duplicate_groups.drop("root"),
        ["fingerprint"],
        UNBOUNDED,
        "left",
        key_counts=distinct_fingerprints,
    ).withColumns(
        {
            "leader": coalesce("leader", row_identity),
            "component_size": coalesce("component_size", lit(1)),
        }
    )
