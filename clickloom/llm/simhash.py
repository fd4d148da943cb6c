"""Near-duplicate detection by SimHash fingerprints and Golay-code fuzzy hashing.

Distinct fingerprints are bucketed by fuzzy key, and the candidate pairs in each bucket are verified
by Hamming distance. Fingerprints in oversized buckets are rebucketed by finer keys, whose bucket
size is bounded. Tasks emit spanning forests rather than all pairs. This preserves connectivity and
keeps the work linear in the input size, however many near-duplicates it contains.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct

from clickloom.llm import arrays, golay
from clickloom.llm.columns import row_identity, wrap_rows
from clickloom.llm.storage import checkpoint_rows, checkpoint_with_row_no
from clickloom.operators.forests import UnionFind
from clickloom.operators.graphs import connected_components
from clickloom.operators.joins import join_salted
from clickloom.settings import shuffle_partitions
from clickloom.workspace import temporary_folder

MAX_BUCKET_SIZE = 4096

# Each mask covers three of the sixteen hex digits, so any three differing bits fall within some
# mask. At most 16 ** 3 distinct fingerprints share a masked value.
_FINE_MASKS = np.array(
    [sum(15 << 4 * digit for digit in digits) for digits in combinations(range(16), 3)],
    np.uint64,
)
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_FINGERPRINTS_PER_BATCH = 1 << 10
_ROWS_PER_BATCH = 1 << 17


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text over all its shingles, after ASCII lowercasing.

    A bit is set if it is set in the XXH64 of over half the shingles. A text shorter than
    ``shingle_words`` is a single shingle. A null text or one without words has fingerprint zero.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return arrays.chunked_udf(lambda: compute, "bigint")(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the component's smallest id.

    Fingerprints match if their Hamming distance is within ``max_distance``, which is at most 3.
    Null and empty texts share fingerprint zero and are matched normally. Each input row yields one
    output row, including duplicates. Rows with a null id can belong to and connect components;
    ``component_id`` is null only if every member's id is null. Empty input yields an empty result,
    and other columns are ignored.
    """
    fingerprints = checkpoint_with_row_no(_add_fingerprints(docs, shingle_words))
    representatives = _find_cluster_representatives(fingerprints, max_distance, crowd)
    members = join_salted(fingerprints, representatives, ["fingerprint"], col("row_no"))
    return members.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns unchanged.

    If rows tie, as duplicate rows do, exactly one is kept.
    """
    with temporary_folder(docs.sparkSession) as temp_dir:
        fingerprints = checkpoint_rows(
            _add_fingerprints(docs, shingle_words), f"{temp_dir}/fingerprints"
        )
        representatives = _find_cluster_representatives(
            fingerprints, max_distance, crowd
        )
    dedup_window = Window.partitionBy("identity").orderBy("identity")
    return (
        wrap_rows(docs, identity=row_identity())
        .withColumn("copy_no", row_number().over(dedup_window))
        .filter(col("copy_no") == 1)
        .join(
            representatives.select("leader.identity").distinct(),
            "identity",
            "left_semi",
        )
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    crowd: int = MAX_BUCKET_SIZE,
    path: str | None = None,
) -> DataFrame:
    """Return ``source``, ``target`` edges that span each component of the distinct fingerprints.

    Buckets with more than ``crowd`` fingerprints are rebucketed by finer keys. The edges are
    checkpointed, to ``path`` if given.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    keyed = _add_bucket_keys(fingerprints, golay.fuzzy_keys)
    with temporary_folder(fingerprints.sparkSession) as temp_dir:
        hot_keys = keyed.groupBy("key").count().filter(col("count") > crowd)
        hot_keys = checkpoint_rows(hot_keys, f"{temp_dir}/crowded")
        if not hot_keys.isEmpty():
            members = (
                keyed.join(hot_keys, "key", "left_semi")
                .select("fingerprint")
                .distinct()
            )
            keyed = keyed.join(hot_keys, "key", "left_anti").union(
                _add_bucket_keys(members, _fine_keys)
            )
        verify = partial(_verify_candidate_pairs, max_distance=max_distance)
        buckets = keyed.repartition("key").sortWithinPartitions("key")
        return checkpoint_rows(
            buckets.mapInArrow(verify, "source bigint, target bigint").distinct(), path
        )


def _add_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    return docs.select("doc_id", row_identity().alias("identity"), fingerprint_col)


def _find_cluster_representatives(
    fingerprints: DataFrame, max_distance: int, crowd: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, its component's first row by identity."""
    spark = fingerprints.sparkSession
    first_row = F.min(struct("identity", "doc_id")).alias("first")
    with temporary_folder(spark) as temp_dir:
        nodes = checkpoint_rows(
            fingerprints.groupBy("fingerprint").agg(first_row), f"{temp_dir}/distinct"
        )
        edges = link_fingerprints(nodes, max_distance, crowd, f"{temp_dir}/links")
        components = connected_components(edges, f"{temp_dir}/components")
        members = nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
        members = checkpoint_rows(members, f"{temp_dir}/linked")
        representatives = members.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        assignments = join_salted(
            members, representatives, ["component"], col("fingerprint")
        )
        all_nodes = nodes.join(
            assignments.select("fingerprint", "leader"), "fingerprint", "left"
        )
        return checkpoint_rows(
            all_nodes.select("fingerprint", coalesce("leader", "first").alias("leader"))
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    spaced_words = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    raw, word_starts = arrays.flatten_binaries(spaced_words, np.uint8)
    raw, word_counts = raw.tobytes(), np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = arrays.concat_ranges(offsets[:-1], shingle_counts)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    byte_starts = word_starts[shingle_starts]
    byte_ends = (
        word_starts[
            np.minimum(shingle_starts + shingle_words, offsets[1:][text_indices])
        ]
        - 1
    )
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for start in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        chunk = slice(start, start + _SHINGLES_PER_BATCH)
        spans = zip(byte_starts[chunk].tolist(), byte_ends[chunk].tolist())
        hashes = np.array(
            [xxhash.xxh64_intdigest(raw[a:b], _SEED) for a, b in spans], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        text_starts = np.flatnonzero(arrays.run_starts(text_indices[chunk]))
        bit_counts[text_indices[chunk][text_starts]] += np.add.reduceat(
            bits, text_starts, dtype=np.uint16
        )
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    )
    return pa.array(majority_bits.view("<i8"))


def _add_bucket_keys(
    fingerprints: DataFrame,
    make_keys: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
                chunk = batch["fingerprint"][
                    start : start + _FINGERPRINTS_PER_BATCH
                ].to_numpy()
                row_indices, keys = make_keys(chunk)
                yield pa.record_batch({"key": keys, "fingerprint": chunk[row_indices]})

    # Each row explodes into dozens, so partitioning by input size would give far too few tasks.
    n_partitions = shuffle_partitions(fingerprints.sparkSession)
    repartitioned = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )
    return repartitioned.mapInArrow(explode_keys, "key bigint, fingerprint bigint")


def _fine_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and fine bucket keys, in the same format as ``golay.fuzzy_keys``."""
    masked = fingerprints.view(np.uint64)[:, None] | _FINE_MASKS
    keys = masked + arrays.hash_ngrams(_FINE_MASKS, 1)
    return (
        np.arange(len(fingerprints)).repeat(len(_FINE_MASKS)),
        keys.view(np.int64).ravel(),
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare rows in each sorted bucket at increasing offsets, and yield a spanning forest."""
    for batch in arrays.rebatch_by_key(batches, "key", _ROWS_PER_BATCH):
        keys = batch["key"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        has_next_in_bucket = np.append(keys[1:] == keys[:-1], False)
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        forest = UnionFind(len(nodes))
        rows = np.flatnonzero(has_next_in_bucket)
        offset = 1
        while len(rows):
            distances = np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            matches = rows[distances <= max_distance]
            forest.unite(node_indices[matches], node_indices[matches + offset])
            rows = rows[has_next_in_bucket[rows + offset]]
            offset = offset + 1
        members, roots = forest.edges()
        yield pa.record_batch({"source": nodes[members], "target": nodes[roots]})
