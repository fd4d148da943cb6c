"""Exact substring deduplication over word sequences, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the corpus is sharded by content.
A window's *anchor* (minimizer) is the minimum hash of its n-grams, so identical windows have the
same anchor. Consecutive windows with the same anchor form a *passage*.

1. Shuffle only the anchors to find those that occur in more than one document.
2. Shard those anchors' passages by anchor. No other passage can contain a duplicate.
3. Index each shard and query the index with the shard's passages. Their matching statistics
   against older documents give the spans to remove.

Hashes are used only for partitioning. The index compares the actual words, so a hash collision
costs time but cannot change the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from clickloom.functions.columns import with_column_once
from clickloom.llm import arrays
from clickloom.llm.columns import row_identity, seniority, wrap_rows
from clickloom.llm.fm_index import SEPARATOR, FmIndex
from clickloom.llm.storage import checkpoint_rows, checkpoint_with_row_no
from clickloom.operators.joins import join_salted
from clickloom.settings import shuffle_partitions
from clickloom.workspace import temporary_folder

_ANCHOR_SCHEMA = "anchor bigint, seniority bigint, passage_no int, is_shared boolean"
_PASSAGE_SCHEMA = (
    "anchor bigint, seniority bigint, text_hash bigint, start int, words string"
)
_SPAN_SCHEMA = "seniority bigint, text_hash bigint, start int, end int"
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
    }
)
_WINDOWS_PER_PASSAGE = 14


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding duplicate spans of at least ``window`` words.

    The other settings affect only performance. Longer anchors match by chance less often but
    produce more passages. A shard holds about ``shard_passages`` passages. ``crowd`` is the skew
    threshold: an anchor with more passages is spread across shards, and an id with more rows is
    spread across tasks.
    """

    window: int = 13
    anchor_words: int = 5
    shard_passages: int = 50_000
    crowd: int = 4096

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.window:
            raise ValueError("anchor_words must be from 1 to window")


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove from ``text`` every word window that also occurs in a document with a smaller id.

    Windows are matched against the original input. Adds ``n_words`` (the input word count),
    ``n_removed`` and ``removed`` (spans of zero-based word offsets, end exclusive). Each word is
    removed with its trailing whitespace; the rest of the text is unchanged.

    Null text stays null and has zero words. Duplicates within a document are kept. Rows with the
    same id, such as duplicate rows, are not deduplicated against each other, and a null id sorts
    last. All rows and other columns are preserved; columns named like the new ones are overwritten.
    """
    result = col("row")
    for name in _REMOVAL_RESULT_TYPE.names:
        result = result.withField(name, col("cut")[name])
    return _compute_removals(docs, search).select(result.alias("row")).select("row.*")


def drop_repeats(
    docs: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Like :func:`remove_repeats`, but add no columns and drop rows that lose all their words.

    For modified texts, ``length_column`` is updated to the new length in code points.
    """
    result = col("row").withField("text", col("cut.text"))
    is_modified = col("cut.n_removed") > 0
    if length_column in docs.columns:
        length = when(is_modified, F.length("cut.text")).otherwise(
            col("row")[length_column]
        )
        result = result.withField(length_column, length)
    return (
        _compute_removals(docs, search)
        .where(~is_modified | (col("cut.n_removed") < col("cut.n_words")))
        .select(result.alias("row"))
        .select("row.*")
    )


def _find_repeats(
    docs: DataFrame, search: RepeatSearchConfig, has_hot_id: bool
) -> DataFrame:
    """Return span ``starts`` and ``ends`` for each document with duplicates. Spans may overlap."""
    with temporary_folder(docs.sparkSession) as temp_dir:
        if has_hot_id:
            docs = checkpoint_rows(
                docs.select("doc_id", "text").distinct(), f"{temp_dir}/distinct"
            )
        shared_anchors = checkpoint_rows(
            _find_shared_anchors(docs, search), f"{temp_dir}/shared"
        )
        texts = docs.select(row_identity().alias("identity"), "text").select(
            "identity.*", "text"
        )
        if has_hot_id:
            texts = join_salted(texts, shared_anchors, ["seniority"], col("text_hash"))
        else:
            texts = texts.join(shared_anchors, "seniority")
        passages = texts.mapInArrow(
            partial(_emit_passages, search=search), _PASSAGE_SCHEMA
        )
        return checkpoint_rows(
            _assign_shards(
                checkpoint_rows(passages, f"{temp_dir}/passages"), search, temp_dir
            )
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(partial(_search_shards, search=search), _SPAN_SCHEMA)
            .groupBy("seniority", "text_hash")
            .agg(collect_set(struct("start", "end")).alias("spans"))
            .withColumns({"starts": col("spans.start"), "ends": col("spans.end")})
            .drop("spans")
        )


def _compute_removals(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return each input ``row`` with its deduplication result in ``cut``.

    Salting the id joins requires a copy of the corpus, so it is done only when ids are skewed.
    """
    hot_ids = docs.groupBy(seniority()).count().where(col("count") > search.crowd)
    has_hot_id = not hot_ids.isEmpty()
    join_key = struct("seniority", "text_hash").alias("identity")
    spans = _find_repeats(docs, search, has_hot_id).select(join_key, "starts", "ends")
    df = wrap_rows(docs, identity=row_identity())
    if has_hot_id:
        df = join_salted(
            checkpoint_with_row_no(df), spans, ["identity"], col("row_no"), "left"
        )
    else:
        df = df.join(spans, "identity", "left")
    removal = arrow_udf(_remove_spans_batch, from_arrow_type(_REMOVAL_RESULT_TYPE))(
        "row.text", "starts", "ends"
    )
    return with_column_once(df, "cut", removal).select("row", "cut")


def _find_shared_anchors(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """For each document, return one passage index per anchor shared with another document."""
    doc_count = count("*").over(Window.partitionBy("anchor"))
    return (
        docs.select(seniority().alias("seniority"), "text")
        .mapInArrow(partial(_emit_anchors, search=search), _ANCHOR_SCHEMA)
        .withColumn("holders", doc_count)
        .where(col("is_shared") | (col("holders") > 1))
        .groupBy("seniority")
        .agg(collect_set("passage_no").alias("passage_nos"))
    )


def _assign_shards(
    passages: DataFrame, search: RepeatSearchConfig, temp_dir: str
) -> DataFrame:
    """Assign each passage a ``shard`` key, with at most about ``search.crowd`` rows per key.

    Passages with a hot anchor are sharded by content instead, which co-locates each with its oldest
    copy. Only that oldest copy still has to be compared with the anchor's other passages, so it is
    exploded into individual windows, which are also sharded by content.
    """
    # There may be too many hot anchors to broadcast, so salt the lookup join with ``lane``.
    n_partitions = shuffle_partitions(passages.sparkSession)
    join_keys = ["anchor", "lane"]
    passages = passages.withColumn(
        "lane", pmod(F.hash("seniority", "start"), lit(n_partitions))
    )
    n_salts = ceil(F.sum("count").over(Window.partitionBy("anchor")) / search.crowd)
    anchors = (
        passages.groupBy(join_keys).count().select(*join_keys, n_salts.alias("salts"))
    )
    anchors = checkpoint_rows(anchors.where(col("salts") > 1), f"{temp_dir}/anchors")
    hot_passages = passages.join(anchors, join_keys).drop(*join_keys).distinct()
    hot_passages = checkpoint_rows(hot_passages, f"{temp_dir}/crowded")
    oldest = hot_passages.groupBy("words").agg(F.min("seniority").alias("seniority"))
    offset = col("skipped")
    windows = (
        hot_passages.join(oldest, ["words", "seniority"], "left_semi")
        .withColumn("words", split("words", " "))
        .withColumn("skipped", explode(sequence(lit(0), size("words") - search.window)))
        .withColumn("start", col("start") + offset)
        .withColumn(
            "words", concat_ws(" ", F.slice("words", offset + 1, search.window))
        )
        .drop("skipped")
    )
    return (
        passages.join(anchors, join_keys, "left_anti")
        .drop("lane")
        .withColumnRenamed("anchor", "shard")
        .unionByName(_shard_by_content(hot_passages))
        .unionByName(_shard_by_content(checkpoint_rows(windows, f"{temp_dir}/windows")))
    )


def _shard_by_content(passages: DataFrame) -> DataFrame:
    """Salt identical passages across ``salts`` shards and replicate the oldest copy to each.

    Replicated rows have a null ``start``: they are indexed but not used as queries.
    """
    salt = pmod(xxhash64("seniority", "text_hash", "start"), "salts")
    sharded = passages.withColumn("shard", xxhash64("words", salt)).drop("salts")
    oldest = (
        sharded.groupBy("words", "shard")
        .agg(F.min("seniority").alias("own"))
        .withColumn("seniority", F.min("own").over(Window.partitionBy("words")))
        .where(col("seniority") < col("own"))
        .drop("own")
    )
    return sharded.unionByName(oldest, allowMissingColumns=True)


class _Passages:
    """Passages in a batch of texts, as arrays of anchors, text indices, start offsets and sizes."""

    def __init__(self, texts: pa.Array, search: RepeatSearchConfig):
        self.words, self.word_bounds = arrays.split_words(texts)
        hashes = arrays.hash_ngrams(arrays.hash_words(self.words), search.anchor_words)
        for _ in range(search.window - search.anchor_words):
            hashes = np.minimum(hashes[:-1], hashes[1:])
        window_counts = np.maximum(np.diff(self.word_bounds) - search.window + 1, 0)
        window_starts = arrays.concat_ranges(self.word_bounds[:-1], window_counts)
        anchors = hashes[window_starts]
        text_idx = np.repeat(np.arange(len(texts)), window_counts)
        run_lengths = np.diff(
            np.flatnonzero(arrays.run_starts(anchors, text_idx)),
            append=len(window_starts),
        )
        first_windows = np.flatnonzero(
            arrays.concat_ranges(run_lengths * 0, run_lengths) % _WINDOWS_PER_PASSAGE
            == 0
        )
        self.anchors = anchors[first_windows].view(np.int64)
        self.texts = text_idx[first_windows]
        self.firsts = window_starts[first_windows]
        self.sizes = (
            np.diff(first_windows, append=len(window_starts)) + search.window - 1
        )
        self.text_bounds = np.searchsorted(self.texts, np.arange(len(texts) + 1))


def _emit_anchors(
    batches: Iterator[pa.RecordBatch], search: RepeatSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and anchor.

    An anchor seen in several documents within the task is marked as shared map-side. Only its first
    row keeps the anchor, to match rows from other tasks; the rest are salted to avoid skew.
    """
    emitted_anchors = np.zeros(0, np.int64)
    for batch in arrays.rebatch_by_text_size(batches):
        passages = _Passages(batch["text"], search)
        order = np.argsort(passages.anchors, kind="stable")
        order = order[arrays.run_starts(passages.anchors[order], passages.texts[order])]
        anchors = passages.anchors[order]
        text_idx = passages.texts[order]
        is_duplicate = ~arrays.run_starts(anchors) | np.isin(anchors, emitted_anchors)
        emitted_anchors = np.unique(anchors[is_duplicate])
        doc_keys = batch["seniority"].to_numpy()[text_idx]
        yield pa.record_batch(
            {
                "anchor": np.where(is_duplicate, anchors + doc_keys + 1, anchors),
                "seniority": doc_keys,
                "passage_no": (order - passages.text_bounds[text_idx]).astype(np.int32),
                "is_shared": is_duplicate
                | np.append(anchors[1:] == anchors[:-1], False)[: len(order)],
            }
        )


def _emit_passages(
    batches: Iterator[pa.RecordBatch], search: RepeatSearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches):
        passages = _Passages(batch["text"], search)
        parent_idx = pc.list_parent_indices(batch["passage_nos"]).to_numpy()
        shared_idx = (
            passages.text_bounds[parent_idx] + batch["passage_nos"].flatten().to_numpy()
        )
        # Texts with the same id share ``passage_nos``, so an index may be out of range for a text.
        shared_idx = shared_idx[shared_idx < passages.text_bounds[parent_idx + 1]]
        candidate_idx = np.flatnonzero(
            np.isin(passages.anchors, passages.anchors[shared_idx])
        )
        text_idx = passages.texts[candidate_idx]
        starts = passages.firsts[candidate_idx]
        sizes = passages.sizes[candidate_idx]
        words = passages.words.cast(pa.string()).take(
            arrays.concat_ranges(starts, sizes)
        )
        yield pa.record_batch(
            {
                "anchor": passages.anchors[candidate_idx],
                "seniority": batch["seniority"].take(text_idx),
                "text_hash": batch["text_hash"].take(text_idx),
                "start": (starts - passages.word_bounds[text_idx]).astype(np.int32),
                "words": pc.binary_join(
                    arrays.to_list_array(words, arrays.lengths_to_offsets(sizes)), " "
                ),
            }
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], search: RepeatSearchConfig
) -> Iterator[pa.RecordBatch]:
    for shard in arrays.rebatch_by_key(batches, "shard", search.shard_passages):
        ranks = np.unique(shard["seniority"].to_numpy(), return_inverse=True)[1].astype(
            np.int32
        )
        encoded = shard["words"].dictionary_encode()
        passage_ids = encoded.indices.to_numpy()
        min_ranks = np.full(len(encoded.dictionary), len(shard), np.int32)
        np.minimum.at(min_ranks, passage_ids, ranks)

        words, offsets = arrays.split_words(encoded.dictionary)
        text = np.insert(
            words.dictionary_encode().indices.to_numpy() + 1, offsets[1:], SEPARATOR
        )
        offsets = offsets + np.arange(len(offsets))
        index = FmIndex(text, np.repeat(min_ranks, np.diff(offsets)))

        query_idx = np.flatnonzero(
            shard["start"].is_valid().to_numpy(zero_copy_only=False)
        )
        starts = offsets[passage_ids[query_idx]]
        ends = offsets[passage_ids[query_idx] + 1] - 1
        hits, match_starts, match_ends = index.long_matches(
            text, starts, ends, ranks[query_idx], search.window
        )
        matches = shard.select(["seniority", "text_hash", "start"]).take(
            query_idx[hits]
        )
        shift = matches["start"].to_numpy() - starts[hits]
        spans = [
            pa.array(positions + shift, pa.int32())
            for positions in (match_starts, match_ends)
        ]
        yield pa.record_batch(
            [*matches.columns[:2], *spans], [*matches.column_names, "end"]
        )


def _remove_spans_batch(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = zip(texts.cast(pa.large_binary()), starts, ends)
    return pa.array(
        (_remove_spans(*row) for row in rows), _REMOVAL_RESULT_TYPE, size=len(texts)
    )


def _remove_spans(text: pa.Scalar, starts: pa.ListScalar, ends: pa.ListScalar) -> tuple:
    raw = text.as_py()
    if not starts.is_valid:
        return raw, len((raw or b"").split()), 0, []
    byte_values = np.frombuffer(raw, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    word_starts = np.append(
        np.flatnonzero(in_word & arrays.run_starts(in_word)), len(raw)
    )
    starts = np.sort(starts.values.to_numpy())
    ends = np.sort(ends.values.to_numpy())
    is_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, is_gap)]
    ends = ends[np.append(is_gap, True)]
    retained_ranges = zip([0, *word_starts[ends]], [*word_starts[starts], len(raw)])
    deduped_text = b"".join(raw[start:end] for start, end in retained_ranges)
    removed_spans = list(zip(starts.tolist(), ends.tolist()))
    return deduped_text, len(word_starts) - 1, int((ends - starts).sum()), removed_spans
