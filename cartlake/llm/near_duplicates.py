"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

Every document's set of word shingles becomes a signature of ``SYMBOLS``
symbols of 16 bits, the low bits of that many minimum hashes. Two sets of
similarity s agree in each symbol with probability s, so similar documents
have signatures that differ in few places.

The signature is split into chunks of four symbols. If two signatures differ in
at most ``MAX_DISTANCE`` = 19 places, one of the ten chunks holds at most one
difference (ten chunks with two each would make twenty). Each chunk therefore
yields one key for every place that may differ, made of the other three
symbols: signatures within the distance always share a key. Pairs of
similarity 0.8 lie within it but for about one in 46,000, closer ones more surely.

Pairs that share a key are compared inside tasks, in blocks of bounded size,
and confirmed on the full shingle sets; only a spanning set of confirmed links
leaves a task. Components of the links then give each document its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.streams import shuffle_partitions, stored, whole_groups
from cartlake.llm.words import WordHasher, mix, pieces
from cartlake.plans.identity import connected_components

SYMBOLS = 40
CHUNK = 4
MAX_DISTANCE = 19
#: Keys shared by more documents are compared in blocks of this many, each pair of blocks as a unit of its own.
BLOCK_ROWS = 512

_CHUNKS = SYMBOLS // CHUNK
_FACTORS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, signature`` per row; the last two are NULL without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sizes, hashes, signed = [], [], []
            for _, texts in pieces(batch.column("text").to_pylist()):
                sets = hasher.shingles(texts, width)
                lengths = np.array([len(s) for s in sets])
                sizes.extend(lengths.tolist())
                symbols = iter(_symbols(sets, lengths))
                for shingles in sets:
                    signed.append(next(symbols).tobytes() if len(shingles) else None)
                    hashes.append(_set_hash(shingles) if len(shingles) else None)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()),
                 pa.array(signed, pa.binary())],
                names=["doc_id", "n_shingles", "set_hash", "signature"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash binary, signature binary"
    )


def _set_hash(shingles: np.ndarray) -> bytes:
    """128 bits that name a set of shingles, whatever their order."""
    return np.array([mix(shingles).sum(), mix(shingles ^ _FACTORS[0]).sum()], dtype=np.uint64).tobytes()


def _symbols(sets: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
    """The signatures of the sets that aren't empty, one per row."""
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return np.empty((0, SYMBOLS), dtype=np.uint16)
    joined = np.concatenate(sets)
    starts = np.cumsum(lengths) - lengths
    least = np.stack([np.minimum.reduceat(joined * factor, starts) for factor in _FACTORS], axis=1)
    return mix(least).astype(np.uint16)


def _keys(signed: np.ndarray) -> np.ndarray:
    """For each signature, a key per chunk and place left out: the chunk, the place and the other symbols."""
    chunks = signed.reshape(-1, _CHUNKS, CHUNK).astype(np.int64)
    keys = np.empty((len(signed), _CHUNKS, CHUNK), dtype=np.int64)
    for place in range(CHUNK):
        key = np.arange(_CHUNKS, dtype=np.int64) * CHUNK + place
        for other in range(CHUNK):
            if other != place:
                key = (key << 16) | chunks[:, :, other]
        keys[:, :, place] = key
    return keys.reshape(len(signed), SYMBOLS)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            signed = _signature_matrix(part.column("signature"))
            yield pa.record_batch(
                [pa.array(np.repeat(part.column("node").to_numpy(), SYMBOLS)), pa.array(_keys(signed).ravel())],
                names=["node", "key"],
            )


def _signature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, SYMBOLS)


def _close_pairs(table: pa.Table, starts: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of one unit whose signatures lie within the distance.

    A pair that shares several keys counts only under the first of them, and in
    a unit of two blocks only pairs across the blocks count.
    """
    signed = _signature_matrix(table["signature"])
    size = table["n_shingles"].to_numpy()
    slot = (table["key"].to_numpy() >> 48).astype(np.int64)
    side = table["side"].to_numpy()
    two_blocks = table["two_blocks"].to_numpy(zero_copy_only=False)
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(size))
    rows = np.arange(len(size))
    for step in range(1, int(np.diff(starts).max(initial=0))):
        rows = rows[left[rows] > step]
        a, b = rows, rows + step
        fits = (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])) & (
            ~two_blocks[a] | (side[a] != side[b]))
        a, b = a[fits], b[fits]
        differ = signed[a] != signed[b]
        near = differ.sum(axis=1) <= MAX_DISTANCE
        a, b, differ = a[near], b[near], differ[near].reshape(-1, _CHUNKS, CHUNK)
        errors = differ.sum(axis=2)
        chunk = (errors <= 1).argmax(axis=1)
        place = differ[np.arange(len(a)), chunk].argmax(axis=1)
        first = slot[a] == chunk * CHUNK + place
        if first.any():
            yield a[first], b[first]


def _with_partner(percent: int):
    """Keep the rows that have a close partner in their unit."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "unit"):
            paired = np.zeros(table.num_rows, dtype=bool)
            for a, b in _close_pairs(table, starts, percent):
                paired[a] = paired[b] = True
            yield from table.filter(pa.array(paired)).combine_chunks().to_batches()

    return keep


def _confirmed_links(percent: int):
    """Links between documents whose shingle sets are similar enough, as stars within each unit."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "unit"):
            pairs = list(_close_pairs(table, starts, percent))
            if not pairs:
                continue
            a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
            order = np.argsort(a, kind="stable")
            a, b = a[order], b[order]
            nodes = table["node"].to_numpy()
            label = np.arange(len(nodes))
            cuts = np.searchsorted(a, starts)
            for start, end, low, high in zip(starts[:-1], starts[1:], cuts[:-1], cuts[1:], strict=True):
                if high > low:
                    sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].slice(start, end - start).to_pylist()]
                    _join_similar(sets, a[low:high] - start, b[low:high] - start, label[start:end], percent)
            linked = np.flatnonzero(label != np.arange(len(nodes)))
            yield pa.record_batch([pa.array(nodes[linked]), pa.array(nodes[label[linked]])], names=["src", "dst"])

    return confirm


def _join_similar(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, label: np.ndarray, percent: int) -> None:
    """Give rows joined by a confirmed pair one label, the position of one of them in the whole table.

    Pairs already joined through others aren't compared. ``a`` is sorted.
    """
    lengths = np.array([len(s) for s in sets])
    starts = np.cumsum(lengths) - lengths
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(int(ids.max()) + 1, dtype=np.int64)
    pivots, firsts = np.unique(a, return_index=True)
    for pivot, partners in zip(pivots, np.split(b, firsts[1:]), strict=True):
        partners = partners[label[partners] != label[pivot]]
        if not len(partners):
            continue
        own = ids[starts[pivot]: starts[pivot] + lengths[pivot]]
        present[own] = 1
        if len(partners) * 4 < len(sets):
            shared = np.array([present[ids[starts[p]: starts[p] + lengths[p]]].sum() for p in partners])
        else:
            shared = np.add.reduceat(present[ids], starts)[partners]
        present[own] = 0
        union = lengths[pivot] + lengths[partners] - shared
        for partner in partners[100 * shared >= percent * union]:
            if label[partner] != label[pivot]:
                label[label == label[partner]] = label[pivot]


def _shingle_sets(width: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for start, texts in pieces(batch.column("text").to_pylist()):
                sets = [s.tobytes() for s in hasher.shingles(texts, width)]
                yield pa.record_batch(
                    [batch.column("node").slice(start, len(texts)), pa.array(sets, pa.binary())],
                    names=["node", "shingles"],
                )

    return hashed


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents (doc_id, text, ...)``.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` (80 or more) of their union; ``component_id`` is the least
    ``doc_id`` that links reach, and ``kept`` marks the document of that id.

    NULL and empty texts, and texts of white space, have no shingles and are
    linked with nothing. Equal sets always link. Rows that repeat a ``doc_id``
    count as one document whose links are united. A row without ``doc_id`` is in
    no group: its component is NULL and it is kept. Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("the signature distance covers similarities of 80 percent and more")
    partitions = shuffle_partitions(documents.sparkSession)
    signed = stored(signatures(documents, width), "signatures")
    # One node per distinct shingle set: a large group of copies costs one row per task here.
    nodes = stored(
        signed.where("doc_id is not null and set_hash is not null").groupBy("set_hash").agg(
            F.min(F.struct("doc_id", "n_shingles", "signature")).alias("least")
        ).select("set_hash", F.col("least.doc_id").alias("node"), "least.n_shingles", "least.signature"),
        "distinct-sets",
    )
    keys = nodes.select("node", "signature").mapInArrow(_key_rows, "node long, key long")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    units = (
        keys.join(shared, "key").withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node", "key",
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
            F.col("own").alias("side"), (F.col("own") != F.col("other")).alias("two_blocks"),
        )
    )
    described = units.join(nodes.select("node", "n_shingles", "signature"), "node")
    paired = stored(
        described.repartition(partitions, "unit").sortWithinPartitions("unit", "key")
        .mapInArrow(_with_partner(percent), described.schema),
        "close-signatures",
    )
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")).join(
        paired.select("node").distinct().hint("merge"), "node", "left_semi"
    )
    sets = texts.mapInArrow(_shingle_sets(width), "node long, shingles binary")
    compared = paired.join(sets, "node")
    links = (
        compared.repartition(partitions, "unit").sortWithinPartitions("unit", "key")
        .mapInArrow(_confirmed_links(percent), "src long, dst long")
    )
    # Rows that repeat a doc_id with other words have a node each; naming nodes by doc_id unites them.
    several = signed.where("doc_id is not null and set_hash is not null").groupBy("doc_id").agg(
        F.min(F.xxhash64("set_hash")).alias("low"), F.max(F.xxhash64("set_hash")).alias("high")
    ).where("low != high")
    united = signed.join(several, "doc_id", "left_semi").join(nodes, "set_hash").select(
        F.col("doc_id").alias("src"), F.col("node").alias("dst"))
    links = links.unionByName(united).where("src != dst").distinct()
    components = connected_components(nodes.select("node").distinct(), links)
    groups = nodes.join(components, "node").select("set_hash", "component")
    grouped = signed.where("doc_id is not null and set_hash is not null").join(groups, "set_hash").select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"))
    alone = signed.where("doc_id is null or set_hash is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
