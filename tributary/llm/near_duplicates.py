"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. 128 minima of the set's hashes are taken; 32
bands of four whole minima propose candidates, and the two lowest bits of every minimum, packed
into 32 bytes, estimate their similarity by counting equal positions, corrected for the quarter
of positions that agree by chance. What passes is confirmed on the full sets. At a similarity of 0.8 a pair
shares no band with probability 5e-8, and is estimated too low with 4e-8.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.llm.buckets import meeting, sharing
from tributary.llm.graph import components
from tributary.llm.words import SPACED, mixed, shingles, split_words, text_slices, whole_groups
from tributary.session import materialize

MINIMA = 128
BANDS = 32
_FACTORS = mixed(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_MASKS = mixed(np.arange(MINIMA + 1, 2 * MINIMA + 1, dtype=np.uint64))
_PAIRS_OF_BITS = np.uint64(0x5555555555555555)

#: Shingles of a family's members that a task compares with as many others.
BLOCK_SHINGLES = 1 << 20

#: Estimates lie within this distance of the true similarity, six standard errors: at 0.8, one in 2e7 falls below it.
MARGIN = 0.25


def minima(values: np.ndarray) -> np.ndarray:
    found = np.empty(MINIMA, np.uint64)
    for k in range(0, MINIMA, 16):
        found[k : k + 16] = ((values ^ _MASKS[k : k + 16, None]) * _FACTORS[k : k + 16, None]).min(axis=1)
    return found


def pack(found: np.ndarray) -> np.ndarray:
    """The two lowest bits of well-mixed minima, 32 to a 64-bit word."""
    bits = (mixed(found) & np.uint64(3)).reshape(-1, 4, 32)
    return (bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity from packed signatures: the share of equal bit pairs, less chance agreement."""
    differ = one ^ others
    equal = 1 - np.bitwise_count((differ | (differ >> np.uint64(1))) & _PAIRS_OF_BITS).sum(axis=-1, dtype=np.int64) / MINIMA
    return (equal - 0.25) / 0.75


def signatures(documents: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """Per document: ``id``, ``n_shingles``, two hashes that name its set, its band keys and packed signature."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            n = batch.num_rows
            sizes, names, found = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64), np.zeros((n, MINIMA), np.uint64)
            for i, values in enumerate(shingles(split_words(batch.column("text"), SPACED), words)):
                if len(values):
                    sizes[i] = len(values)
                    names[i] = values.sum(dtype=np.uint64), mixed(values).sum(dtype=np.uint64)
                    found[i] = minima(values)
            keys = np.zeros((n, BANDS), np.uint64)
            for k in range(MINIMA // BANDS):
                keys = mixed(keys + found[:, k::4] + np.uint64(k))
            keys = mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            bands = pa.ListArray.from_arrays(np.arange(0, (n + 1) * BANDS, BANDS, dtype=np.int32), keys.ravel())
            packed = pa.ListArray.from_arrays(np.arange(0, (n + 1) * 4, 4, dtype=np.int32), pack(found).view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), pa.array(names[:, 0].view(np.int64)), pa.array(names[:, 1].view(np.int64)), bands, packed], names=["id", "n_shingles", "name_1", "name_2", "bands", "packed"])

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(sign, "id long, n_shingles long, name_1 long, name_2 long, bands array<long>, packed array<long>")


def _propose(least: float):
    """Candidate pairs within buckets, from their packed signatures: of each group of alike members one spanning tree, not all its pairs."""

    def tree(ids: np.ndarray, packed: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rest = np.arange(len(ids))
        while len(rest) > 1:
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                i = reached.pop()
                ratio = np.minimum(sizes[i], sizes[rest]) / np.maximum(sizes[i], sizes[rest])
                near = (ratio >= least) & (estimate(packed[i], packed[rest]) >= least - MARGIN)
                yield np.full(near.sum(), ids[i]), ids[rest[near]]
                reached.extend(rest[near])
                rest = rest[~near]

    def propose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            bucket, ids, sizes = (table.column(c).to_numpy() for c in ("bucket", "id", "n_shingles"))
            packed = table.column("packed").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, 4)
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            ends = np.append(starts[1:], len(bucket))
            two = starts[ends - starts == 2]
            close = (np.minimum(sizes[two], sizes[two + 1]) >= least * np.maximum(sizes[two], sizes[two + 1])) & (estimate(packed[two], packed[two + 1]) >= least - MARGIN)
            found = [(ids[two[close]], ids[two[close] + 1])]
            for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2], strict=True):
                found.extend(tree(ids[s:e], packed[s:e], sizes[s:e]))
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return propose


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Add ``linked``: whether the full sets of a pair are alike enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a", "text_b"):
            sets = [shingles(split_words(batch.column(c), SPACED), words) for c in ("text_a", "text_b")]
            linked = []
            for x, y in zip(*sets, strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], names=["a", "b", "linked"])

    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, linked boolean")


def _contested(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between members of one family that have different labels, enough of them to join all that belong together.

    ``members`` has ``family``, ``id``, ``label`` and ``n_shingles``. A family is dealt out in blocks of about a million shingles, and a task compares
    two blocks, each member's full set with all others at once; so a task's memory is bounded however large a family is, and
    a row moves as often as its family has blocks.
    """

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            values = list(shingles(split_words(batch.column("text"), SPACED), words))
            ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
            held = pa.ListArray.from_arrays(ends, np.concatenate(values).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).columns, held], names=[*(c for c in batch.schema.names if c != "text"), "set"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in whole_groups(batches, "pair"):
            pairs = held.column("pair").to_numpy()
            starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            for s, e in zip(starts, np.append(starts[1:], len(pairs)), strict=True):
                table = held.slice(s, e - s)
                ids, labels, block = (table.column(c).to_numpy().copy() for c in ("id", "label", "block"))
                lists = table.column("set").combine_chunks()
                sizes = np.diff(lists.offsets.to_numpy())
                first = np.cumsum(sizes) - sizes
                known, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
                own = np.zeros(len(known), bool)
                a, b = [], []
                for i in np.flatnonzero(block == block.min()):
                    others = (labels != labels[i]) & ((block != block[i]) | (block.min() == block.max()))
                    if not others.any():
                        continue
                    mine = codes[first[i] : first[i] + sizes[i]]
                    own[mine] = True
                    common = np.add.reduceat(own[codes], first, dtype=np.int64)
                    own[mine] = False
                    for j in np.flatnonzero(others & (100 * common >= percent * (sizes[i] + sizes - common))):
                        if labels[j] != labels[i]:
                            a.append(ids[i])
                            b.append(ids[j])
                            labels[labels == labels[j]] = labels[i]
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    open_families = members.groupBy("family").agg(F.count("*").alias("n"), F.min("label").alias("x"), F.max("label").alias("y")).filter("n > 2 AND x < y").select("family")
    before = F.sum("n_shingles").over(Window.partitionBy("family").orderBy("id")) - F.col("n_shingles")
    placed = members.join(open_families, "family").select("family", "id", "label", F.floor(before / BLOCK_SHINGLES).alias("block"))
    blocks = placed.groupBy("family").agg(F.max("block").alias("last"))
    held = placed.join(blocks, "family").join(texts.dropDuplicates(["id"]), "id").select("family", "id", "label", "block", "last", "text")
    schema = "family long, id long, label long, block long, last long, set array<long>"
    dealt = held.mapInArrow(sets, schema).withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
    dealt = dealt.select(F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")).alias("pair"), "id", "label", "block", "set")
    return dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(link, "a long, b long")


def near_duplicates(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``id``, ``n_shingles`` and ``component_id``, the smallest id that a document reaches
    over links, itself included; one row per row of ``documents``. Ids are whole numbers.

    Equal sets count as one from the start, so copies cost no pairs. Two passes then look for links
    between different sets. The first follows one tree of candidates through each group of alike
    members in a bucket, so a large group costs as many pairs as it has members. Where some of these turn out
    too far apart, the second compares the full sets of all members of the tree that are not yet linked.

    A text without words, or NULL, is empty and linked with nothing; a text of fewer words than a
    shingle has one shingle, all its words. Case of A-Z does not count. Rows that share an id are one
    document, linked by whatever any of them is like. Rows without an id link nothing and have
    themselves, NULL, as component. An empty table gives an empty table.
    """
    signed = materialize(spark, signatures(documents, id_column, text_column, words), "signatures")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    name = ["n_shingles", "name_1", "name_2"]
    usable = signed.filter("n_shingles > 0 AND id IS NOT NULL")
    sets = usable.groupBy(*name).agg(F.min("id").alias("label"))
    # A band key is a function of the set, so any copy's will do: the one that stands for the set.
    standing = usable.join(sets.select(*name, F.col("label").alias("id")), [*name, "id"], "left_semi").select("id", "n_shingles", "packed", F.explode("bands").alias("bucket"))
    members = materialize(spark, sharing(standing, ["id"]), "buckets")
    proposed = meeting(members, ["id"]).mapInArrow(_propose(percent / 100), "a long, b long").distinct()
    tested = materialize(spark, _confirmed(proposed, texts, words, percent), "links")
    near = materialize(spark, components(spark, tested.filter("linked")), "components").withColumnRenamed("node", "id")
    families = materialize(spark, components(spark, tested), "components").select(F.col("node").alias("id"), F.col("component").alias("family"))
    labelled = families.join(near, "id", "left").join(usable.select("id", "n_shingles").dropDuplicates(["id"]), "id").select("family", "id", F.coalesce("component", "id").alias("label"), "n_shingles")
    more = _contested(labelled, texts, words, percent)
    same_set = usable.join(sets, name).select(F.col("id").alias("a"), F.col("label").alias("b"))
    links = tested.filter("linked").select("a", "b").unionAll(more).unionAll(same_set)
    found = materialize(spark, components(spark, links), "components")
    return signed.join(found.withColumnRenamed("node", "id"), "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def without_near_duplicates(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id; columns stay as they are.

    Documents without words stay, as do rows without an id. Rows that share an id stay or go together.
    """
    found = near_duplicates(spark, documents, id_column, text_column, words, percent)
    copies = found.filter("id <> component_id").select(F.col("id").alias("__copy")).distinct()
    return documents.join(copies, F.col(id_column).cast("long") == F.col("__copy"), "left_anti")
