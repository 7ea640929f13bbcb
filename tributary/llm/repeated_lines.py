"""Find lines that repeat across documents, exactly or but for a few edits.

A line within ``edits`` edits of another shares with it at least one of ``edits + 1`` equal segments, at nearly the same place. So every line is
posted under its own segments and probes those that shorter or equally long lines could have (a segment-partition join). What meets and has
nearly the same bytes is verified by a banded, bit-parallel edit distance. Edits are counted in bytes of UTF-8, so an accented letter may count twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.llm.buckets import meeting, sharing
from tributary.llm.graph import components
from tributary.llm.words import PIECE, _powers, _VALUES, mixed, split_words, text_slices, whole_groups
from tributary.session import materialize

_byte = np.arange(256)
_INSIDE = _byte != 10
_FOLDED = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
BLOCK_BYTES = 1 << 20  # of a family's lines that a task compares with as many others


def segment(length: np.ndarray, k: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and size of the k-th of ``count`` segments of lines, of which the last ones are longer by one."""
    size, longer = length // count, length % count
    return k * size + np.maximum(0, k - (count - longer)), size + (k >= count - longer)


def shifts(edits: int) -> list[tuple[int, int, int]]:
    """How a line looks for segments of lines that are no longer: (difference in length, segment, shift of its place).

    If k segments before one are changed, the rest has at most ``edits - k`` edits left; this bounds how far a shared segment can have moved.
    """
    found = []
    for gap in range(edits + 1):
        for k in range(edits + 1):
            found.extend((gap, k, shift) for shift in range(max(-k, gap - (edits - k)), min(k, gap + edits - k) + 1))
    return found


def within(a: bytes, b: bytes, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions and replacements turn one line into the other.

    For every number of edits a word of bits tells which diagonals of the band can be reached; a column of the table costs a few operations.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    n = min(len(a), len(b))
    differ = np.flatnonzero(x[:n] != y[:n])
    start = int(differ[0]) if len(differ) else n
    x, y = x[start:], y[start:]
    # Bit d of equal[j]: y[j] equals the byte of x on diagonal d, which is j + d - edits.
    padded = np.concatenate([np.full(edits, 256), x, np.full(len(y) + edits + 1, 256)])
    equal = np.zeros(len(y), np.int64)
    for d in range(2 * edits + 1):
        equal |= (padded[d : d + len(y)] == y).astype(np.int64) << d
    full = (1 << (2 * edits + 1)) - 1
    reach = [((1 << (k + 1)) - 1) << edits & full for k in range(edits + 1)]  # k bytes of x left out
    for column in equal.tolist():
        before, last = reach, 0
        reach = []
        for k, old in enumerate(before):
            new = old & column
            if k:
                new |= before[k - 1] | before[k - 1] >> 1 | last << 1 & full
            reach.append(new)
            last = new
        if not last:
            return False
    return bool(reach[-1] >> (len(x) - len(y) + edits) & 1)


def _sketch(folded: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each line, 64 parities of its bytes' counts; an edit changes at most two."""
    return np.bitwise_xor.reduceat(np.uint64(1) << (folded * np.uint64(37) & np.uint64(63)), first)


def _postings(edits: int, shortest: int):
    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            lines = split_words(batch.column("text"), _INSIDE)
            _, at = np.unique(lines.hashes, return_index=True)
            at = np.sort(at[lines.ends[at] - lines.starts[at] >= shortest])
            if not len(at):
                continue
            begin, size, name = lines.starts[at], lines.ends[at] - lines.starts[at], lines.hashes[at]
            piece = np.cumsum(size) // PIECE
            found = []
            for p in np.unique(piece):
                own = np.flatnonzero(piece == p)
                ends = np.cumsum(size[own])
                first = ends - size[own]
                data = _FOLDED[lines.data[np.repeat(begin[own] - first, size[own]) + np.arange(ends[-1])]]
                power, inverse = _powers(1 << int(ends[-1]).bit_length())
                sums = np.zeros(len(data) + 1, np.uint64)
                np.cumsum(_VALUES[data] * power[: len(data)], out=sums[1:])
                sketch = _sketch(data.astype(np.uint64), first)
                for gap, k, shift in shifts(edits):
                    at_segment, long = segment(size[own] - gap, k, edits + 1)
                    i = at_segment + shift
                    fits = (i >= 0) & (i + long <= size[own])
                    i = (first + i)[fits]
                    key = mixed((sums[i + long[fits]] - sums[i]) * inverse[i] + ((size[own] - gap)[fits] * 64 + k).astype(np.uint64))
                    found.append((key, name[own][fits], sketch[fits], size[own][fits], np.full(len(i), gap == shift == 0)))
            key, names, sketches, sizes, posted = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(names.view(np.int64)), pa.array(sketches.view(np.int64)), pa.array(sizes.astype(np.int32)), pa.array(posted)], names=["bucket", "line", "sketch", "size", "posted"])

    return post


def _meet(edits: int):
    """Of lines in one bucket, pairs with nearly the same bytes: a spanning tree of each group of them, not all pairs."""

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            bucket, line, sketch, size, posted = (table.column(c).to_numpy() for c in ("bucket", "line", "sketch", "size", "posted"))
            sketch = sketch.view(np.uint64)
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            ends = np.append(starts[1:], len(bucket))
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            two = starts[ends - starts == 2]
            near = two[(posted[two] | posted[two + 1]) & (np.bitwise_count(sketch[two] ^ sketch[two + 1]) <= 2 * edits)]
            a.append(line[near])
            b.append(line[near + 1])
            for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2], strict=True):
                rest = np.arange(s, e)
                while len(rest) > 1:
                    reached, rest = [rest[0]], rest[1:]
                    while reached and len(rest):
                        i = reached.pop()
                        close = (posted[i] | posted[rest]) & (np.abs(size[i] - size[rest]) <= edits) & (np.bitwise_count(sketch[i] ^ sketch[rest]) <= 2 * edits)
                        a.append(np.full(close.sum(), line[i]))
                        b.append(line[rest[close]])
                        reached.extend(rest[close])
                        rest = rest[~close]
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return meet


def _linked(edits: int):
    """Links between the lines of a family, enough to join all that belong together; of two blocks, those across."""

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in whole_groups(batches, "pair"):
            pairs = held.column("pair").to_numpy()
            starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            a, b = [], []
            for s, e in zip(starts, np.append(starts[1:], len(pairs)), strict=True):
                table = held.slice(s, e - s)
                ids, block = table.column("line").to_numpy(), table.column("block").to_numpy()
                texts = [x.lower() for x in table.column("text").to_pylist()]
                data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
                sizes = np.array([len(x) for x in texts])
                sketch, label = _sketch(data, np.cumsum(sizes) - sizes), np.arange(len(ids))
                across = block.min() != block.max()
                for i in np.flatnonzero(block == block.min()):
                    close = (label != label[i]) & (np.bitwise_count(sketch ^ sketch[i]) <= 2 * edits) & (np.abs(sizes - sizes[i]) <= edits)
                    for j in np.flatnonzero(close & (block != block[i]) if across else close):
                        if label[j] != label[i] and within(texts[i], texts[j], edits):
                            a.append(ids[i])
                            b.append(ids[j])
                            label[label == label[j]] = label[i]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return link


def _place() -> Column:
    """Sorts lines by document and number; documents without an id come last."""
    return F.struct(F.col("id").isNull().alias("unnamed"), "id", "row", "line_no")


def line_classes(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", edits: int = 2, shortest: int = 24) -> DataFrame:
    """Every line: ``id``, ``row`` (numbers the rows of ``documents``, as ids can be NULL or shared), ``line_no`` (from 0, empty lines not counted), ``line`` (names its text)
    and ``class`` (names all lines it is linked with).

    Equal lines are linked, A-Z and a-z being equal, and so are lines of ``shortest`` bytes or more that ``edits`` edits part; classes join what links reach.
    In shorter lines a few edits make another word, so these are linked only when equal. NULL and empty texts have no lines; an empty table gives an empty table.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            lines = split_words(batch.column("text"), _INSIDE)
            of = np.repeat(np.arange(batch.num_rows), lines.counts())
            line_no = np.arange(len(of)) - lines.first[of]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(of)), batch.column("row").take(pa.array(of)), pa.array(line_no), pa.array(lines.hashes.view(np.int64))], names=["id", "row", "line_no", "line"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            lines, names, found = split_words(batch.column("text"), _INSIDE), [], []
            for r, wanted in enumerate(batch.column("wanted").to_pylist()):
                for no in wanted:
                    k = lines.first[r] + no
                    if k < lines.first[r + 1]:
                        names.append(lines.hashes[k])
                        found.append(lines.data[lines.starts[k] : lines.ends[k]].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(np.array(names, np.uint64).view(np.int64)), pa.array(found, pa.binary())], names=["line", "text"])

    occurrences = materialize(spark, texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(places, "id long, row long, line_no long, line long"), "lines")
    posted = texts.select("text").mapInArrow(_postings(edits, shortest), "bucket long, line long, sketch long, size int, posted boolean")
    shared = materialize(spark, sharing(posted, ["line", F.desc("posted")], repeats="line"), "postings")  # a line can come from many documents
    met = meeting(shared, ["line"]).mapInArrow(_meet(edits), "a long, b long")
    families = materialize(spark, components(spark, met.distinct()), "families").withColumnRenamed("node", "line")
    # The text of each line in a family, from the first document that has it; where none has an id, from all without one.
    first = occurrences.join(families, "line", "left_semi").groupBy("line").agg(F.min(_place()).alias("at"))
    wanted = first.groupBy(F.col("at.id").alias("of")).agg(F.collect_set("at.line_no").alias("wanted"))
    cuts = texts.join(wanted, F.col("id").eqNullSafe(F.col("of"))).select("text", "wanted").mapInArrow(cut, "line long, text binary").dropDuplicates(["line"])
    before = F.sum(F.octet_length("text")).over(Window.partitionBy("family").orderBy("line")) - F.octet_length("text")
    members = materialize(spark, cuts.join(families.withColumnRenamed("component", "family"), "line").select("family", "line", "text", F.floor(before / BLOCK_BYTES).alias("block")), "members")
    blocks = members.groupBy("family").agg(F.max("block").alias("last"))
    dealt = members.join(blocks, "family").withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
    dealt = dealt.select(F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")).alias("pair"), "line", "block", "text")
    links = dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(_linked(edits), "a long, b long")
    classes = materialize(spark, components(spark, links), "classes").select(F.col("node").alias("line"), F.col("component").alias("class"))
    return occurrences.join(classes, "line", "left").select("id", "row", "line_no", "line", F.coalesce("class", "line").alias("class"))


def repeated_lines(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """The lines to drop so that one of each class stays, in the document with the smallest id.

    One row per row of ``documents``: ``id``, ``n_lines`` and an array ``repeated`` of line numbers, empty for a document that keeps all. Rows without an id are documents
    of their own, which keep a line only if no document with an id has it.
    """
    lines = materialize(spark, line_classes(spark, documents, id_column, text_column, **settings).drop("line"), "lines")
    kept = lines.groupBy("class").agg(F.min(_place()).alias("kept"))
    marked = lines.join(kept, "class").withColumn("line_no", F.when(_place() != F.col("kept"), F.col("line_no")))
    found = marked.groupBy("id", "row").agg(F.count("*").alias("n_lines"), F.array_sort(F.collect_list("line_no")).alias("repeated")).drop("row")
    without = documents.filter(F.coalesce(F.ltrim(F.col(text_column), F.lit("\n")), F.lit("")) == "")
    return found.unionAll(without.select(F.col(id_column).cast("long"), F.lit(0).cast("long"), F.array().cast("array<long>")))
