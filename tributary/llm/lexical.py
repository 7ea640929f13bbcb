"""Ranked lexical search: the documents that score highest for each of many questions.

Tasks keep documents in segments with an inverted file of the questions' terms. For a question, bitmaps of its terms group the documents
by which terms they hold. Such a group can score at most the sum of its terms' highest scores, so groups are scored from the highest bound on, until no
other can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.llm.words import LETTERS, split_words, text_slices
from tributary.session import materialize

BLOCK_BYTES = 4 << 20  # bytes of questions answered in one pass over the documents
SEGMENT = 1 << 14  # documents whose inverted file is stored together
SEGMENT_POSTINGS = 1 << 21  # a segment ends with the document that brings it to this number
MASK_TERMS = 64  # a question's strongest terms tell groups apart; weaker ones add the same bound to each
FIRST_SCORED = 64  # documents scored before the bounds are looked at again; then eight times as many
_NO_ID = (1 << 63) - 1  # stands for a missing id, after all others

_SEGMENT = "documents long, words long, terms array<int>, holders array<int>, ids binary, lengths binary, members binary, counts binary"


@dataclass
class Questions:
    """Questions of one block: their names, and the numbers of the terms of each; a term's number is its place among the sorted hashes."""

    names: list[str | None]
    hashes: np.ndarray
    terms: list[np.ndarray]


def _questions(rows: list) -> Questions:
    words = split_words(pa.array([r["text"] for r in rows], pa.string()), LETTERS)
    hashes, number = np.unique(words.hashes, return_inverse=True)
    held: dict[str | None, list[np.ndarray]] = {}
    for r, a, b in zip(rows, words.first[:-1], words.first[1:], strict=True):
        held.setdefault(r["item"], []).append(number[a:b])
    return Questions(list(held), hashes, [np.unique(np.concatenate(x)) for x in held.values()])


def _segments(documents: DataFrame, hashes) -> DataFrame:
    """Inverted files of the terms in ``hashes``: per segment its number of documents with words, of words, the terms found and how many documents hold each."""

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, held, size, postings = hashes.value, [], 0, 0

        def segment() -> pa.RecordBatch:
            ids, lengths, members, terms, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            by_term = np.lexsort((members, terms))
            found, first = np.unique(terms[by_term], return_index=True)
            values = [[np.count_nonzero(lengths)], [lengths.sum()], [found], [np.diff(first, append=len(terms))]]
            columns = [pa.array(v, t) for v, t in zip(values, (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())), strict=True)]
            packed = [ids, lengths, members[by_term].astype(np.int32), counts[by_term].astype(np.int32)]
            return pa.RecordBatch.from_arrays([*columns, *(pa.array([x.tobytes()], pa.binary()) for x in packed)], names=["documents", "words", "terms", "holders", "ids", "lengths", "members", "counts"])

        for batch in text_slices(batches, "text"):
            words = split_words(batch.column("text"), LETTERS)
            text_of = np.repeat(np.arange(batch.num_rows), words.counts())
            number = np.minimum(np.searchsorted(wanted, words.hashes), len(wanted) - 1)
            known = wanted[number] == words.hashes
            pairs, counts = np.unique(text_of[known] * len(wanted) + number[known], return_counts=True)
            of, term = np.divmod(pairs, len(wanted))
            held.append((batch.column("id").to_numpy(), words.counts().astype(np.int64), of + size, term, counts))
            size, postings = size + batch.num_rows, postings + len(pairs)
            if size >= SEGMENT or postings >= SEGMENT_POSTINGS:
                yield segment()
                held, size, postings = [], 0, 0
        if held:
            yield segment()

    return documents.mapInArrow(post, _SEGMENT)


def presence_masks(members: list[np.ndarray], size: int) -> np.ndarray:
    """For each of ``size`` documents, a bit for every one of up to 64 terms that it holds; ``members`` lists the documents with each term."""
    present = np.zeros((size, 64), bool)
    for bit, held in enumerate(members):
        present[held, bit] = True
    return np.packbits(present, axis=1, bitorder="little").view("<u8").ravel()


def best_documents(members: list[np.ndarray], scores: list[np.ndarray], size: int, least: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a segment that can be among the ``count`` best, and their scores.

    ``members`` are the documents that hold each of a question's terms, ``scores`` what the term gives to each of them. Documents under ``least`` may be left out.
    """
    top = np.array([x.max(initial=0) for x in scores])
    strongest = np.argsort(-top, kind="stable")[:MASK_TERMS]
    masks, group = np.unique(presence_masks([members[k] for k in strongest], size), return_inverse=True)
    bits = np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, : len(strongest)]
    bound = (bits @ top[strongest] + (top.sum() - top[strongest].sum()))[group]
    order = np.argsort(-bound, kind="stable")
    total, done, step = np.zeros(size, np.int64), 0, FIRST_SCORED
    while done < size and bound[order[done]] >= max(least, 1):
        chosen = np.zeros(size, bool)
        chosen[order[done : done + step]] = True
        for held, score in zip(members, scores, strict=True):
            here = chosen[held]
            total[held[here]] += score[here]
        done, step = done + step, 8 * step
        if done >= count:
            least = max(least, int(np.partition(total[order[:done]], -count)[-count]) if done < size else 0)
    found = np.flatnonzero(total >= max(least, 1))
    return found, total[found]


def ranked(spark: SparkSession, documents: DataFrame, questions: DataFrame, count: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``count`` documents with the highest scores above 0 for each question: columns ``item``, ``rank`` (from 1), ``id`` and ``score``; equal scores by ascending id.

    Terms are runs of digits, letters and characters beyond ASCII, regardless of the case of A-Z, and count once in a question. A term's weight falls with the number of documents that hold it; its
    score in a document grows with its occurrences, up to a limit, and falls with the document's length against the average:
    ``weight * ((10**9 * occurrences) div (1000 * occurrences + 8 * m))``, where ``m = 10 + (90 * length * documents) div words``.

    Questions that share an id are one, with the terms of all; a question without an id is one too. Nothing is found for a question without terms. A document without an id comes
    after others with its score; rows that share an id are documents of their own. All documents count in the statistics. Questions of over 4 MB of text are answered in
    blocks of about that size, with a pass over the documents for each.
    """
    items = questions.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")).filter("text IS NOT NULL")
    texts = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_column).alias("text"))
    fields = "item string, id long, score long"
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    found = spark.createDataFrame([], fields)
    for k in range(blocks):
        asked = _questions(items.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).collect())
        if not len(asked.hashes):
            continue
        segments = materialize(spark, _segments(texts, spark.sparkContext.broadcast(asked.hashes)), "postings")
        n_documents, n_words = segments.agg(F.sum("documents"), F.sum("words")).first()
        if not n_words:
            continue
        # One row for each term of the block's questions.
        holders = segments.select(F.inline(F.arrays_zip("terms", "holders"))).groupBy("terms").agg(F.sum("holders").alias("n")).collect()
        weights = np.zeros(len(asked.hashes), np.int64)
        for r in holders:
            weights[r["terms"]] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * r["n"] + 1)))
        block = spark.sparkContext.broadcast((asked, weights))

        def look(batches: Iterable[pa.RecordBatch], block=block, n_documents=n_documents, n_words=n_words) -> Iterator[pa.RecordBatch]:
            asked, weights = block.value
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked.names]
            for row in (row for batch in batches for row in batch.to_pylist()):
                ids, lengths = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
                members, counts = np.frombuffer(row["members"], np.int32), np.frombuffer(row["counts"], np.int32).astype(np.int64)
                ends = np.cumsum(row["holders"])
                m = 10 + 90 * lengths * n_documents // n_words
                score = np.repeat(weights[row["terms"]], row["holders"]) * (10**9 * counts // (1000 * counts + 8 * m[members]))
                ranges = {term: slice(end - n, end) for term, end, n in zip(row["terms"], ends.tolist(), row["holders"], strict=True)}
                for q, terms in enumerate(asked.terms):
                    here = [ranges[t] for t in terms.tolist() if t in ranges]
                    if not here:
                        continue
                    old_ids, old = best[q]
                    at, new = best_documents([members[x] for x in here], [score[x] for x in here], len(ids), int(old[-1]) if len(old) == count else 1, count)
                    all_ids, all_scores = np.append(old_ids, ids[at]), np.append(old, new)
                    top = np.lexsort((all_ids, -all_scores))[:count]
                    best[q] = all_ids[top], all_scores[top]
            names = [name for name, (ids, _) in zip(asked.names, best, strict=True) for _ in ids]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array(np.concatenate(x)) for x in zip(*best, strict=True))], names=["item", "id", "score"])

        columns = ["terms", "holders", "ids", "lengths", "members", "counts"]
        found = found.unionAll(materialize(spark, segments.select(*columns).mapInArrow(look, fields), "ranked"))
    order = [F.col("score").desc(), F.col("id")]
    for part in (F.pmod(F.xxhash64("id"), F.lit(64)), F.lit(0)):  # the best of each part first, so that no task ranks what all tasks found
        found = found.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*order))).filter(F.col("rank") <= count)
    return found.select(F.col("item").cast(questions.schema[item_column].dataType).alias("item"), "rank", F.nullif("id", F.lit(_NO_ID)).alias("id"), "score")
