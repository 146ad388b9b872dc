"""Toxicity by the nearest labelled examples.

The terms of a text are its words, and the first letters of its longer words, so that compounds and
inflections count too, with how often these occur: once, or at least 2, 4 or 8 times. A text is
compared with all examples, toxic and clean, by the exact cosine of TF-IDF vectors over every term
of the examples. Terms that occur more in toxic examples than usual weigh more, the surer the more
examples show it; no term is left out, so a rare insult still counts. The nearest examples' labels,
weighted by closeness and drawn towards the usual rate, give the score, and the examples serve as
evidence.

Examples lie in kinds of similar texts, so that most examples of a kind share its common terms. The
weights of these lie in one matrix for each kind, which compares many texts at once; all others lie in
postings.
"""

from __future__ import annotations

import contextlib
import math
import mmap
import os
import pickle
import re
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.inputs import in_fold, labelled_texts, read_table
from lectern.llm.warc import storage
from lectern.session import new_snapshot_path

WORD = re.compile(r"[^\W\d_]+")
STEM = 5
BLOCK = 64
#: Kinds of examples.
KINDS = 8
#: Terms of each kind whose weights lie in a matrix.
COMMON = 512
#: Texts compared at once.
GROUP = 256
#: Postings added up at once, few enough to stay in the processor's cache.
ADDED = 1 << 16
POSTING = np.dtype([("place", np.int32), ("weight", np.float32)])
#: Pieces of text whose terms are remembered.
REMEMBERED = 100_000
#: Bytes written at once.
PART_BYTES = 32 << 20
#: Weight of a term that tells nothing about toxicity, against 1 for one that surely does.
PLAIN = 0.05
#: Evidence, in nats, at which a term has half of the weight that it can gain.
HALF_SURE = 30


def terms_of(text: str) -> Counter:
    """Times each word and each stem occurs in the text. Stems end in ``-`` and the times reached."""
    words = Counter(WORD.findall(text.lower()))
    stems = Counter()
    for word, n in words.items():
        if len(word) > STEM:
            stems[word[:STEM]] += n
    for stem, n in stems.items():
        for times in (1, 2, 4, 8):
            if n >= times:
                words[f"{stem}-{times}"] = 1
    return words


def code_terms(found: list[Counter]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text, and the terms' hashes and times, one text after the other."""
    sizes = np.array([len(f) for f in found], np.int64)
    codes = np.fromiter((xxhash.xxh3_64_intdigest(t) for f in found for t in f), np.uint64, sizes.sum())
    return sizes, codes.view(np.int64), np.fromiter((n for f in found for n in f.values()), np.int32, sizes.sum())


class Pieces(dict):
    """Hashes of the words, and of the first terms of the stems, in text between two blanks."""

    def __missing__(self, piece: str) -> tuple[tuple[int, ...], tuple[int, ...]]:
        words, stems = WORD.findall(piece), []
        for word in words:
            if len(word) > STEM:
                stems.append(signed_hash(f"{word[:STEM]}-1"))
                _stems[stems[-1]] = word[:STEM]
        found = self[piece] = tuple(map(signed_hash, words)), tuple(stems)
        return found


_stems: dict[int, str] = {}
_pieces = Pieces()


def signed_hash(term: str) -> int:
    code = xxhash.xxh3_64_intdigest(term)
    return code - (1 << 64) if code >> 63 else code


def code_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same as ``code_terms`` of the texts' terms but for their order, without naming each term."""
    sizes, codes, times = [], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    for text in texts:
        if len(_pieces) >= REMEMBERED:
            _pieces.clear()
            _stems.clear()
        found = list(map(_pieces.__getitem__, text.lower().split()))
        words, stems = (np.unique(np.fromiter(chain.from_iterable(map(itemgetter(i), found)), np.int64), return_counts=True)
                        for i in (0, 1))
        often = stems[1] >= 2
        more = [signed_hash(f"{_stems[code]}-{reached}") for code, n in zip(stems[0][often].tolist(), stems[1][often].tolist())
                for reached in (2, 4, 8) if n >= reached]
        codes += words[0], stems[0], np.array(more, np.int64)
        times += words[1].astype(np.int32), np.ones(len(stems[0]) + len(more), np.int32)
        sizes.append(len(words[0]) + len(stems[0]) + len(more))
    return np.array(sizes, np.int64), np.concatenate(codes), np.concatenate(times)


def evidence(texts: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """How surely a term marks toxic texts, in nats: Chernoff's bound on getting there by chance."""
    part, least = toxic / texts, 1e-12
    surprise = texts * (part * np.log(part / (share + least) + least)
                        + (1 - part) * np.log((1 - part) / (1 - share + least) + least))
    return np.where(part > share, np.maximum(surprise, 0), 0.0)


def slices(length: int, step: int = 1 << 20) -> list[slice]:
    """Pieces in which long arrays are worked on."""
    return [slice(start, min(start + step, length)) for start in range(0, length, step)]


def mapped(file: IO[bytes], kind: np.dtype) -> np.ndarray:
    """The numbers in a temporary file. The system may write them out when memory is short."""
    file.flush()
    return np.frombuffer(mmap.mmap(file.fileno(), 0), kind) if os.fstat(file.fileno()).st_size else np.empty(0, kind)


def on_disk(kind: np.dtype, *shape: int) -> np.ndarray:
    """Zeros in a temporary file, which is gone with the array."""
    with tempfile.TemporaryFile() as file:
        file.truncate(math.prod(shape) * np.dtype(kind).itemsize)
        return mapped(file, kind).reshape(shape)


def kinds_of(vectors: np.ndarray, turns: int = 10) -> np.ndarray:
    """Kind of each column: which of a few mean directions is nearest. Only speed depends on it."""
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-12)
    means = vectors[:, np.linspace(0, vectors.shape[1] - 1, KINDS).astype(int)]
    for _ in range(turns):
        kind = np.argmax(means.T @ vectors, axis=0)
        means = vectors @ np.eye(KINDS, dtype=np.float32)[kind]
        means /= np.maximum(np.linalg.norm(means, axis=0), 1e-12)
    return kind


@dataclass
class ExampleIndex:
    """All labelled examples, with the weights of all their terms."""

    codes: np.ndarray          # hashes of the terms, ascending
    gain: np.ndarray           # by term, IDF times what it tells about toxicity
    marks: np.ndarray          # by term, whether it is in toxic examples more often than chance allows
    column: np.ndarray         # by term, its number among those that are common in any kind, or -1
    common: list[np.ndarray]   # by kind, the numbers of its common terms
    matrices: list[np.ndarray]  # by kind, (common terms, examples); the examples' places follow on each other
    starts: np.ndarray         # by term, where its postings start; the end of all as last
    postings: np.ndarray       # places and weights of examples, packed; unit length by example, with the matrices
    order: np.ndarray          # by place, the example's number among all, which are sorted by id
    ids: np.ndarray
    toxic: np.ndarray
    rate_without: float        # toxic share of the examples without terms
    rate: float

    @classmethod
    def build(cls, ids: np.ndarray, toxic: np.ndarray, sizes: np.ndarray, codes: np.ndarray,
              times: np.ndarray) -> ExampleIndex:
        """From the examples' ids and labels, and their terms as ``code_terms`` returns them."""
        pieces = slices(len(codes))
        known = np.unique(np.concatenate([np.unique(codes[part]) for part in pieces] or [codes]))
        order, ends = np.argsort(ids, kind="stable"), np.cumsum(sizes)  # equally near examples are taken by id
        place = np.argsort(order).astype(np.int32)
        ids, toxic, without = ids[order], toxic[order], toxic[sizes == 0]
        owner, term, weights = (on_disk(kind, len(codes)) for kind in (np.int32, np.int32, np.float32))
        texts, marked = np.zeros(len(known), np.int64), np.zeros(len(known))
        for part in pieces:
            term[part] = np.searchsorted(known, codes[part])
            owner[part] = place[np.searchsorted(ends, np.arange(part.start, part.stop), "right")]
            texts += np.bincount(term[part], minlength=len(known))
            marked += np.bincount(term[part], toxic[owner[part]], len(known))
        sure = evidence(texts, marked, toxic.mean() if len(ids) else 0.0)
        gain = (np.log((1 + len(ids)) / (1 + texts)) + 1) * (PLAIN + sure / (sure + HALF_SURE))
        marks = (sure > np.log(len(known) + 1)) & (marked >= 0.5 * texts)

        length = np.zeros(len(ids))
        for part in pieces:
            weights[part] = (1 + np.log(times[part])) * gain[term[part]]
            length += np.bincount(owner[part], weights[part] ** 2, len(ids))
        column = np.full(len(known), -1, np.int32)
        common = np.argsort(-texts, kind="stable")[:COMMON // 2]
        column[common] = np.arange(len(common))
        vectors = np.zeros((len(common), len(ids)), np.float32)
        for part in pieces:
            weights[part] /= np.sqrt(length)[owner[part]]
            inside = column[term[part]] >= 0
            vectors[column[term[part][inside]], owner[part][inside]] = weights[part][inside]
        kind = kinds_of(vectors) if vectors.size else np.zeros(len(ids), int)
        del vectors

        order = np.argsort(kind, kind="stable")
        place = np.argsort(order).astype(np.int32)
        for part in pieces:
            owner[part] = place[owner[part]]
        bounds = np.append(0, np.cumsum(np.bincount(kind, minlength=KINDS)))
        common, matrices = [], []
        for start, end in zip(bounds, bounds[1:]):
            own, often = [np.flatnonzero((owner[part] >= start) & (owner[part] < end)) + part.start for part in pieces], 0
            for at in own:
                often = often + np.bincount(term[at], minlength=len(known))
            common.append(np.argsort(-often, kind="stable")[:COMMON] if own else np.empty(0, int))
            column[:] = -1
            column[common[-1]] = np.arange(len(common[-1]))
            matrices.append(on_disk(np.float32, len(common[-1]), end - start))
            for at in own:
                at = at[column[term[at]] >= 0]
                matrices[-1][column[term[at]], owner[at] - start] = weights[at]
                term[at] = -1  # not among the postings
        every = np.unique(np.concatenate(common))
        column[:] = -1
        column[every] = np.arange(len(every))

        starts, postings = np.zeros(len(known) + 1, np.int64), on_disk(POSTING, len(codes))
        for terms in slices(len(known), len(known) // 16 + 1):
            inside = np.concatenate([np.flatnonzero((term[part] >= terms.start) & (term[part] < terms.stop)) + part.start for part in pieces])
            inside = inside[np.argsort(term[inside], kind="stable")]
            first = starts[terms.start]
            starts[terms.start + 1:terms.stop + 1] = first + np.cumsum(np.bincount(term[inside] - terms.start, minlength=terms.stop - terms.start))
            postings["place"][first:first + len(inside)] = owner[inside]
            postings["weight"][first:first + len(inside)] = weights[inside]
        rate = (toxic.sum() + 1) / (len(ids) + 20)
        return cls(known, gain, marks, column, [column[terms] for terms in common], matrices, starts,
                   postings[:starts[-1]].view(np.int64), order, ids, toxic,
                   float((without.sum() + rate) / (len(without) + 1)), float(rate))

    def look_up(self, codes: np.ndarray) -> np.ndarray:
        """Numbers of the terms, -1 for those that no example has."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, at, -1)

    def nearest(self, queries: list[tuple[np.ndarray, np.ndarray]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Numbers and cosines of the examples nearest to each query of term numbers and times."""
        common, rest = np.zeros((len(queries), self.column.max(initial=-1) + 1), np.float32), []
        for i, (terms, times) in enumerate(queries):
            query = (1 + np.log(times)) * self.gain[terms]
            query = (query / max(np.linalg.norm(query), 1e-12)).astype(np.float32)
            dense = self.column[terms] >= 0
            common[i, self.column[terms[dense]]] = query[dense]
            rest.append((terms, query))
        cosines, found = np.zeros((len(queries), -(-len(self.ids) // BLOCK) * BLOCK), np.float32), []
        start = 0
        for terms, matrix in zip(self.common, self.matrices):
            end = start + matrix.shape[1]
            np.matmul(common[:, terms], matrix, out=cosines[:, start:end])
            start = end
        for row, (terms, query) in zip(cosines, rest):
            starts, ends = self.starts[terms], self.starts[terms + 1]
            portion = np.cumsum(ends - starts) // ADDED
            cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(terms)]
            parts = [slice(*bounds) for bounds in zip(starts.tolist(), ends.tolist())]
            for first, last in zip(cuts, cuts[1:]):
                if first < last:
                    own = np.concatenate([self.postings[part] for part in parts[first:last]]).view(POSTING)
                    row += np.bincount(own["place"], own["weight"] * np.repeat(query[first:last], (ends - starts)[first:last]), len(row))
            # As many blocks reach the bound as examples are wanted, so the nearest reach it too.
            best = np.sort(row.reshape(-1, BLOCK).max(1))[-most:]
            places = np.flatnonzero(row >= max(best.min(initial=np.inf), 1e-12)) if len(best) == most else np.flatnonzero(row > 0)
            places = places[np.lexsort((self.order[places], -row[places]))[:most]]
            found.append((self.order[places], row[places].astype(float)))
        return found

    def marking(self, text: str) -> list[str]:
        """The terms of a text that mark toxic examples."""
        names = terms_of(text)
        terms = self.look_up(code_terms([names])[1])
        return sorted(name for name, term in zip(names, terms) if term >= 0 and self.marks[term])

    def score(self, texts: list[str], most: int = 15) -> list[tuple[float, list[str], list[int]]]:
        """Toxicity from 0 to 1, the terms that mark it, and the nearest examples' ids of each text."""
        sizes, codes, times = code_texts(texts)
        terms, ends = self.look_up(codes), np.cumsum(sizes)
        queries, marking = [], []
        for text, start, end in zip(texts, ends - sizes, ends):
            known = terms[start:end] >= 0
            own = terms[start:end][known]
            queries.append((own, times[start:end][known]))
            marking.append(self.marking(text) if self.marks[own].any() else [])
        out = []
        for (own, _), marks, (places, cosines) in zip(queries, marking, self.nearest(queries, most)):
            votes = cosines ** 2
            score = (votes @ self.toxic[places] + 0.5 * self.rate) / (votes.sum() + 0.5) if len(own) else self.rate_without
            out.append((float(score), marks, self.ids[places].tolist()))
        return out


def fit_examples(docs: DataFrame, labels: DataFrame, folds: int = 3, held: int = 1, sample: int = 30_000) -> str:
    """Index at most about ``sample`` labelled texts by ``labels.toxic``, with all their terms.

    The index is built by one task, from no more than the sample, with its long arrays in temporary
    files. It is stored in the returned folder, which ``load_index`` reads, and never passes through
    the driver.
    """
    chosen = labelled_texts(docs, labels, "toxic", folds, held, sample)
    kinds = pa.schema([("doc_id", pa.int64()), ("label", pa.int32()), ("codes", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, codes, times = code_texts(batch.column("text").to_pylist())
            bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.ListArray.from_arrays(bounds, codes),
                                              pa.ListArray.from_arrays(bounds, times)], schema=kinds)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = f"{path}/{uuid.uuid4().hex}"  # a repeated task writes one of its own
        store_index(index_of(batches), folder)
        yield pa.RecordBatch.from_arrays([pa.array([folder])], ["folder"])

    coded = chosen.select(F.col("doc_id").cast("long").alias("doc_id"), "label", "text") \
        .mapInArrow(code, "doc_id long, label int, codes array<long>, times array<int>")
    path = new_snapshot_path(docs.sparkSession, "toxicity_examples")
    built = coded.repartition(1).mapInArrow(build, "folder string").collect()
    if not built:  # no labelled text, so no task had anything to index
        store_index(index_of(iter(())), path)
    return built[0]["folder"] if built else path


def index_of(batches: Iterator[pa.RecordBatch]) -> ExampleIndex:
    """The index of coded examples."""
    kinds = np.int64, float, np.int64, np.int64, np.int32
    with contextlib.ExitStack() as stack:
        files = [stack.enter_context(tempfile.TemporaryFile()) for _ in kinds]
        for batch in batches:
            sizes = pc.list_value_length(batch["codes"])
            parts = batch["doc_id"], batch["label"], sizes, batch["codes"].flatten(), batch["times"].flatten()
            for file, kind, part in zip(files, kinds, parts):
                file.write(part.to_numpy(zero_copy_only=False).astype(kind))
        return ExampleIndex.build(*map(mapped, files, kinds))


def store_index(index: ExampleIndex, folder: str) -> None:
    """Write each array to a file of its own, numbered from 1, and the rest to file 0."""
    arrays = []
    rest = pickle.dumps(index, 5, buffer_callback=arrays.append)
    store, folder = storage(folder)
    store.create_dir(folder, recursive=True)
    for number, data in enumerate([memoryview(rest), *(array.raw() for array in arrays)]):
        with store.open_output_stream(f"{folder}/{number}", compression=None) as out:
            for part in slices(len(data), PART_BYTES):
                out.write(data[part])


def load_index(path: str) -> ExampleIndex:
    """The stored index. Local files are mapped, so that all tasks of a machine share them."""
    store, folder = storage(path)
    files = sorted(store.get_file_info(fs.FileSelector(folder)), key=lambda file: int(file.base_name))

    def data(file: fs.FileInfo) -> pa.Buffer:
        if not file.size:
            return pa.py_buffer(b"")
        with pa.memory_map(file.path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(file.path) as stored:
            return stored.read_buffer()

    rest, *arrays = map(data, files)
    return pickle.loads(rest, buffers=arrays)


def scorer(path: str):
    """A function from a text column to ``struct<score, terms, examples>``; a null text is an empty one.

    ``path`` is the folder of the stored examples, which all machines must be able to read. A task
    holds them only while it runs, so they take no memory from later stages.
    """
    @F.arrow_udf("score double, terms array<string>, examples array<long>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = load_index(path)
        for batch in batches:
            texts = batch.fill_null("").to_pylist()
            rows = [row for i in range(0, len(texts), GROUP) for row in index.score(texts[i:i + GROUP])]
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in rows], pa.float64()), pa.array([r[1] for r in rows], pa.list_(pa.string())),
                 pa.array([r[2] for r in rows], pa.list_(pa.int64()))], ["score", "terms", "examples"])

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held: int = 1,
                   threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted, terms, examples`` of every document.

    ``terms`` are those in the text that mark toxic examples, and ``examples`` the ids of the
    nearest labelled texts.
    Fold ``held`` is never learned from.
    """
    score = scorer(fit_examples(docs, labels, folds, held))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), folds, held).alias("held_out"), score("text").alias("found"))
    return scored.select("doc_id", "held_out", "found.score",
                         (F.col("found.score") >= threshold).cast("int").alias("predicted"),
                         "found.terms", "found.examples")


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
