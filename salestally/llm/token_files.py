"""Token ids of a corpus in files: grammar-compressed blocks of whole documents, in order of doc_id."""

from __future__ import annotations

import functools
import itertools
import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestally.llm.grammar import compress, expand, expand_range
from salestally.llm.tables import id_and_text, read
from salestally.sources.tables import new_work_dir

END_ID = 1
#: Ids after which a block is closed, and texts that are encoded together.
BLOCK_IDS, _TOGETHER = 1 << 18, 2048
#: Words that an encoder remembers (about 200 MB), and the length of the longest one.
_REMEMBERED, _LONGEST = 1_000_000, 64

#: One row per block. ``part`` and ``start`` place it: parts follow each other, and a block starts after so many ids of
#: its part. ``symbols`` and ``rules`` are little-endian integers of ``width`` bytes.
FORMAT = (
    "part int, start long, doc_ids array<long>, n_ids array<int>, "
    "base int, width int, symbols binary, rules binary, rule_lengths array<int>"
)


class WordIds:
    """Encodes texts word by word and remembers the ids of the first words it meets, which are the frequent ones.

    For BPE tokenizers that split at spaces and between letters and punctuation,
    and mark the last token of a word in the vocabulary. New words of letters
    alone are encoded in lower case, together as one text, and cut apart at those
    marks. The punctuation that ends a word is encoded once for all words that it ends.
    """

    def __init__(self, tokenizer_file: str, word_end: str = "</w>") -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(word_end)]] = True
        self._ids = {"": b""}

    def _one_by_one(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _letters(self, words: list[str]) -> list[bytes]:
        """The ids of words that hold letters only."""
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self._ends[ids]) + 1) * 4
        if len(ends) != len(words):  # lower-casing has split a word
            return self._one_by_one(words)
        data, ends = ids.tobytes(), ends.tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of words that are not known yet."""
        ids, known, heads, ends, rest = self._ids, [], [], [], set()
        for word in words:
            head = word.rstrip(string.punctuation)
            lower = head.replace("Σ", "σ").lower()  # the tokenizer knows no final sigma here
            if lower.isalpha():
                known.append(word)
                heads.append(lower)
                ends.append(word[len(head) :])
            else:
                rest.add(word)
        letters = [head for head in set(heads) if head not in ids]
        ids.update(zip(letters, self._letters(letters), strict=True))
        rest = list(rest.union(end for end in set(ends) if end not in ids))
        ids.update(zip(rest, self._one_by_one(rest), strict=True))
        ids.update(zip(known, [ids[head] + ids[end] for head, end in zip(heads, ends, strict=True)], strict=True))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text is empty."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        numbered = words.flatten().dictionary_encode()
        distinct, number = numbered.dictionary.to_pylist(), numbered.indices.to_numpy()
        before = len(self._ids)
        self._learn([word for word in distinct if word not in self._ids])
        found = list(map(self._ids.__getitem__, distinct))
        for word in list(itertools.islice(reversed(self._ids), len(self._ids) - before)):
            if before > _REMEMBERED or len(word) > _LONGEST:
                del self._ids[word]
        ids = np.frombuffer(b"".join(found), "<u4")
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        n = size[number]
        ends = np.concatenate([[0], np.cumsum(n)])
        # Each id's place among those of the distinct words.
        at = np.repeat((np.cumsum(size) - size)[number] - ends[:-1], n) + np.arange(ends[-1])
        return np.split(ids[at], ends[words.offsets.to_numpy()[1:-1] - words.offsets[0].as_py()])[: len(texts)]


@functools.lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    """The encoder of this Python worker, which keeps the words it knows from task to task."""
    return WordIds(tokenizer_file)


def _block(part: int, start: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> pa.RecordBatch:
    together = np.concatenate(ids)
    symbols, rules, lengths = compress(together)
    base = int(together.max()) + 1
    width = 2 if base + len(rules) <= 1 << 16 else 4
    row = {
        "part": part, "start": start, "doc_ids": doc_ids, "n_ids": [len(x) for x in ids], "base": base, "width": width,
        "symbols": symbols.astype(f"<u{width}").tobytes(), "rules": rules.astype(f"<u{width}").tobytes(), "rule_lengths": lengths.tolist(),
    }
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32())]
    return pa.record_batch([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text, end it with ``end_id`` and write all ids to a new folder ``path``.

    Documents lie in ascending doc_id order, null first; a null text is empty.
    The files are Parquet tables of :data:`FORMAT`, so Spark's committer keeps
    them whole if an executor is lost, and they may lie in any store that Spark
    reaches. ``tokenizer_file`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start, end = _word_ids(tokenizer_file), TaskContext.get().partitionId(), 0, np.array([end_id], "<u4")
        doc_ids, ids, n = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                some = batch.slice(at, _TOGETHER)
                for doc_id, found in zip(some["doc_id"].to_pylist(), words.encode(some["text"]), strict=True):
                    doc_ids.append(doc_id)
                    ids.append(np.append(found, end))
                    n += len(ids[-1])
                    if n >= BLOCK_IDS:
                        yield _block(part, start, doc_ids, ids)
                        doc_ids, ids, start, n = [], [], start + n, 0
        if ids:
            yield _block(part, start, doc_ids, ids)

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, FORMAT).write.parquet(path)


def _symbols(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """A block's compressed sequence and its rules."""
    kind = f"<u{block['width']}"
    return np.frombuffer(block["symbols"], kind), np.frombuffer(block["rules"], kind).reshape(-1, 2).astype(np.int64)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``start`` counts the ids of all documents before it."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = expand(*_symbols(block), block["base"]).astype("<u4").tobytes()
                n = np.array(block["n_ids"], np.int64)
                ends = np.cumsum(n)
                parts = [ids[4 * (e - k) : 4 * e] for e, k in zip(ends.tolist(), n.tolist(), strict=True)]
                yield pa.record_batch(
                    {"doc_id": pa.array(block["doc_ids"], pa.int64()), "start": pa.array(block["before"] + block["start"] + ends - n), "n_tokens": pa.array(n), "ids": pa.array(parts, pa.binary())}
                )

    blocks = spark.read.schema(FORMAT).parquet(path)
    totals = blocks.select("part", F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    # One row per writing task, so it can be broadcast.
    return blocks.join(F.broadcast(before), "part").drop("rule_lengths").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id, n_tokens, ids`` of a few documents, without decoding the others in their blocks.

    The lengths stored with the rules tell where in the compressed sequence a
    document lies. Ids that the files lack give no row.
    """
    wanted = set(doc_ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                symbols, rules = _symbols(block)
                lengths, ends = np.array(block["rule_lengths"], np.int64), np.cumsum(block["n_ids"])
                rows = [(doc_id, n, int(end) - n) for doc_id, n, end in zip(block["doc_ids"], block["n_ids"], ends, strict=True) if doc_id in wanted]
                ids = [expand_range(symbols, rules, lengths, block["base"], start, start + n).astype("<u4").tobytes() for _, n, start in rows]
                yield pa.record_batch(
                    {"doc_id": pa.array([r[0] for r in rows], pa.int64()), "n_tokens": pa.array([r[1] for r in rows], pa.int64()), "ids": pa.array(ids, pa.binary())}
                )

    blocks = spark.read.schema(FORMAT).parquet(path)
    held = blocks.where(F.arrays_overlap("doc_ids", F.lit(list(wanted)).cast("array<long>")))
    return held.mapInArrow(decode, "doc_id long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as ids of ``word_bpe_49k.json`` in ``tokenizer_dir`` (default: $TOKENIZER_DIR) and read them back."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read(spark, tables_dir, "documents"), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
