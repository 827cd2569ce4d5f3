"""Token counts without tokenizing most words: known words count as one token, only the rest is merged."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm.tables import id_and_text, read

TOKEN_LIMIT = 4096
#: Merged words that a task remembers, and how long such a word may be.
_REMEMBERED, _LONGEST = 300_000, 48
_SPACE = "▁"
_PIECE_START = re.compile(" +[^ ]*")


class WordTokens(dict):
    """The number of tokens of each word for a SentencePiece BPE model.

    The model writes a space as a mark in front of the next word, so a text may
    be cut before each run of spaces if no vocabulary string holds a mark after
    another character. That is checked here for the whole vocabulary, as is
    which of its words encode alone as one token. Every other word is merged by
    the model when it is first met.
    """

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        super().__init__()
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("the vocabulary joins words, so words can't be counted one by one")
        words = [piece[1:] for piece in pieces if piece[:1] == _SPACE and piece[1:2] not in ("", _SPACE)]
        self.update({word: 1 for word, ids in zip(words, self._model.encode(words, num_threads=1), strict=True) if len(ids) == 1})

    def __missing__(self, word: str) -> int:
        n = len(self._model.encode(word)) if word else 1
        if len(word) <= _LONGEST and len(self) < _REMEMBERED:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a text, without special ones."""
        if not text:
            return 0
        text = text.replace(_SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            return sum(self[run[1:]] for run in _PIECE_START.findall(" " + text))
        return sum(map(self.__getitem__, text.split(" ")))


def token_counts(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row, for a SentencePiece BPE model.

    Counts whole texts as the library does, without begin or end tokens; special
    strings inside a text are ordinary text. A null text counts as empty and has
    no tokens. ``model_file`` must be readable at that path on every executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(model_file)
        for batch in batches:
            counts = [words.count(text.as_py() or "") for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": pa.array(counts, pa.int64())})

    rows = id_and_text(docs).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document for ``piece_bpe_32k.model`` in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read(spark, tables_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
