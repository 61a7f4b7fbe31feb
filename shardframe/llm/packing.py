"""Packing documents into training sequences of equal length and even attention cost.

A piece of n tokens costs n + n^2 / ``QUADRATIC``: a linear part for the dense layers and a
quadratic part for attention. Documents longer than a sequence are cut. What remains is
assigned in descending order, each piece to the cheapest sequence with room for it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardframe.llm.batches import slices

#: Piece length at which attention costs as much as the linear part.
QUADRATIC = 2048
#: Tokens that are packed together; each such group leaves less than one sequence of padding.
GROUP_TOKENS = 1_000_000
#: How the vocabulary's byte-level BPE cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """Token ids of a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    The merges run in ``tiktoken``, about five times as fast; texts that its pattern engine
    refuses, such as megabytes of blanks, go through ``tokenizers`` itself. A special token that is
    written out in a text becomes that token.
    """

    def __init__(self, vocabulary: str) -> None:
        import tiktoken

        model = json.loads(vocabulary)
        self.special = {x["content"]: x["id"] for x in model.get("added_tokens", [])}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
        others = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in self.special}
        self.vocabulary, self.slow = vocabulary, None
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def ids(self, text: str) -> np.ndarray:
        try:
            if any(t in text for t in self.special):
                return np.array(self.fast.encode(text, allowed_special="all"), np.uint32)
            return np.array(self.fast.encode_ordinary(text), np.uint32)
        except BaseException as e:  # the engine's panics are no ordinary exceptions
            if isinstance(e, KeyboardInterrupt | SystemExit | MemoryError):
                raise
            if self.slow is None:
                from tokenizers import Tokenizer

                self.slow = Tokenizer.from_str(self.vocabulary)
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


def placed(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every document once.

    A piece is cut only if no sequence has room for all of it, so all sequences but the emptiest
    end up full or nearly so.
    """
    pieces, rest, n = [], [], 0
    for i, length in enumerate(lengths.tolist()):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((i, start, capacity, n, 0))
            n += 1
        if length % capacity:
            rest.append((length % capacity, i, length - length % capacity))
    shared = -(-sum(r[0] for r in rest) // capacity)
    used, cost = np.zeros(shared, np.int64), np.zeros(shared)
    for length, i, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            fits = np.flatnonzero(used + length <= capacity)
            at = int(fits[cost[fits].argmin()]) if len(fits) else int(used.argmin())
            part = min(length, capacity - int(used[at]))
            pieces.append((i, start, part, n + at, int(used[at])))
            used[at] += part
            cost[at] += part + part * part / QUADRATIC
            start, length = start + part, length - part
    return pieces


def packed(documents: DataFrame, vocabulary_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Every document's tokens and a closing ``end_id``, in sequences of at most ``capacity``.

    Returns a row per piece: doc_id, start (tokens of the document before it), length, ids (the
    piece's ids as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset. A null
    text is empty: one ``end_id``. Repeated rows are packed as often as they occur, and an empty
    table gives no sequence.

    Documents are packed where they are read: a task fills its sequences from groups of
    ``GROUP_TOKENS``, and no text or token is shuffled.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        sent = documents.sparkSession.sparkContext.broadcast(f.read())
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, docs, held, first = ByteBpe(sent.value), [], 0, 0

        def group() -> pa.RecordBatch:
            nonlocal first
            pieces = placed(np.array([len(ids) for _, ids in docs]), capacity)
            doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces, strict=True))
            ids = [docs[i][1][s : s + n].tobytes() for i, s, n, _, _ in pieces]
            keys = pa.array([docs[i][0] for i in doc], kind)
            sizes = np.array([len(docs[i][1]) for i in doc], np.int64)
            out = pa.RecordBatch.from_arrays([keys, pa.array(start), pa.array(length), pa.array(ids, pa.binary()), pa.array(sizes), pa.array(sequence + first), pa.array(offset)], names)
            first += int(sequence.max()) + 1
            return out

        for part in slices(batches):
            kind = part.column(0).type
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                ids = np.append(coder.ids(text or ""), np.uint32(end_id)).astype("<u4")
                docs.append((key, ids))
                held += len(ids)
                if held >= GROUP_TOKENS:
                    yield group()
                    docs, held = [], 0
        if docs:
            yield group()

    pieces = documents.select("doc_id", "text").mapInArrow(pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    # The task's number makes sequences of different tasks distinct.
    return pieces.withColumn("sequence_id", F.shiftleft(F.spark_partition_id().cast("long"), 36) + F.col("sequence_id"))
