"""Pack documents into training windows of several context sizes.

Each document goes to the smallest context that holds it; longer ones first fill
whole windows of the largest context. The documents of each context open windows
of its size, longest first. What a window has left is filled with whole shorter
documents, mostly of shorter contexts, the largest that fits first, and at last
with the beginning of another document, so windows are full to the token. The
windows are then dealt to training steps of about equal size, context mix and
attention cost. Every task packs its own documents; no text is shuffled.
"""

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.support import slices

CONTEXTS = (1024, 512, 256)
STEP_TOKENS = 1 << 18
#: A task packs its documents in groups of at least this many tokens.
GROUP_TOKENS = 1 << 22
#: How byte-level tokenizers cut texts before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, context int, step bigint"
#: A document's part in a window: its number, and the part's first token and length.
Piece = tuple[int, int, int]


@lru_cache(maxsize=2)
def byte_encoding(model: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level tokenizer, given as the text of its JSON file.

    The encoder merges by id and is several times faster than the tokenizer
    itself. ValueError if that could give other ids.
    """
    parts = json.loads(model)
    cut, merges, vocabulary = parts["pre_tokenizer"], parts["model"]["merges"], parts["model"]["vocab"]
    made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if parts["normalizer"] or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or made != sorted(made):
        raise ValueError("not a plain byte-level tokenizer with its merges in the order of their ids")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these bytes stand for themselves, the others follow from 256 on
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={t["content"]: t["id"] for t in parts["added_tokens"]})


def token_ids(model: str, text: str) -> np.ndarray:
    """The ids of a text."""
    try:
        return byte_encoding(model).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # the fast encoder gives up on white space of a million characters
        return np.array(Tokenizer.from_str(model).encode(text, add_special_tokens=False).ids, np.uint32)


def arrange(sizes: Sequence[int], contexts: Sequence[int] = CONTEXTS) -> list[tuple[int, list[Piece]]]:
    """Windows as (size, pieces) that hold each token of documents of the given sizes once, without gaps.

    ``contexts`` fall. The tokens that fill no window at the end go into a few
    full windows whose sizes are powers of two.
    """
    largest, windows = contexts[0], []
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(largest + 1)]
    lengths = 0  # bit n is set if a piece of n tokens waits

    def put(doc: int, start: int, size: int) -> None:
        nonlocal lengths
        waiting[size].append((doc, start))
        lengths |= 1 << size

    def take(most: int) -> Piece | None:
        """The longest waiting piece of at most that many tokens."""
        nonlocal lengths
        if not (size := (lengths & ((2 << most) - 1)).bit_length() - 1) > 0:
            return None
        doc, start = waiting[size].pop()
        if not waiting[size]:
            lengths ^= 1 << size
        return doc, start, size

    for doc, size in enumerate(sizes):
        for start in range(0, size - largest + 1, largest):
            windows.append((largest, [(doc, start, largest)]))
        if size % largest:
            put(doc, size - size % largest, size % largest)
    while first := take(largest):
        context = min(c for c in contexts if c >= first[2])
        pieces, room = [first], context - first[2]
        while room and (piece := take(room) or take(largest)):
            doc, start, size = piece
            if size > room:
                put(doc, start + room, size - room)
                size = room
            pieces.append((doc, start, size))
            room -= size
        if not room:
            windows.append((context, pieces))
            continue
        rest = context - room
        for size in [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]:
            part, left = [], size
            while left:
                doc, start, length = pieces.pop(0)
                part.append((doc, start, min(left, length)))
                if length > left:
                    pieces.insert(0, (doc, start + left, length - left))
                left -= part[-1][2]
            windows.append((size, part))
    return windows


def deal(windows: Sequence[tuple[int, list[Piece]]], steps: int) -> list[int]:
    """A step from 0 to steps - 1 for each window, so that steps have like tokens, contexts and attention costs."""
    cost = lambda w: (-windows[w][0], -sum(size * size for _, _, size in windows[w][1]))
    step = [0] * len(windows)
    for k, w in enumerate(sorted(range(len(windows)), key=cost)):
        turn, place = divmod(k, steps)
        step[w] = steps - 1 - place if turn % 2 else place
    return step


def pack(docs: DataFrame, tokenizer_file: str, contexts: Sequence[int] = CONTEXTS, step_tokens: int = STEP_TOKENS, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: id, start, ids, doc_tokens, sequence_id, offset, context and step.

    Documents are encoded by a byte-level tokenizer in JSON, and ``end_id`` is
    added to each. ``ids`` has the piece's ids as little-endian unsigned 32-bit
    numbers, ``start`` its place in the document and ``offset`` its place in
    the window that ``sequence_id`` names. All windows are full; ``context``
    is their size: one of ``contexts``, or for the last few of a group of
    documents a smaller power of two. Windows of one ``step`` have about
    ``step_tokens`` tokens together, a step at the end of a task perhaps fewer.

    Null texts count as empty, and empty texts have the end id alone. Rows that
    repeat an id are documents of their own; ids may be null. An empty table
    gives no rows. Whole texts are encoded, however long. The tokenizer's file
    is read where this is called; tasks get its content.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    byte_encoding(model)
    contexts = sorted(contexts, reverse=True)
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"), F.spark_partition_id().alias("_task"))

    def packed(ids: list[np.ndarray], keys: pa.Array, first: int, step: int) -> tuple[pa.RecordBatch, int, int]:
        windows = arrange([len(i) for i in ids], contexts)
        steps = max(1, round(sum(size for size, _ in windows) / step_tokens))
        columns: list[list] = [[] for _ in range(8)]
        for sequence, ((size, pieces), turn) in enumerate(zip(windows, deal(windows, steps)), first):
            offset = 0
            for doc, start, length in pieces:
                for column, value in zip(columns, (doc, start, ids[doc][start : start + length].tobytes(), len(ids[doc]), sequence, offset, size, step + turn)):
                    column.append(value)
                offset += length
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        arrays = [keys.take(pa.array(columns[0], pa.int64())), *map(pa.array, columns[1:], kinds)]
        return pa.RecordBatch.from_arrays(arrays, [id_col, *(c.split()[0] for c in PIECES.split(", "))]), first + len(windows), step + steps

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, tokens, first, step = [], [], 0, None, 0
        for batch in slices(batches):
            if first is None and batch.num_rows:
                first = step = batch.column("_task")[0].as_py() << 33
            keys.append(batch.column(0))
            for text in batch.column("_text").to_pylist():
                ids.append(np.append(token_ids(model, text), end_id).astype("<u4"))
                tokens += len(ids[-1])
            if tokens >= GROUP_TOKENS:
                found, first, step = packed(ids, pa.concat_arrays(keys), first, step)
                yield found
                ids, keys, tokens = [], [], 0
        if ids:
            yield packed(ids, pa.concat_arrays(keys), first, step)[0]

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(of_task, f"`{id_col}` {kind}, {PIECES}")
