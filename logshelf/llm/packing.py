"""Packing tokenized documents into fixed-length training sequences, in order.

Documents stay in their order; only the places to cut are chosen. Cuts may
fall at the end of a document, of a sentence, or on a coarse grid that keeps
texts without sentences packable. Among all such choices a dynamic programme
takes the one with the least padding plus cut penalties: the best cost at a cut
is the least cost at any cut within one sequence length before it, which a
monotone queue yields in constant time.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_RUN = 50_000
VERY_BLANK = re.compile(rf"(?<!\s)\s{{{LONG_RUN}}}")

END_OF_DOCUMENT = 0
SENTENCE_PENALTY, GRID_PENALTY, GRID = 4, 16, 32
BLOCK_TOKENS = 1 << 18

PIECES_DDL = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@lru_cache(maxsize=2)
def load_vocabulary(path: str):
    """A function from text to ids, and per token whether it ends a sentence and whether it starts with a blank.

    The rank file's encoder is fast but gives up on very long runs of blanks. Texts with such runs go through the same
    vocabulary's tokenizer file, which lies beside the rank file and ends in ``.json``.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoder = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    ends, blank = np.zeros(len(ranks) + 1, bool), np.zeros(len(ranks) + 1, bool)
    for token, rank in ranks.items():
        ends[rank], blank[rank] = token[-1:] in (b".", b"!", b"?", b"\n"), token[:1].isspace()

    @lru_cache(maxsize=1)
    def patient() -> Tokenizer:
        tokenizer = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
        tokenizer.encode_special_tokens = True  # a text that spells one out is ordinary text
        return tokenizer

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_RUN and VERY_BLANK.search(text):
            return patient().encode(text, add_special_tokens=False).ids
        return encoder.encode_ordinary(text)

    return encode, ends, blank


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indices of the cuts with the least padding plus penalties.

    ``places`` are the allowed cuts in rising order, first the start and last the end;
    neighbours are at most ``length`` apart. The cost of a sequence from i to j is
    its padding plus the penalty of j, so cost(j) + place(j) is the least of
    cost(i) + place(i) within reach, plus ``length`` and the penalty.
    """
    at, fines = places.tolist(), penalties.tolist()
    back, queue = [0] * len(at), deque([(at[0], 0)])
    for j in range(1, len(at)):
        reach = at[j] - length
        while at[queue[0][1]] < reach:
            queue.popleft()
        least, back[j] = queue[0]
        key = least + length + fines[j]
        while queue and queue[-1][0] >= key:  # the later cut reaches further at no more cost
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(j)
        j = back[j]
    return [0, *reversed(cuts)]


def allowed_cuts(ids: np.ndarray, document_ends: np.ndarray, ends: np.ndarray, blank: np.ndarray):
    """Places where a block of tokens may be cut, and their penalties."""
    fine = np.full(len(ids) + 1, -1, np.int64)
    fine[::GRID] = GRID_PENALTY
    fine[1:-1][ends[ids[:-1]] & blank[ids[1:]]] = SENTENCE_PENALTY
    fine[document_ends] = 0
    fine[0] = fine[-1] = 0
    places = np.flatnonzero(fine >= 0)
    return places, fine[places]


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 1024) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. ``vocabulary`` is
    the path of a rank file with its tokenizer file beside it, readable on every executor. A document's tokens end with
    token 0; a NULL or empty text has that token only. Each token lies in exactly one
    piece. ``ids`` holds a piece's tokens as little-endian unsigned 32-bit numbers,
    ``start`` its place in the document, ``sequence_id`` and ``offset`` its place in the
    packed data. Each input partition is packed on its own in blocks of about
    2^18 tokens, so memory is bounded and only a partition's last sequence is short.
    Repeated rows are packed again; an empty table gives no pieces.
    """
    keep = 2 * length

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ends, blank = load_vocabulary(vocabulary)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple] = []  # (doc_id, start, ids, doc_tokens) not yet in a sequence
        count = 0

        def flush(final: bool):
            nonlocal held, count, sequence
            ids = np.concatenate([piece[2] for piece in held])
            bounds = np.cumsum([0] + [len(piece[2]) for piece in held])
            whole = [b for b, piece in zip(bounds[1:], held) if piece[1] + len(piece[2]) == piece[3]]
            places, fines = allowed_cuts(ids, np.array(whole, np.int64), ends, blank)
            cuts = [int(places[i]) for i in choose_cuts(places, fines, length)]
            if not final:  # the last sequences wait for what follows
                while len(cuts) > 1 and len(ids) - cuts[-1] < keep:
                    cuts.pop()
            out, k = [], 0
            for a, b in zip(cuts[:-1], cuts[1:]):
                offset = 0
                while a < b:
                    while bounds[k + 1] <= a:
                        k += 1
                    stop = min(b, int(bounds[k + 1]))
                    doc, start, _, total = held[k]
                    out.append((doc, start + a - int(bounds[k]), ids[a:stop].tobytes(), total, sequence, offset))
                    offset += stop - a
                    a = stop
                sequence += 1
            rest = []
            for piece, first, last in zip(held, bounds[:-1], bounds[1:]):
                if last > cuts[-1]:
                    skip = max(0, cuts[-1] - int(first))
                    rest.append((piece[0], piece[1] + skip, piece[2][skip:], piece[3]))
            held, count = rest, len(ids) - cuts[-1]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], names)

        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                tokens = encode(text.as_py() or "")
                tokens.append(END_OF_DOCUMENT)
                ids = np.array(tokens, "<u4")
                for start in range(0, len(ids), BLOCK_TOKENS):
                    part = ids[start:start + BLOCK_TOKENS]
                    held.append((doc.as_py(), start, part, len(ids)))
                    count += len(part)
                    if count >= BLOCK_TOKENS:
                        yield flush(False)
        if held:
            yield flush(True)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES_DDL)
