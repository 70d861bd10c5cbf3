"""Pack tokenized examples into training sequences by vector bin packing.

A sequence has limited room in three respects at once: tokens, segments
(pieces of examples, which attention must keep apart) and tokens that bear
loss. The dot-product heuristic fills one sequence after another: of the
examples that fit, it takes the one whose needs point most into the
direction of the room that is left. Once none fits whole, the longest
beginning that does is cut off, so sequences end up full.

Each shard of examples is packed alone, inside the task that encodes it, so
no token is shuffled. A sequence that its shard cannot fill is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowmart.llm.arrow import raw_texts, shards
from windowmart.llm.token_counts import load_tokenizer, space_parts_tokens

END = b"\n"  # No stretch between spaces contains it.
TOGETHER = 20_000


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 4096
    segments: int = 1024
    loss_tokens: int = 4096


class Numbers(dict):
    """Numbers stretches of text in the order of their first sight."""

    def __missing__(self, stretch: bytes) -> int:
        self[stretch] = number = len(self)
        return number


class Encoder:
    """Token ids of texts, put together from those of the stretches between spaces.

    Each distinct stretch is encoded once and kept in a pool of bounded size.
    Texts of a tokenizer that looks across white space are encoded whole.
    """

    def __init__(self, vocabulary: str, end: int, limit: int = 1_000_000):
        self.tokenizer, self.end, self.limit = load_tokenizer(vocabulary), end, limit
        parted = space_parts_tokens(self.tokenizer)
        self.split = bytes.split if parted else lambda text: [text] if text else []
        self.together = 100 if parted else 1
        self._empty()

    def _empty(self) -> None:
        self.numbers = Numbers({END: 0})
        self.pool, self.size = np.array([self.end], np.uint32), np.ones(1, np.int64)

    def _add(self, new: list[bytes]) -> None:
        """Encode new stretches, some at a time in one text; offsets tell their tokens apart."""
        pools, sizes = [self.pool], [self.size]
        for k in range(0, len(new), TOGETHER):
            last = min(k + TOGETHER, len(new))
            part = [b" ".join(new[j : min(j + self.together, last)]).decode("utf-8", "replace") for j in range(k, last, self.together)]
            for joined, found in zip(part, self.tokenizer.encode_batch(part, add_special_tokens=False), strict=True):
                words = joined.split(" ") if self.together > 1 else [joined]
                begins = np.cumsum([0] + [len(w) + 1 for w in words])
                starts = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(found))
                pools.append(np.array(found.ids, np.uint32))
                sizes.append(np.diff(np.searchsorted(starts, begins)))
        self.pool, self.size = np.concatenate(pools), np.concatenate(sizes)

    def encode(self, prompts: list[bytes], rows: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all examples in one row, and the tokens of each example and of its prompt.

        An example is its prompt, its text and the end id.
        """
        if len(self.numbers) > self.limit:
            self._empty()
        heads, words = [], []
        for prompt, text in zip(prompts, rows, strict=True):
            own = self.split(prompt)
            heads.append(len(own))
            own += self.split(text)
            own.append(END)
            words.append(own)
        stop = np.cumsum([len(w) for w in words])
        start = np.append(0, stop[:-1])
        known = len(self.numbers)
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, int(stop[-1]))
        self._add(list(islice(self.numbers, known, None)))
        size = self.size[number]
        ends = np.cumsum(size)
        first = (np.cumsum(self.size) - self.size)[number]
        ids = self.pool[np.repeat(first - (ends - size), size) + np.arange(ends[-1])]
        before = np.append(0, ends)
        return ids, before[stop] - before[start], before[start + heads] - before[start]


def worker_encoder(kept: dict, end: int) -> Encoder:
    """The encoder in ``kept``, made from its vocabulary on first use."""
    if "encoder" not in kept:
        kept["encoder"] = Encoder(kept["vocabulary"], end)
    return kept["encoder"]


Piece = tuple[int, int, int]  # Example, first token in it, number of tokens.


def fill_sequences(tokens: np.ndarray, prompt: np.ndarray, limits: Limits) -> Iterator[list[Piece]]:
    """Pack examples of the given numbers of tokens, the first ``prompt`` of which bear no loss."""
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    # What is left of each example, in the same three respects.
    need = np.stack([tokens, np.ones(len(tokens)), tokens - prompt]).astype(float)
    names = np.arange(len(tokens))
    waiting = len(tokens)
    while waiting:
        room, pieces = most.copy(), []
        while waiting and room[0] >= 1 and room[1] >= 1:
            fits = (need[0] <= room[0]) & (need[2] <= room[2])
            likeness = np.where(fits, (room / most**2) @ need, -1)
            k = int(likeness.argmax())
            if fits[k]:
                n = int(need[0, k])
            else:
                part = np.minimum(np.minimum(need[0], room[0]), need[0] - need[2] + room[2])
                k = int(part.argmax())
                n = int(part[k])
                if not n:
                    break
            one = int(names[k])
            pieces.append((one, int(tokens[one] - need[0, k]), n))
            loss = max(0.0, n - (need[0, k] - need[2, k]))
            room -= [n, 1, loss]
            need[:, k] -= [n, 0, loss]
            if not need[0, k]:
                # The last of the waiting examples takes its place.
                waiting -= 1
                need[:, k], names[k] = need[:, waiting], names[waiting]
                need, names = need[:, :waiting], names[:waiting]
        yield pieces


def without_padding(pieces: list[Piece], full: int) -> Iterator[list[Piece]]:
    """Cut a sequence that is not full into sequences whose lengths are powers of two, the longest first."""
    used = sum(n for _, _, n in pieces)
    if used == full:
        yield pieces
        return
    pieces = pieces[::-1]
    while used:
        room, cut = 1 << (used.bit_length() - 1), []
        used -= room
        while room:
            one, start, n = pieces.pop()
            cut.append((one, start, min(n, room)))
            if n > room:
                pieces.append((one, start + room, n - room))
            room -= cut[-1][2]
        yield cut


def pack(
    examples: DataFrame, vocabulary: str, limits: Limits = Limits(), end: int = 2, prompt: str | None = None
) -> DataFrame:
    """Pack all ``examples`` (``doc_id, text``) into sequences within ``limits``.

    ``vocabulary`` is the JSON of a tokenizer (a few MB), which travels with the
    tasks. An example is the tokens of its text and the id ``end``; the column
    named by ``prompt``, if any, comes before the text and bears no loss.
    Returns one row for each piece: ``doc_id, start, length, doc_tokens,
    sequence_id, offset, ids``. ``ids`` holds the piece's token ids as
    little-endian 32-bit numbers, ``start`` its place in the example and
    ``offset`` its place in the sequence, which has no gaps.

    A null or empty text is one end id. Repeated rows are packed each, a null
    ``doc_id`` stays null, and other columns are ignored.
    """
    first = F.col(prompt) if prompt else F.lit("")
    schema = f"doc_id {examples.schema['doc_id'].dataType.simpleString()}, start bigint, length bigint, doc_tokens bigint, "
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    # A Python worker keeps the value of a broadcast from task to task, and with
    # it the encoder and the stretches that it has encoded.
    kept = examples.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(kept.value, end)
        # Sequences of one task are numbered on from its own range of numbers.
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in shards(batch, 1):
                ids, tokens, head = encoder.encode(raw_texts(part.column(2)), raw_texts(part.column(1)))
                begin = np.cumsum(tokens) - tokens
                row, start, length, number, offset = [], [], [], [], []
                for filled in fill_sequences(tokens, head, limits):
                    for pieces in without_padding(filled, limits.tokens):
                        at = 0
                        for one, first, n in pieces:
                            row.append(one)
                            start.append(first)
                            length.append(n)
                            number.append(sequence)
                            offset.append(at)
                            at += n
                        sequence += 1
                own = [ids[a : a + n].astype("<u4").tobytes() for a, n in zip((begin[row] + start).tolist(), length, strict=True)]
                columns = [part.column(0).take(pa.array(row)), pa.array(start), pa.array(length), pa.array(tokens[row])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(number), pa.array(offset), pa.array(own, pa.binary())], names)

    return examples.select("doc_id", "text", first.alias("prompt")).mapInArrow(
        run, schema + "sequence_id bigint, offset bigint, ids binary"
    )
