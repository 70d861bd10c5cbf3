"""Score texts with a bigram model smoothed by deleted interpolation.

A token's probability mixes how often it followed the token before it with
how often it occurs at all. The share of the former depends on how often the
context was seen: contexts fall into buckets by the logarithm of their count,
and each bucket's weight is learned by expectation-maximisation on deleted
counts, where every training token is held out of the counts that predict it.

Counting is a distributed join without a row for each n-gram. Documents are
packed into shards. Each shard sends its distinct n-grams, as sorted codes with
their counts, to the buckets of the code space; a bucket sums up what all
shards sent and answers each with the totals of what it asked for.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowmart.llm.arrow import from_planes, hashed_words, map_batches, mixed, planes, raw_texts, spaced_words, stored

END = b"\n"  # No word contains white space.
UNIGRAM, BIGRAM = 0, 1
SHARD_BYTES = 8_000_000
BUCKET_TOKENS = 2_000_000
# Steps of the logarithmic scale on which the chances of deleted tokens are gathered.
STEPS = 8
NEVER = -(2**20)


def _squeezed(codes: np.ndarray) -> bytes:
    """Sorted codes as the small steps between them."""
    return planes(np.diff(codes, prepend=np.uint64(0)))


def _codes(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.uint64), dtype=np.uint64)


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in 32 bits each, or in 64 if one needs them; the first byte tells which."""
    kind = np.dtype(np.uint32 if counts.max(initial=0) < 2**32 else np.int64)
    return bytes([kind.itemsize]) + planes(counts.astype(kind))


def _counts(data: bytes) -> np.ndarray:
    return from_planes(data[1:], np.uint32 if data[0] == 4 else np.int64)


def _packed(docs: DataFrame) -> DataFrame:
    """Shards of documents: the codes of their words, and each token's place among them.

    ``docs`` has ``doc_id, text, held_out``.
    """
    codes = hashed_words()
    end = codes[END]

    def shard(ids: list, held: list, words: list[np.ndarray]) -> dict:
        size = np.array([len(w) for w in words], np.int64)
        vocabulary, tokens = np.unique(np.concatenate(words), return_inverse=True)
        return {
            "shard": uuid.uuid4().int >> 65,
            "doc_ids": ids,
            "held_out": held,
            "sizes": size.tolist(),
            "vocabulary": _squeezed(vocabulary),
            "tokens": planes(tokens.astype(np.uint32)),
            "n_train": int(size[~np.array(held)].sum()),
        }

    kind = pa.schema(
        [("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_()))]
        + [("sizes", pa.list_(pa.int64())), ("vocabulary", pa.binary()), ("tokens", pa.binary()), ("n_train", pa.int64())]
    )

    def transform(batch: pa.RecordBatch):
        ids, held, words, read = [], [], [], 0
        rows = zip(batch.column(0).to_pylist(), raw_texts(batch.column(1)), batch.column(2).to_pylist(), strict=True)
        for doc_id, text, out in rows:
            if words and read + len(text) > SHARD_BYTES:
                yield pa.RecordBatch.from_pylist([shard(ids, held, words)], kind)
                ids, held, words, read = [], [], [], 0
            found = codes.array(spaced_words(text))
            ids.append(doc_id)
            held.append(out)
            words.append(np.append(found, np.uint64(end)))
            read += len(text)
        yield pa.RecordBatch.from_pylist([shard(ids, held, words)], kind)

    return map_batches(
        docs,
        transform,
        "shard bigint, doc_ids array<bigint>, held_out array<boolean>, sizes array<bigint>, "
        "vocabulary binary, tokens binary, n_train bigint",
        rows=100_000,
    )


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A shard's words, tokens, codes of their bigrams, document sizes, and which tokens are for training."""
    vocabulary = _codes(row["vocabulary"])
    tokens = from_planes(row["tokens"], np.uint32)
    size = np.array(row["sizes"], np.int64)
    # The context of a document's first token is the end of another document.
    own = vocabulary[tokens]
    before = np.roll(own, 1)
    pairs = mixed(before * np.uint64(0x9E3779B97F4A7C15) + own)
    return vocabulary, tokens, pairs, size, np.repeat(~np.array(row["held_out"], bool), size)


def _bucket(codes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are equal ranges of the code space, so sorted codes stay sorted by bucket."""
    return ((codes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _requests(shards: DataFrame, buckets: int) -> DataFrame:
    """Each shard's distinct n-grams with their training counts, cut up by bucket."""

    def transform(batch: pa.RecordBatch):
        for row in batch.select(["shard", "vocabulary", "tokens", "sizes", "held_out"]).to_pylist():
            vocabulary, tokens, pairs, _, train = _read(row)
            once, place = np.unique(pairs, return_inverse=True)
            for kind, codes, at in ((UNIGRAM, vocabulary, tokens), (BIGRAM, once, place)):
                count = np.bincount(at[train], minlength=len(codes)).astype(np.uint32)
                part = _bucket(codes, buckets)
                first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                last = np.append(first[1:], len(codes))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part[first].astype(np.int64)),
                        pa.array(np.full(len(first), kind, np.int32)),
                        pa.array(np.full(len(first), row["shard"], np.int64)),
                        pa.array([_squeezed(codes[a:b]) for a, b in zip(first, last, strict=True)], pa.binary()),
                        pa.array([planes(count[a:b]) for a, b in zip(first, last, strict=True)], pa.binary()),
                    ],
                    ["bucket", "kind", "shard", "codes", "counts"],
                )

    return map_batches(shards, transform, "bucket bigint, kind int, shard bigint, codes binary, counts binary")


def _totals(requests: DataFrame) -> DataFrame:
    """Answer each request with the counts over all shards; ``distinct`` tells how many n-grams a bucket has seen."""

    def answer(table: pa.Table) -> pa.Table:
        codes = [_codes(v) for v in table["codes"].to_pylist()]
        counts = [from_planes(v, np.uint32) for v in table["counts"].to_pylist()]
        once, place = np.unique(np.concatenate(codes), return_inverse=True)
        total = np.bincount(place, np.concatenate(counts), len(once)).astype(np.int64)
        ends = np.cumsum([len(c) for c in codes])[:-1]
        distinct = np.zeros(len(codes), np.int64)
        distinct[0] = np.count_nonzero(total)
        return pa.table(
            {
                "shard": table["shard"],
                "kind": table["kind"],
                "bucket": table["bucket"],
                "totals": pa.array([_narrow(v) for v in np.split(total[place], ends)], pa.binary()),
                "distinct": distinct,
            }
        )

    return requests.groupBy("bucket", "kind").applyInArrow(
        answer, "shard bigint, kind int, bucket bigint, totals binary, distinct bigint"
    )


def _context(count: np.ndarray) -> np.ndarray:
    """Bucket of a context by the logarithm of its count."""
    return np.log2(np.maximum(count, 1)).astype(np.int64)


def _deleted(pair: np.ndarray, context: np.ndarray, own: np.ndarray, tokens: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """How the given training tokens would be predicted by the counts of all others.

    Returns distinct pairs of context bucket and step, and how often each
    occurs. The step is the logarithm of the bigram's probability over that
    of the token alone.
    """
    use = context > 1
    pair, context, own = pair[use].astype(float), context[use].astype(float), own[use]
    chance = (pair - 1) / (context - 1) / (own / (tokens + distinct))
    step = np.where(chance > 0, np.rint(STEPS * np.log2(np.maximum(chance, 1e-300))), NEVER).astype(np.int64)
    return np.unique(np.stack([_context(context), step]), axis=1, return_counts=True)


def _counted(shards: DataFrame, answers: DataFrame, tokens: int, distinct: int) -> DataFrame:
    """Bring each shard its answers: the counts of every token and its bigram, and the deleted predictions."""

    def join(shard: pa.Table, answers: pa.Table) -> pa.Table:
        row = shard.to_pylist()[0]
        _, place, pairs, _, train = _read(row)
        kinds, buckets = answers["kind"].to_pylist(), answers["bucket"].to_pylist()
        totals: tuple[list, list] = ([], [])
        for k in sorted(range(len(kinds)), key=buckets.__getitem__):
            totals[kinds[k]].append(_counts(answers["totals"][k].as_py()))
        own = np.concatenate(totals[UNIGRAM])[place]
        pair = np.concatenate(totals[BIGRAM])[np.unique(pairs, return_inverse=True)[1]]
        found, n = _deleted(pair[train], np.roll(own, 1)[train], own[train], tokens, distinct)
        return pa.Table.from_pylist(
            [
                {k: row[k] for k in ("doc_ids", "held_out", "sizes")}
                | {"own": _narrow(own), "pair": _narrow(pair)}
                | {"contexts": found[0].tolist(), "steps": found[1].tolist(), "n": n.tolist()}
            ],
            pa.schema(
                [("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64()))]
                + [("own", pa.binary()), ("pair", pa.binary())]
                + [(k, pa.list_(pa.int64())) for k in ("contexts", "steps", "n")]
            ),
        )

    return shards.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
        join,
        "doc_ids array<bigint>, held_out array<boolean>, sizes array<bigint>, own binary, pair binary, "
        "contexts array<bigint>, steps array<bigint>, n array<bigint>",
    )


def _fit_weights(counted: DataFrame, rounds: int = 200) -> np.ndarray:
    """Expectation-maximisation of each context bucket's weight over the deleted predictions."""
    rows = counted.select(F.explode(F.arrays_zip("contexts", "steps", "n")).alias("r")).select("r.*")
    # A few hundred steps for each of at most 33 contexts.
    table = rows.groupBy("contexts", "steps").agg(F.sum("n").alias("n")).collect()
    weights = np.zeros(64)
    for k in {r["contexts"] for r in table}:
        own = [r for r in table if r["contexts"] == k]
        n = np.array([r["n"] for r in own], float)
        chance = np.array([2.0 ** (r["steps"] / STEPS) if r["steps"] > NEVER else 0.0 for r in own])
        w = 0.5
        for _ in range(rounds):
            w = float(np.sum(n * w * chance / (w * chance + 1 - w)) / n.sum())
            w = min(max(w, 1e-6), 1 - 1e-6)
        weights[k] = w
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` that are not ``held_out``, and score all.

    ``docs`` has ``doc_id, text, held_out``. Tokens are the words between white
    space, A-Z in lower case, and one end. Returns for each input row
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``:
    ``n_known`` tokens occur in training, ``base_score`` is the log10
    probability by single tokens with one added to each count, and ``score``
    that of the mixed model.

    Null and empty texts are one end. A null ``held_out`` counts as false;
    repeated rows count each. With nothing to learn from, all tokens are
    equally likely. Other columns are ignored.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out")
    )
    shards = stored(_packed(rows), "shards")
    tokens = shards.agg(F.sum("n_train")).first()[0] or 0
    every = shards.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    answers = stored(_totals(_requests(shards, every // BUCKET_TOKENS + 1)), "totals")
    distinct = answers.where(F.col("kind") == UNIGRAM).agg(F.sum("distinct")).first()[0] or 0
    counted = stored(_counted(shards, answers.drop("distinct"), tokens, distinct), "counted")
    weights = _fit_weights(counted)

    def score(batch: pa.RecordBatch):
        for row in batch.to_pylist():
            own, pair = (_counts(row[k]).astype(float) for k in ("own", "pair"))
            # Each document follows the end of another one.
            context = np.roll(own, 1)
            size = np.array(row["sizes"], np.int64)
            first = np.cumsum(size) - size
            alone = (own + 1) / (tokens + distinct + 1)
            weight = np.where(context > 0, weights[_context(context)], 0)
            both = weight * pair / np.maximum(context, 1) + (1 - weight) * alone
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["held_out"], pa.bool_()),
                    pa.array(size),
                    pa.array(np.add.reduceat((own > 0).astype(np.int64), first)),
                    pa.array(np.full(len(size), tokens, np.int64)),
                    pa.array(np.add.reduceat(np.log10(alone), first)),
                    pa.array(np.add.reduceat(np.log10(both), first)),
                ],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return map_batches(
        counted.select("doc_ids", "held_out", "sizes", "own", "pair"),
        score,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
