"""Language identification of whole texts by a linear-chain conditional random field over words.

Every word gets a probability for each language, given all words around it, so
texts that switch languages are labelled piece by piece.  A word's evidence is
its first and last three bytes, its byte trigrams, and how often each language
uses it (a hashed lexicon counted over all labelled texts).  How readily a text
stays in one language is learned as transitions.  Texts with one label each
become training sequences with switches by cutting them up and mixing the pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmill.llm.text_arrays import flat_text, lower_ascii, row_slices, span_hashes, word_spans

UNKNOWN = "und"
TRIGRAMS, AFFIXES, LEXICON = 1 << 16, 1 << 15, 1 << 16
STRIDE = 32


@dataclass
class Model:
    """Learned weights; a few megabytes, whatever the corpus."""

    labels: list[str]
    trigram: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    lexicon: np.ndarray
    trust: np.ndarray
    moves: np.ndarray


def _features(raw: np.ndarray, at: np.ndarray):
    """Word starts, ends and rows, then the trigram at each byte and the affixes and lexicon bucket of each word."""
    raw = lower_ascii(raw)
    start, end, row = word_spans(raw, at)
    wide = np.append(raw, np.zeros(3, np.uint8)).astype(np.uint32)

    def code(a, b, c, size):
        a = a * np.uint32(0x9E3779B1)
        a += b * np.uint32(0x85EBCA77)
        a += c * np.uint32(0xC2B2AE3D)
        a >>= np.uint32(12)
        a &= np.uint32(size - 1)
        return a

    two, three = end - start > 1, end - start > 2
    return (start, end, row, code(wide[:-2], wide[1:-1], wide[2:], TRIGRAMS),
            code(wide[start], wide[start + 1] * two, wide[start + 2] * three, AFFIXES),
            code(wide[end - 1], wide[end - 2] * two, wide[end - 3] * three, AFFIXES),
            (span_hashes(raw, start, end) & np.uint64(LEXICON - 1)).astype(np.int64))


def _scores(model: Model, features) -> np.ndarray:
    """The evidence of each word for each language, as log weights."""
    start, end, _, trigram, prefix, suffix, bucket = features
    last = np.maximum(end - 2, start)  # trigrams lie inside their word
    out = np.empty((len(start), len(model.labels)))
    total = np.zeros(len(trigram) + 1)
    for c in range(len(model.labels)):
        np.cumsum(model.trigram[c].take(trigram), out=total[1:])
        out[:, c] = (total[last] - total[start] + model.prefix[c].take(prefix) + model.suffix[c].take(suffix)
                     + model.lexicon[c].take(bucket) * model.trust[c])
    return out


def _even(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def forward_backward(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray):
    """Forward and backward messages, weight of each word, and transitions, for all sequences at once.

    Sequences are cut in strides.  Each stride's product of transitions joins the
    strides in order, so a very long text takes few more steps than a short one,
    and the result is exact.  The forward message holds everything up to the
    word, the backward message everything after it; their product is the posterior.
    Steps that fill up a last stride favour no language and change nothing.
    """
    k, size = scores.shape[1], np.diff(bounds)
    strides = -(-size // STRIDE)
    first, count = np.cumsum(strides) - strides, int(strides.sum())
    inner = np.arange(len(scores)) - np.repeat(bounds[:-1], size)
    place = (inner % STRIDE) * count + inner // STRIDE + np.repeat(first, size)
    own = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30.0)) if len(scores) else scores
    weight = np.ones((STRIDE * count, k))
    weight[place] = own
    weight = weight.reshape(STRIDE, count, k)
    move = _even(np.exp(moves - moves.max(axis=1, keepdims=True)))
    through = np.tile(np.eye(k), (count, 1)).reshape(count, k, k)
    for j in range(STRIDE):
        through = (through.reshape(-1, k) @ move).reshape(count, k, k)
        through *= weight[j][:, None, :]
        if j % 8 == 7:
            through /= through.sum(axis=(1, 2), keepdims=True)
    enter, leave = np.full((count, k), 1 / k), np.full((count, k), 1 / k)
    order = np.argsort(-strides, kind="stable")
    for j in range(1, int(strides.max(initial=0))):
        live = order[:np.searchsorted(-strides[order], -j, "left")]
        at = first[live] + j
        enter[at] = _even(np.einsum("nk,nkl->nl", enter[at - 1], through[at - 1]))
        back = first[live] + strides[live] - 1 - j
        leave[back] = _even(np.einsum("nkl,nl->nk", through[back + 1], leave[back + 1]))
    forward, backward = np.empty((STRIDE, count, k)), np.empty((STRIDE, count, k))
    for j in range(STRIDE):
        enter = (enter @ move) * weight[j]
        if j % 8 == 7:
            enter = _even(enter)
        forward[j] = enter
    for j in range(STRIDE - 1, -1, -1):
        backward[j] = leave
        leave = (weight[j] * leave) @ move.T
        if j % 8 == 0:
            leave = _even(leave)
    return forward.reshape(-1, k)[place], backward.reshape(-1, k)[place], own, move


def word_languages(model: Model, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of rows: first row, rows, the row of each word and its probability of each language."""
    for start, stop in row_slices(column):
        features = _features(*flat_text(column.slice(start, stop - start)))
        row = features[2]
        bounds = np.searchsorted(row, np.arange(stop - start + 1))
        forward, backward, _, _ = forward_backward(_scores(model, features), bounds, model.moves)
        yield start, stop - start, row, _even(forward * backward)


def _lexicon(labelled: DataFrame, labels: list[str]) -> np.ndarray:
    """How much likelier each language is than the average one to use the words of each bucket, as logs."""
    k = len(labels)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEXICON * k, dtype=np.int64)
        for batch in batches:
            label = pc.index_in(batch.column("lang"), pa.array(labels)).to_numpy(zero_copy_only=False)
            for a, b in row_slices(batch.column("text")):
                raw, at = flat_text(batch.column("text").slice(a, b - a))
                raw = lower_ascii(raw)
                start, end, row = word_spans(raw, at)
                bucket = (span_hashes(raw, start, end) & np.uint64(LEXICON - 1)).astype(np.int64)
                total += np.bincount(bucket * k + label[a:b][row].astype(np.int64), minlength=LEXICON * k)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["cell", "n"])

    cells = labelled.select("text", "lang").mapInArrow(step, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(LEXICON * k)
    counts[cells["cell"].to_numpy(dtype=np.int64)] = cells["n"].to_numpy()
    counts = counts.reshape(LEXICON, k)
    share = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * LEXICON)).T
    return (share - share.mean(axis=0)).astype(np.float32)


def _mixed_texts(texts: list[str], labels: list[int], rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Training texts of several pieces from different source texts, and the language of each word."""
    pieces = []
    for text, label in zip(texts, labels):
        words, at = text.encode().split(), 0
        while at < len(words):
            size = int(rng.integers(4, 80))
            pieces.append((words[at:at + size], label))
            at += size
    order = rng.permutation(len(pieces))
    mixed, truth = [], []
    for cut in range(0, len(order), 4):
        own = [pieces[i] for i in order[cut:cut + 4]]
        mixed.append(b" ".join(w for words, _ in own for w in words).decode())
        truth += [label for words, label in own for _ in words]
    return mixed, np.array(truth)


def train(labelled: DataFrame, sample: int = 1200, passes: int = 4, seed: int = 7) -> Model:
    """Learn a model from ``text`` and ``lang`` of labelled documents.

    The lexicon counts all of them.  The weights are fitted on at most ``sample``
    whole texts, taken evenly from the languages by a hash of the text; copies of a
    text count once.  Rows with a null text or language teach nothing.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).filter("text IS NOT NULL AND lang IS NOT NULL")
    hashed = labelled.withColumn("draw", F.xxhash64("text"))
    counts = dict(sorted(tuple(r) for r in hashed.select("lang", "draw").distinct().groupBy("lang").count().collect()))
    labels = list(counts)
    if not labels:
        return Model([], *[np.zeros((0, 0))] * 6)
    k, rng = len(labels), np.random.default_rng(seed)
    each = max(1, sample // k)
    spare = each + 6 * each ** 0.5 + 20  # so many on average that practically never fewer than ``each`` are drawn
    chance = F.coalesce(*[F.when(F.col("lang") == label, F.lit(min(1.0, spare / n))) for label, n in counts.items()])
    first = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    drawn = hashed.filter(F.pmod("draw", F.lit(1 << 30)) < chance * (1 << 30)).distinct().withColumn("place", first).filter(F.col("place") <= each)
    rows = sorted(drawn.collect(), key=lambda r: (r.lang, r.place))
    model = Model(labels, *(np.zeros((k, n), dtype=np.float32) for n in (TRIGRAMS, AFFIXES, AFFIXES)), _lexicon(labelled, labels),
                  np.full(k, 0.5), np.where(np.eye(k, dtype=bool), 3.0, 0.0))
    texts, truth = _mixed_texts([r.text for r in rows], [labels.index(r.lang) for r in rows], rng)
    column = pa.array(texts, pa.string())
    batches, done = [], 0
    for start, stop in row_slices(column, 1 << 18):
        features = _features(*flat_text(column.slice(start, stop - start)))
        count = len(features[2])
        batches.append((features, np.searchsorted(features[2], np.arange(stop - start + 1)), truth[done:done + count]))
        done += count
    squares = {name: np.full_like(getattr(model, name), 1e-2) for name in ("trigram", "prefix", "suffix", "trust", "moves")}
    for _ in range(passes):
        for i in rng.permutation(len(batches)):
            features, bounds, label = batches[i]
            if not len(label):
                continue
            start, end, _, trigram, prefix, suffix, bucket = features
            forward, backward, weight, move = forward_backward(_scores(model, features), bounds, model.moves)
            error = np.eye(k)[label] - _even(forward * backward)
            inner = np.ones(len(label), dtype=bool)
            inner[bounds[:-1][bounds[:-1] < len(label)]] = False
            here = np.flatnonzero(inner)
            pair = forward[here - 1][:, :, None] * move[None] * (weight * backward)[here][:, None, :]
            expected = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            seen = np.bincount(label[here - 1] * k + label[here], minlength=k * k).reshape(k, k)
            size = np.maximum(end - start - 2, 0)
            covered = trigram[np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())]
            slopes = {"trust": (error.T * model.lexicon[:, bucket]).sum(axis=1), "moves": seen - expected}
            for name, index, values in (("trigram", covered, np.repeat(error, size, axis=0)), ("prefix", prefix, error), ("suffix", suffix, error)):
                slopes[name] = np.stack([np.bincount(index, weights=values[:, c], minlength=getattr(model, name).shape[1]) for c in range(k)])
            for name, slope in slopes.items():  # steps shrink for weights that have moved a lot
                slope = slope / (len(label) / 1000)
                squares[name] += slope ** 2
                getattr(model, name)[...] += 0.2 * slope / np.sqrt(squares[name])
    return model


def has_letter(text: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(text, r"\pL"), False).to_numpy(zero_copy_only=False)


def label_texts(model: Model, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The language and score of each text of a batch, as :func:`predict` describes them."""
    name, score = np.full(len(text), UNKNOWN, dtype=object), np.zeros(len(text))
    if model.labels and len(text):
        share = np.zeros((len(text), len(model.labels)))
        for start, rows, row, chance in word_languages(model, text):
            for c in range(len(model.labels)):
                share[start:start + rows, c] = np.bincount(row, weights=chance[:, c], minlength=rows)
        known = has_letter(text)
        name[known] = np.array(model.labels, dtype=object)[share.argmax(axis=1)[known]]
        score[known] = np.clip(share.max(axis=1)[known] / np.maximum(share.sum(axis=1)[known], 1e-9), 0, 1)
    return name, score


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, the predicted language ``lang_pred`` and its ``score`` (0 to 1) for each text.

    A text's language is the one with the largest share of its words, and the
    score is that share.  A text that is null or has no letter is ``und`` with
    score 0, and so is every text if the model has learned no language.  Only the
    text is read.  Repeated rows and null ids give rows of their own.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, score = label_texts(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(name, pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(step, f"doc_id {kind}, lang_pred string, score double")


def keep_known(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` without texts that are null or have no letter; a missing ``lang`` is filled in with the prediction.

    If the model has learned no language, a missing ``lang`` stays null.  All other columns and rows stay as they are.
    """
    names = documents.columns
    text, lang = names.index("text"), names.index("lang")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, columns = batch.column(text).cast(pa.string()), list(batch.columns)
            if model.labels:
                name, _ = label_texts(model, texts)
                columns[lang] = pc.coalesce(columns[lang], pa.array(name, pa.string()).cast(columns[lang].type))
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names).filter(pa.array(has_letter(texts)))
    return documents.mapInArrow(step, documents.schema)
