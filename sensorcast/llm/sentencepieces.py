"""SentencePiece encoding and decoding, with all words of a batch segmented at the same time.

The text is cut wherever no piece of the vocabulary joins the two neighbouring characters, so the parts ("words") can be
segmented on their own. Each distinct word is segmented once. Words of one length advance together, one character at a
time: the hashes of all substrings that end there are looked up among the sorted hashes of the pieces, and the best
candidate is kept as a backpointer.

The merges of a byte-pair model are not additive, so a plain sum of piece scores would not give the library's tokens.
But pieces are what merging produces exactly if merging leaves every two neighbours as they are. A candidate therefore
only counts if it is compatible with the best piece before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.storage import table
from sensorcast.llm.token_counts import tokenizer_path
from sensorcast.llm.words import mix, pieces, prefix_hashes, range_hashes

SPACE = "▁"
NEVER = 1 << 40
#: Slots of the table of remembered pairs, and of the filter before the sorted keys.
SLOTS = 1 << 20


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Vocabulary:
    """The pieces of a byte-pair SentencePiece model and the merges between them.

    texts: the piece of each id; scores: a higher one is merged earlier; normal: whether it is an ordinary piece;
    byte_ids: the pieces that stand for single bytes of characters without a piece.
    """

    def __init__(self, texts: list[str], scores: np.ndarray, normal: np.ndarray, byte_ids: np.ndarray):
        self.texts, self.byte_ids = texts, byte_ids
        by_text = {texts[i]: i for i in np.flatnonzero(normal).tolist()}
        merged = np.array([i for t, i in by_text.items() if len(t) > 1], np.int64)
        # Single characters have turn 0: they are there from the start.
        self.turn = np.zeros(len(texts), np.int64)
        self.turn[merged[np.argsort(-scores[merged], kind="stable")]] = np.arange(1, len(merged) + 1)
        turns = {t: int(self.turn[i]) for t, i in by_text.items()}
        self.left, self.right = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        pairs, usable = {}, [i for t, i in by_text.items() if len(t) == 1]
        for i in merged.tolist():
            text = texts[i]
            for cut in range(1, len(text)):
                if text[:cut] in by_text and text[cut:] in by_text:
                    pairs[by_text[text[:cut]] * len(texts) + by_text[text[cut:]]] = turns[text]
            # A piece that merging never forms is no candidate.
            last = last_merge(text, turns)
            if last:
                self.left[i], self.right[i] = by_text[last[0]], by_text[last[1]]
                usable.append(i)
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_turns = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)

        ends = np.cumsum([len(texts[i]) for i in usable])
        begins = ends - [len(texts[i]) for i in usable]
        codes = _codes("".join(texts[i] for i in usable))
        hashes = range_hashes(prefix_hashes(codes), begins, ends)
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(usable)[order]
        self.longest = int((ends - begins).max())
        self.filter = np.zeros(SLOTS, bool)
        self.filter[self.keys % np.uint64(SLOTS)] = True
        inside = np.ones(len(codes), bool)
        inside[begins] = False
        at = np.flatnonzero(inside)
        self.joined = np.unique(codes[at - 1].astype(np.int64) << 32 | codes[at])
        low = self.joined[(self.joined >> 32 < 1024) & (self.joined % (1 << 32) < 1024)]
        self.joined_low = np.zeros(1 << 20, bool)
        self.joined_low[(low >> 32) << 10 | low % 1024] = True
        self.known_pairs, self.known_answers = np.full(SLOTS, -1), np.zeros(SLOTS, bool)
        self.piece_bytes = [t.replace(SPACE, " ").encode() for t in texts]
        for byte, i in enumerate(byte_ids.tolist()):
            self.piece_bytes[i] = bytes([byte])

    @classmethod
    def load(cls, model: bytes) -> Vocabulary:
        """From the content of a .model file of type BPE with byte pieces and no text normalisation."""
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        special = np.array([sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i) for i in ids])
        return cls([sp.id_to_piece(i) for i in ids], np.array([sp.get_score(i) for i in ids]), ~special, np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece of each substring hash, -1 if there is none."""
        out = np.full(len(hashes), -1)
        maybe = np.flatnonzero(self.filter[hashes % np.uint64(SLOTS)])
        at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
        out[maybe] = np.where(self.keys[at] == hashes[maybe], self.ids[at], -1)
        return out

    def joins(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether any piece holds the two characters next to each other."""
        out = self.joined_low[(a & 1023) << 10 | (b & 1023)]
        high = np.flatnonzero((a | b) >= 1024)
        key = a[high].astype(np.int64) << 32 | b[high]
        out[high] = self.joined[np.minimum(np.searchsorted(self.joined, key), len(self.joined) - 1)] == key
        return out

    def compatible(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging leaves each two neighbouring pieces as they are. Answers are remembered."""
        key = before * len(self.texts) + piece
        slot = (mix(key.astype(np.uint64)) % np.uint64(SLOTS)).astype(np.int64)
        out = self.known_answers[slot]
        new = np.flatnonzero(self.known_pairs[slot] != key)
        if len(new):
            keys, which = np.unique(key[new], return_inverse=True)
            out[new] = self._stay_apart(keys // len(self.texts), keys % len(self.texts))[which]
            self.known_pairs[slot[new]] = key[new]
            # Of several new pairs in one slot the last one stays; its answer has to be the one that is kept.
            last = self.known_pairs[slot[new]] == key[new]
            self.known_answers[slot[new][last]] = out[new][last]
        return out

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undo the merges within both pieces, the latest first. No merge across the border may have come before one.

        Of two merges with the same turn the left one comes first.
        """
        a, b, apart = a.copy(), b.copy(), np.ones(len(a), bool)
        limit, open_ = np.full(len(a), NEVER), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * len(self.texts) + y
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            crossed = (self.pairs[at] == key) & (self.pair_turns[at] < limit[open_])
            apart[open_[crossed]] = False
            left = self.turn[x] > self.turn[y]
            limit[open_] = np.where(left, self.turn[x], self.turn[y] + 1)
            a[open_], b[open_] = np.where(left, self.right[x], x), np.where(left, y, self.left[y])
            open_ = open_[~crossed & ((self.turn[x] > 0) | (self.turn[y] > 0))]
        return apart

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text begins and the last one ends."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        codes = _codes("".join(marked))
        borders = np.cumsum([0, *map(len, marked)])
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        cut = np.append(True, ~self.joins(codes[:-1], codes[1:]))
        cut[borders[borders < len(codes)]] = True
        begins = np.flatnonzero(cut)
        ends = np.append(begins[1:], len(codes))
        running = prefix_hashes(codes)
        _, once, which = np.unique(range_hashes(running, begins, ends), return_index=True, return_inverse=True)
        ids, first = self._segment(codes, running, begins[once], ends[once])
        counts = np.diff(first)[which]
        stops = np.cumsum(counts)
        out = ids[np.arange(stops[-1]) + np.repeat(first[which] - stops + counts, counts)]
        return out, np.append(0, stops)[np.searchsorted(begins, borders)]

    def _segment(self, codes: np.ndarray, running: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the words at codes[begin:end], and where those of each word begin and the last ones end."""
        lengths = ends - begins
        order = np.argsort(lengths, kind="stable")
        found, owner = [], []
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            length, n = int(lengths[rows[0]]), len(rows)
            piece, size = np.full((length + 1, n), -1), np.ones((length + 1, n), np.int64)
            for end in range(1, length + 1):
                most = min(end, self.longest)
                stop = np.tile(begins[rows] + end, most)
                taken = np.repeat(np.arange(1, most + 1), n)
                candidate = self.find(range_hashes(running, stop - taken, stop))
                hit = np.flatnonzero(candidate >= 0)
                word, taken, candidate = hit % n, taken[hit], candidate[hit]
                before = piece[end - taken, word]
                # At the start of a word nothing has to fit, nor after a character without a piece.
                fits = before < 0
                fits[~fits] = self.compatible(before[~fits], candidate[~fits])
                best = np.zeros(n, np.int64)
                np.maximum.at(best, word[fits], taken[fits] * len(self.texts) + candidate[fits])
                reached = best > 0
                piece[end, reached], size[end, reached] = best[reached] % len(self.texts), best[reached] // len(self.texts)
            at, left = np.full(n, length), np.arange(n)
            while len(left):
                found.append(np.where(piece[at[left], left] >= 0, piece[at[left], left], -1 - codes[begins[rows[left]] + at[left] - 1].astype(np.int64)))
                owner.append(rows[left])
                at[left] -= size[at[left], left]
                left = left[at[left] > 0]
        found, owner = np.concatenate(found)[::-1], np.concatenate(owner)[::-1]
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
        # Characters without a piece become the pieces of their UTF-8 bytes.
        spelled = {int(c): self.byte_ids[list(chr(-1 - c).encode())] for c in np.unique(found[found < 0])}
        width = np.ones(len(found), np.int64)
        for c, own in spelled.items():
            width[found == c] = len(own)
        out = np.repeat(found, width)
        place = np.cumsum(width) - width
        for c, own in spelled.items():
            for i, byte in enumerate(own):
                out[place[found == c] + i] = byte
        return out.astype(np.int32), np.append(0, np.cumsum(np.bincount(owner, width, minlength=len(begins)).astype(np.int64)))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self.piece_bytes[i] for i in ids.tolist()])[1:].decode(errors="replace")


def last_merge(text: str, turns: dict[str, int]) -> tuple[str, str] | None:
    """The two parts whose merge completes the text, or None if merging stops before."""
    parts = list(text)
    while len(parts) > 1:
        turn, i = min((turns.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if turn == NEVER:
            return None
        if len(parts) == 2:
            return parts[0], parts[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return None


_loaded: dict[bytes, Vocabulary] = {}


def _vocabulary(model: bytes) -> Vocabulary:
    """Each Python worker prepares a vocabulary once."""
    if model not in _loaded:
        _loaded[model] = Vocabulary.load(model)
    return _loaded[model]


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(model)
    for batch in batches:
        others = [name for name in batch.schema.names if name != "text"]
        for first, texts in pieces(batch.column("text")):
            ids, borders = vocabulary.encode([t.decode() for t in texts])
            tokens = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.record_batch([*(batch.column(n).slice(first, len(texts)) for n in others), tokens], [*others, "tokens"])


def _decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(model)
    for batch in batches:
        texts = [vocabulary.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch.column("tokens")]
        others = [name for name in batch.schema.names if name != "tokens"]
        yield pa.record_batch([*(batch.column(n) for n in others), pa.array(texts, pa.string())], [*others, "text"])


def _encode_and_decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for encoded in _encode(iter([batch.append_column("original", batch.column("text"))]), model):
            (decoded,) = _decode(iter([encoded]), model)
            text = decoded.column("text")
            restored = pc.equal(text, pc.fill_null(decoded.column("original"), ""))
            yield pa.record_batch([encoded.column("doc_id"), encoded.column("tokens"), text, restored], ["doc_id", "tokens", "text", "restored"])


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and tokens (array of ids) of each whole text, without begin and end tokens; one row per input row.

    tokenizer: a SentencePiece .model file of type BPE. Null and empty texts have no tokens.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(partial(_encode, model=_model(tokenizer)), "doc_id bigint, tokens array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and text of encoded documents; null tokens give null. Encoded text comes back as it was, but for the
    character U+2581, which the tokenizer uses for spaces and which comes back as one."""
    return encoded.select("doc_id", "tokens").mapInArrow(partial(_decode, model=_model(tokenizer)), "doc_id bigint, text string")


def encode_and_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens and tokens of each text, the text that the tokens give back, and whether it is the same (restored).

    One row per input row; a null text counts as empty.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    both = docs.mapInArrow(partial(_encode_and_decode, model=_model(tokenizer)), "doc_id bigint, tokens array<int>, text string, restored boolean")
    return both.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", "text", "restored")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    return encode_and_decode(table(spark, tables_dir, "documents"), tokenizer_path())
