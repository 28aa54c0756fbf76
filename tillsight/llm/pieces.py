"""SentencePiece encoding and decoding with a shared-prefix forward search.

A text becomes marked words: each starts with the mark that stands for a space,
and no piece of the vocabulary reaches over such a start, so equal words have
equal pieces wherever they stand.  The distinct words of a chunk are sorted,
which lays them out as the depth-first walk of their trie: each word keeps the
forward states of the prefix it shares with the one before.

The forward state of a prefix is the last piece of its best path.  Where pieces
were made by merging pairs, the path is best if its neighbours would not have
merged otherwise, and exactly one piece can follow each earlier state.  So a
state needs the pieces that end there and a cached test of two neighbours, and
the result equals the vocabulary's own encoder.  The pieces that end somewhere
depend only on the longest beginning of a piece that ends there, which follows
from the one before in a single step.

Characters outside the vocabulary become their UTF-8 bytes.  The mark itself,
where a text holds it as a character, does so too, so decoding restores every
text exactly.  A null text has no pieces and decodes to null; an empty one has
none and decodes to the empty text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillsight.llm.words import text_chunks

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# New words after which a task forgets those that it has not met since the last such time.
CACHED_WORDS = 150_000
# Bytes of text that a task encodes at once.
CHUNK_BYTES = 500_000
# Steps between places after which a task forgets them.
KEPT_STEPS = 1_000_000


class Place(NamedTuple):
    """A beginning of a piece, the places after one more character, and the pieces that end it, longest first.

    Each of these pieces comes with its length, its id and what is known of its neighbours.
    """

    text: str
    following: dict[str, Place]
    ending: list[tuple[int, int, dict[int, bool]]]


class PieceCodec:
    """Encoder and decoder for a vocabulary of merged pieces with byte fallback."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], controls: set[int]):
        self.pieces, self.scores, self.byte_ids, self.controls = pieces, scores, byte_ids, controls
        self._prepare()

    @staticmethod
    def from_file(path: str) -> PieceCodec:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        controls = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        return PieceCodec([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], byte_ids, controls)

    def _prepare(self) -> None:
        apart = self.controls | set(self.byte_ids)
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in apart}
        self.beginnings = {p[:i] for p in self.ids for i in range(len(p) + 1)} | {""}
        self.places: dict[str, Place] = {}
        self.steps = 0
        # For each piece, the pieces after which it was tried, and whether it stayed whole.
        self.together: dict[int, dict[int, bool]] = {i: {} for i in self.ids.values()}
        self.tried = 0
        self.lengths = [len(p) for p in self.pieces]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.bytes = [b"" if i in self.controls else p.replace(MARK, " ").encode() for i, p in enumerate(self.pieces)]
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])

    def __getstate__(self):
        return self.pieces, self.scores, self.byte_ids, self.controls

    def __setstate__(self, state):
        self.pieces, self.scores, self.byte_ids, self.controls = state
        self._prepare()

    def merged(self, text: str) -> list[str]:
        """Merge pairs of neighbours, best score first and leftmost among equals, until none is left."""
        parts = list(text)
        while True:
            best = max(((self.scores[i], -k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _fits(self, before: int, piece: int) -> bool:
        """Whether ``piece`` stays whole after ``before``, or at a start if that is -1."""
        parts = [self.pieces[piece]] if before < 0 else [self.pieces[before], self.pieces[piece]]
        if self.tried > 2_000_000:
            self.tried = 0
            for known in self.together.values():
                known.clear()
        self.tried += 1
        return self.together[piece].setdefault(before, self.merged("".join(parts)) == parts)

    def _place(self, text: str) -> Place:
        """What the search needs to know of ``text``: its longest ending that begins a piece."""
        while text not in self.beginnings:
            text = text[1:]
        if text not in self.places:
            ends = range(len(text)) if text[-1:] in self.ids else ()
            found = [(len(text) - i, self.ids[text[i:]]) for i in ends if text[i:] in self.ids]
            self.places[text] = Place(text, {}, [(length, piece, self.together[piece]) for length, piece in found])
        return self.places[text]

    def _step(self, place: Place, char: str) -> Place:
        """The place after one more character, kept for the next time."""
        if self.steps > KEPT_STEPS:
            self.steps = 0
            for known in self.places.values():
                known.following.clear()
        self.steps += 1
        return place.following.setdefault(char, self._place(place.text + char))

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Piece ids, as int32 bytes, of distinct words given without their first mark."""
        fits, step, lengths = self._fits, self._step, self.lengths
        last, places, shared_word = [-1], [self._place("")], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, shared_word):
                if a != b:
                    break
                shared += 1
            marked = MARK + word.replace(MARK, "\0").replace(" ", MARK)
            # States up to the shared prefix stay; state i belongs to the first i characters, mark included.
            del last[shared + 2 if len(last) > 1 else 1:], places[shared + 2 if len(places) > 1 else 1:]
            place = places[-1]
            following = place.following
            for end, char in enumerate(marked[len(last) - 1:], len(last)):
                place = following.get(char) or step(place, char)
                _, following, ending = place
                state = -1
                for length, piece, known in ending:
                    before = last[end - length]
                    fit = known.get(before)
                    if fit or fit is None and fits(before, piece):
                        state = piece
                        break
                last.append(state)
                places.append(place)
            shared_word = word
            found, end = [], len(marked)
            while end:
                piece = last[end]
                if piece < 0:
                    found.extend(self.byte_ids[b] for b in reversed(word[end - 2].encode()))
                    end -= 1
                else:
                    found.append(piece)
                    end -= lengths[piece]
            found.reverse()
            yield word, array("i", found).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of each text, as int32 bytes."""
        split = [_marked_words(t) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        new = {w for words in split for w in words} - self.known.keys()
        met = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in met)
        self.known.update(self.encode_words(new - met))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of piece ids; the mark before its first word goes."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _marked_words(text: str) -> list[str]:
    """Cut a text before each space that ends a word; the first space of a word is left out."""
    words = text.split(" ")
    if "" not in words:
        return words
    out, run = [], ""
    for i, word in enumerate(words):
        if word or i == len(words) - 1:
            out.append(run + word)
            run = ""
        else:
            run += " "
    return out


def load_codec(path: str | None = None) -> PieceCodec:
    """The codec of a model file; by default the one in the folder that TOKENIZER_DIR names."""
    return PieceCodec.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def _encoded(codec: PieceCodec, texts: pa.Array) -> pa.Array:
    ids = codec.encode(texts.to_pylist())
    bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(ids), np.int32)), mask=texts.is_null())


def _decoded(codec: PieceCodec, pieces: pa.Array) -> pa.Array:
    return pa.array([codec.decode(x.values.to_numpy()) if x.is_valid else None for x in pieces], pa.string())


def _schema(docs: DataFrame, *more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *more])


def encode_texts(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """``docs`` with ``pieces``, the piece ids of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _ in text_chunks(batch.column("text"), CHUNK_BYTES):
                rows = batch.slice(first, end - first)
                yield rows.append_column("pieces", _encoded(shared.value, rows.column("text")))

    return docs.mapInArrow(encode, _schema(docs, "pieces array<int>"))


def decode_pieces(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``pieces``."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("decoded", _decoded(shared.value, batch.column("pieces")))

    return encoded.mapInArrow(decode, _schema(encoded, "decoded string"))


def encode_and_verify(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """``doc_id, n_pieces, pieces, restored`` for every row of ``docs(doc_id, text)``; ``restored`` tells that decoding gives the text back.

    One pass encodes and decodes, so texts never travel back from the Python workers.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _ in text_chunks(batch.column("text"), CHUNK_BYTES):
                rows = batch.slice(first, end - first)
                texts = rows.column("text")
                pieces = _encoded(shared.value, texts)
                same = pc.equal(texts.cast(pa.string()), _decoded(shared.value, pieces)).fill_null(True)
                yield pa.record_batch([rows.column("doc_id"), pc.list_value_length(pieces).fill_null(0).cast(pa.int64()), pieces, same],
                                      names=["doc_id", "n_pieces", "pieces", "restored"])

    return docs.mapInArrow(verify, _schema(docs.select("doc_id"), "n_pieces long", "pieces array<int>", "restored boolean"))
