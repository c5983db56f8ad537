"""SentencePiece encoding by a streaming Viterbi search, and decoding.

A BPE model's scores rank merges and aren't log-probabilities, so the search
doesn't add them up. A path is possible if every two neighbouring pieces would
also stay apart when the model merges just their text; exactly one path through
any text has that property, and it is the model's own encoding. Each boundary in
the text thus keeps one backpointer. No piece is longer than a known maximum, so only
the boundaries in a window of that length can lead on. Once the paths back from all of them meet in
one boundary, everything before it is final: its ids are committed and forgotten.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession

from oodscope.llm.texts import Remembered, slabs

SPACE = "▁"
_SIGNS = r"!-/:-@\[-`{-~"
# Distinct words whose ids a Python worker remembers.
MEMO_WORDS = 400_000
# Pairs of pieces that a worker remembers whether to keep apart.
MEMO_PAIRS = 400_000
# Texts that are encoded before their ids are handed on.
ROWS_AT_A_TIME = 200


class Apart(dict):
    """Which pieces stay apart from one before them, found when first asked for."""

    def __init__(self, encoder: StreamingEncoder, left: str):
        self.encoder, self.left = encoder, left

    def __missing__(self, right: str) -> bool:
        self.encoder.checked += 1
        found = self[right] = self.encoder.merge(self.left + right) == ([self.left] if self.left else []) + [right]
        return found


class StreamingEncoder:
    """Encodes and decodes with a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.coded = Remembered(self._bytes)
        self.coded.update((piece, array("i", [i]).tobytes()) for piece, i in self.ids.items())
        self.endings = Automaton()  # finds the pieces that end at each character, the longest first
        for piece in self.ids:
            self.endings.add_word(piece, (piece, len(piece)))
        self.endings.make_automaton()
        surface = [b"" if i in special else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for b, i in enumerate(self.bytes):
            surface[i] = bytes([b])
        self.surface = pa.array(surface, pa.large_binary())
        # Where no piece can span a place, all paths meet: before spaces, around line ends, and
        # before signs, but for the signs that some piece joins to the character before.
        if any(re.search(rf"[^{SPACE}]{SPACE}|\n", piece) for piece in self.ids):
            raise ValueError(f"{path} has pieces that span words or lines")
        self.words = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.units = re.compile(rf"{SPACE}*(?:[{_SIGNS}]*[^{SPACE}\n{_SIGNS}]+|[{_SIGNS}]+)|{SPACE}+|\n")
        joined = {m for piece in self.ids for m in re.findall(rf"([^{SPACE}{_SIGNS}])[{_SIGNS}]", piece)}
        self.joined = re.compile(f"[{re.escape(''.join(sorted(joined)))}]" if joined else r"(?!)")
        self.known = Remembered(self._unit)
        self.after: dict[str, Apart] = Remembered(lambda left: Apart(self, left))
        self.checked = 0

    def merge(self, text: str) -> list[str]:
        """The model's own merging, best score first, for texts of a piece or two."""
        parts, score = list(text), lambda pair: self.scores.get(pair, -np.inf)
        scores = [score(a + b) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -np.inf:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i])
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1])
        return parts

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of a text, given out as soon as they are final."""
        after, endings, stride = self.after, self.endings.iter(""), 4 * self.longest
        # The last final boundary, the piece that ends at each boundary from there, and what stays apart from it.
        final, last, apart = 0, [""], [after[""]]
        for read in range(0, len(text), stride):
            endings.set(text[read:read + stride])
            known, skipped = len(last), final - 1
            for at, (piece, length) in endings:
                end = at - skipped
                if known > end:
                    continue
                while known < end:  # no piece ends there: the character stands alone
                    last.append(text[skipped + known])
                    apart.append(after[last[-1]])
                    known += 1
                if length <= end and apart[end - length][piece]:
                    last.append(piece)
                    apart.append(after[piece])
                    known += 1
            end = min(read + stride, len(text)) - final
            alone = text[final + len(last) - 1:final + end]
            last += alone
            apart += map(after.__getitem__, alone)
            if final + end < len(text):
                alive = {*range(end - self.longest + 1, end + 1)}
                while len(alive) > 1:
                    latest = max(alive)
                    alive.remove(latest)
                    alive.add(latest - len(last[latest]))
                end = alive.pop()
            yield from self._path(last, end)
            final, last, apart = final + end, last[end:], apart[end:]

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        """The pieces between the last final boundary, 0, and `end`."""
        found = []
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _unit(self, unit: str) -> bytes:
        return b"".join(map(self.coded.__getitem__, self.pieces(unit)))

    def _bytes(self, character: str) -> bytes:
        return array("i", [self.bytes[b] for b in character.encode("utf-8", "replace")]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        out = []
        for k, part in enumerate(slabs(text)):
            self.known.forget(MEMO_WORDS)
            if self.checked > MEMO_PAIRS:
                self.after.clear()
                self.checked = 0
            split = self.words if self.joined.search(part) else self.units
            out += map(self.known.__getitem__, split.findall((SPACE if k == 0 else "") + part.replace(" ", SPACE)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts first."""
        written = self.surface.take(pa.array(ids)).buffers()[2]
        return written.to_pybytes().decode("utf-8", "replace").removeprefix(" ") if written else ""


@cache
def _encoder(path: str) -> StreamingEncoder:
    return StreamingEncoder(path)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, ids, n_ids and the text decoded from the ids, for each row of `docs`.

    Null and empty texts have no ids and decode to an empty text. One pass does both
    directions, a few hundred texts at a time, so a worker never holds the ids of more.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_A_TIME):
                some = batch.slice(k, ROWS_AT_A_TIME)
                ids = [encoder.encode(text or "") for text in some["text"].to_pylist()]
                sizes = np.array([len(x) for x in ids], np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()),
                                                 pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], lists, pa.array(sizes), pa.array([encoder.decode(x) for x in ids], pa.string())],
                    ["doc_id", "ids", "n_ids", "decoded"])

    rows = docs.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, n_ids int, decoded string"
    return rows.mapInArrow(there_and_back, schema)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids, and its text as decoded from them."""
    return encode_and_decode(spark.read.parquet(f"{root}/documents.parquet"))
