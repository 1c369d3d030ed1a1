"""Encoding and decoding with a byte-pair piece model, such as the ``.model`` files of large language models.

The encoder gives the ids that merging gives, without replaying the merges of
a whole text. It walks forward by longest matches (an Aho-Corasick automaton
over the pieces). A piece may follow another only if merging the two pieces'
characters anew yields exactly these two; if no piece fits, the walk marks the
position as failed in a bit field, steps back and shortens the last piece.
Since pairs that pass this test chain up to the one merge result, the walk
ends with it.

Texts are cut before spaces and at line ends where no piece reaches across,
and each distinct cut is encoded once per worker.

Null and empty texts have no ids and decode to the empty text. Characters
without a piece become byte pieces.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import Memo, slices

SPACE = "▁"
SLICE_BYTES = 1 << 20


class PieceModel:
    """Encoder and decoder for the content of a model file."""

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(own.get_piece_size())
        special = {i for i in ids if own.is_control(i) or own.is_unknown(i) or own.is_unused(i)}
        self.bytes_at = {int(own.id_to_piece(i)[3:5], 16): i for i in ids if own.is_byte(i)}
        self.ids = {own.id_to_piece(i): i for i in ids if i not in special and not own.is_byte(i)}
        self.unknown = own.unk_id()
        # Merges run from the highest score down.
        self.rank = {piece: -own.get_score(i) for piece, i in self.ids.items()}
        self.prefixed = own.encode("a", out_type=str)[0].startswith(SPACE)
        self.most = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.cut_at_space = not any(a != SPACE and b == SPACE for piece in self.ids for a, b in pairwise(piece))
        self.cut_at_line = not any("\n" in piece for piece in self.ids)
        self.fits = Memo(self._fits, 1_000_000)
        self.halves = Memo(self._halves)
        self.shorter = Memo(self._shorter)
        self.whole = Memo(lambda part: np.array(self.encode_part(part), "<u4").tobytes())
        self.word = Memo(self._word)
        # Neighbouring characters inside pieces; no merge joins any others.
        self.joined = {a + b for piece in self.ids for a, b in pairwise(piece)}
        self.written = [own.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for i in special:
            self.written[i] = own.decode([i]).encode()
        for byte, i in self.bytes_at.items():
            self.written[i] = bytes([byte])

    def merge(self, text: str, until: int = 1) -> list[str]:
        """Pieces by merging: the best-ranked neighbours first, the leftmost of equals; stops at ``until`` pieces."""
        parts, rank = list(text), self.rank
        while len(parts) > until:
            ranks = [rank.get(a + b, np.inf) for a, b in pairwise(parts)]
            best = min(ranks)
            if best == np.inf:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _halves(self, piece: str) -> tuple[float, str, str]:
        """The rank of the last merge that makes ``piece``, and the two pieces it joins; characters have rank -1.

        Pieces that merging never makes, or makes out of order of rank, have
        no halves (rank NaN).
        """
        if len(piece) == 1:
            return -1.0, piece, piece
        parts = self.merge(piece, 2)
        if len(parts) == 2 and self.merge(piece) == [piece]:
            if self.rank[piece] > max(self.halves[parts[0]][0], self.halves[parts[1]][0]):
                return self.rank[piece], *parts
        return np.nan, "", ""

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether merging both pieces' characters anew gives these two pieces again.

        Takes the merges back from the last to the first: before each, the
        ends that met must not have had a better-ranked merge with each other.
        """
        left, right = pair
        limit = np.inf
        while True:
            made_left, made_right = self.halves[left][0], self.halves[right][0]
            if made_left != made_left or made_right != made_right:
                return self.merge("".join(pair)) == list(pair)
            if self.rank.get(left + right, np.inf) < limit:
                return False
            if made_left == made_right == -1:
                return True
            # Of equal merges the left one comes first, hence the half rank.
            if made_left > made_right:
                limit, left = made_left, self.halves[left][2]
            else:
                limit, right = made_right + 0.5, self.halves[right][1]

    def _shorter(self, piece: str) -> str | None:
        """The longest piece that ``piece`` begins with, apart from itself."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), None)

    def encode_known(self, text: str) -> list[str]:
        """Pieces of a text whose characters all are pieces."""
        longest = lambda at: next(self.automaton.iter_long(text[at : at + self.most]))[1]
        pieces, failed, at, piece = [], bytearray(len(text) // 8 + 1), 0, longest(0)
        while True:
            while piece and (
                failed[at + len(piece) >> 3] >> (at + len(piece) & 7) & 1
                or not (self.fits[pieces[-1], piece] if pieces else self.halves[piece][1] or self.merge(piece) == [piece])
            ):
                piece = self.shorter[piece]
            if piece:
                pieces.append(piece)
                at += len(piece)
                if at == len(text):
                    return pieces
                piece = longest(at)
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last = pieces.pop()
                at -= len(last)
                piece = self.shorter[last]

    def _word(self, word: str) -> bytes:
        """Ids of a space and ``word``, or of ``word`` alone if it begins with a line end."""
        end = len(word)
        while end > 1 and word[end - 2 : end] not in self.joined:
            end -= 1
        if end < len(word):
            return self.word[word[:end]] + b"".join(map(self.whole.__getitem__, word[end:]))
        return self.whole.function(word if word[:1] == "\n" else SPACE + word)

    def encode_part(self, text: str) -> list[int]:
        """Ids of a text in which spaces are already marked."""
        out, start = [], 0
        for end in range(1, len(text) + 1):
            if text[end - 1 : end + 1] in self.joined:
                continue
            # Nothing joins the characters on both sides of ``end``.
            part, start = text[start:end], end
            if part in self.ids and len(part) == 1:
                out.append(self.ids[part])
            elif len(part) > 1:
                out += [self.ids[p] for p in self.encode_known(part)]
            else:
                out += [self.bytes_at[b] for b in part.encode()] if self.bytes_at else [self.unknown]
        return out

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        marked = (" " * self.prefixed + text).replace(" ", SPACE)
        if not (self.cut_at_space and self.cut_at_line):
            return self.whole[marked]
        words = marked.replace("\n", SPACE + "\n").split(SPACE)
        if words[0] == "" and "" not in words[1:]:
            return b"".join(map(self.word.__getitem__, words[1:]))
        return b"".join(map(self.whole.__getitem__, re.findall(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", marked)))

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "surrogateescape")
        text = re.sub("[\udc80-\udcff]", "�", text)
        return text[1:] if self.prefixed and text[:1] == " " else text


@functools.lru_cache(maxsize=2)
def load(model: bytes) -> PieceModel:
    """One model per worker, so that its known words serve all tasks."""
    return PieceModel(model)


def encode(frame: DataFrame, text: str, model_file: str, decoded: bool = False) -> DataFrame:
    """``frame`` plus ``piece_ids`` (array of int) for column ``text``, and ``piece_text``, the ids decoded, if asked for.

    They take the place of older columns of these names.
    """
    added = ["piece_ids", "piece_text"] if decoded else ["piece_ids"]
    names = [c for c in frame.columns if c.lower() not in added]
    place = names.index(text)
    frame = frame.drop(*added).toDF(*[f"other_{i}" for i in range(len(names))])
    text = f"other_{place}"
    with open(model_file, "rb") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(content)
        for batch in slices(batches, text, SLICE_BYTES):
            codes = [model.encode(t.as_py() or "") for t in batch.column(batch.schema.get_field_index(text))]
            ends = np.cumsum([0, *(len(c) // 4 for c in codes)], dtype=np.int32)
            values = np.frombuffer(b"".join(codes), "<i4")
            columns = [*batch.columns, pa.ListArray.from_arrays(ends, values)]
            if decoded:
                columns.append(pa.array([model.decode(np.frombuffer(c, "<u4").tolist()) for c in codes], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *added])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in frame.schema.fields)
    return frame.mapInArrow(run, f"{fields}, piece_ids array<int>" + ", piece_text string" * decoded).toDF(*names, *added)


def round_trip(documents: DataFrame, model_file: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    done = encode(documents.select("doc_id", "text"), "text", model_file, decoded=True)
    return done.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("piece_text", 256).alias("decoded_sha256"),
    )
