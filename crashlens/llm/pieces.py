"""SentencePiece encoding and decoding of merge-type models.

The encoder does not merge a text from its characters up. It walks through the
text with the longest vocabulary piece at each place (found by an Aho-Corasick
automaton) and keeps a piece only if it is compatible with the one before:
merging the text of both from scratch must give these two pieces again. If no
piece fits, it steps back and marks the place as failed in a bitfield, so that
no place fails twice. A sequence whose neighbours are all compatible is the one
that merging gives, so the result is exact.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import once_per_worker

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Chunks of text whose encoding a Python worker remembers, twice over, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 250_000, 48
#: Rows of a batch that are worked on at once.
ROWS = 256


def model_path(folder: str | None = None) -> str:
    """The model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


class _Known(dict):
    """Encoded chunks; one that is missing is encoded, and kept unless it is long.

    When full it starts anew beside the one before, from which chunks that are
    still in use are taken over: common words stay, rare ones go.
    """

    def __init__(self, encode):
        self.encode = encode
        self.before: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        found = self.before.get(chunk)
        if found is None:
            found = self.encode(chunk)
        if len(chunk) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.before = dict(self)
                self.clear()
            self[chunk] = found
        return found


class PieceCodec:
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.surface = [self.model.id_to_piece(i) for i in ids]
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = {i: b for b, i in enumerate(self.byte_ids)}
        special = [i for i in ids if i in self.bytes or self.model.is_control(i) or self.model.is_unknown(i)]
        self.ids = {self.surface[i]: i for i in ids if i not in set(special)}
        self.score = {p: self.model.get_score(i) for p, i in self.ids.items()}
        self.plain = [None if i in set(special) else p.replace(SPACE, " ") for i, p in enumerate(self.surface)]
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece[::-1], piece)
        self.matches.make_automaton()
        self.chunks = self._chunk_pattern().findall
        self.fits: dict[tuple[str, str], bool] = {}
        self.grown: dict[str, tuple] = {}
        self.known = _Known(self._chunk_ids)

    def _chunk_pattern(self) -> re.Pattern:
        """Cuts a text where no merge can reach across: before a run of spaces, and
        around ASCII characters that no piece has."""
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            return re.compile(".+", re.DOTALL)
        held = set("".join(self.ids))
        lone = "".join(re.escape(c) for c in map(chr, range(128)) if c not in held)
        return re.compile(f"{SPACE}+[^{SPACE}{lone}]*|[^{SPACE}{lone}]+" + (f"|[{lone}]" if lone else ""))

    def _edge(self, piece: str, left: bool) -> list[tuple[str, float]] | None:
        """How the first (or last) part of a piece grows while its characters are merged,
        best score first and leftmost among equals: each part with the score at which it
        is taken up. None if merging does not end in the piece."""
        parts, now, grown = list(piece), np.inf, []
        while len(parts) > 1:
            score, i = max((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                return None
            i, now = -i, min(now, score)
            if i == (0 if left else len(parts) - 2):
                grown.append((parts[0 if left else -1], now))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*grown, (piece, -np.inf)]

    def _edges(self, piece: str) -> tuple:
        if (found := self.grown.get(piece)) is None:
            found = self.grown[piece] = (self._edge(piece, True), self._edge(piece, False))
        return found

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives these two pieces; with no left one, the right alone.

        The merges are replayed at the border only: the pair is broken if the two
        parts that meet there merge before either is taken up on its own side.
        """
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        before, after = self._edges(left)[1] if left else None, self._edges(right)[0]
        fit = after is not None
        i = j = 0
        while before and after:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            meet = self.score.get(a + b)
            if meet is not None and meet > a_ends and meet >= b_ends:
                fit = False
                break
            if a_ends == b_ends == -np.inf:
                break
            i, j = (i + 1, j) if a_ends >= b_ends else (i, j + 1)
        self.fits[left, right] = fit
        return fit

    def split(self, text: str) -> list[str]:
        """The pieces of normalised text; a character outside the vocabulary is a piece of its own."""
        size = len(text)
        starting: list[list[str]] = [[] for _ in text]
        for end, piece in self.matches.iter(text[::-1]):  # longest first at each place
            starting[size - 1 - end].append(piece)
        alive = bytearray(b"\1") * (size + 1)
        pieces, chosen, fits = [], [], self.fits
        at, option, before = 0, 0, ""
        while at < size:
            options = starting[at]
            if not options or len(options[-1]) > 1:
                options.append(text[at])
            for k in range(option, len(options)):
                piece = options[k]
                if alive[at + len(piece)]:
                    if (fit := fits.get((before, piece))) is None:
                        fit = self.compatible(before, piece)
                    if fit:
                        pieces.append(piece)
                        chosen.append(k)
                        at, option, before = at + len(piece), 0, piece
                        break
            else:
                alive[at] = 0
                at, option = at - len(pieces.pop()), chosen.pop() + 1
                before = pieces[-1] if pieces else ""
        return pieces

    def _chunk_ids(self, chunk: str) -> bytes:
        numbers, ids = self.ids, array("i")
        for piece in self.split(chunk):
            if piece in numbers:
                ids.append(numbers[piece])
            else:
                ids.extend(self.byte_ids[b] for b in piece.encode())
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without begin or end marks."""
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.chunks(self.model.normalize(text)))), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of any ids. Bytes that are no UTF-8 become U+FFFD each."""
        plain = self.plain
        parts = [plain[i] for i in ids]
        if None in parts:
            parts = list(self._with_special(ids))
        text = "".join(parts)
        first = next((i for i in ids if not self.model.is_control(i)), None)
        return text[1:] if first is not None and (plain[first] or "").startswith(" ") else text

    def _with_special(self, ids: list[int]) -> Iterator[str]:
        run = bytearray()
        for i in [*ids, None]:
            if i in self.bytes:
                run.append(self.bytes[i])
                continue
            if run:
                yield _text_of(bytes(run))
                run.clear()
            if i is not None:
                yield self.plain[i] if self.plain[i] is not None else " ⁇ " if self.model.is_unknown(i) else ""


def _text_of(run: bytes) -> str:
    """Bytes as text; each byte that starts no character is U+FFFD."""
    try:
        return run.decode()
    except UnicodeDecodeError:
        out, at = [], 0
        while at < len(run):
            for size in (1, 2, 3, 4):
                try:
                    out.append(run[at : at + size].decode())
                    break
                except UnicodeDecodeError:
                    size = 0
            if not size:
                out.append("�")
            at += size or 1
        return "".join(out)


def _ids_of(codec: PieceCodec, texts: pa.Array) -> pa.ListArray:
    ids = [codec.encode(t.as_py() or "") for t in texts]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))


def _text_of_ids(codec: PieceCodec, lists: pa.ListArray) -> pa.Array:
    return pa.array([codec.decode(x.values.drop_null().to_numpy().tolist() if x.is_valid else []) for x in lists], pa.string())


def _both(codec: PieceCodec, texts: pa.Array) -> pa.StructArray:
    ids = _ids_of(codec, texts)
    return pa.StructArray.from_arrays([ids, _text_of_ids(codec, ids)], ["ids", "decoded"])


def _in_slices(model: str, work, kind: str):
    """A column function that does ``work`` for a few rows at a time, with one codec for each Python worker."""

    @F.arrow_udf(kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = once_per_worker(("piece codec", model), lambda: PieceCodec(model))
        for batch in batches:
            yield pa.concat_arrays([work(codec, batch.slice(at, ROWS)) for at in range(0, max(1, len(batch)), ROWS)])

    return run


def piece_ids(text: Column, model: str) -> Column:
    """The piece ids of a text column, as array<int>; null counts as empty."""
    return _in_slices(model, _ids_of, "array<int>")(text)


def piece_text(ids: Column, model: str) -> Column:
    """The text of an array<int> column of piece ids; a null list gives the empty text, a null id nothing."""
    return _in_slices(model, _text_of_ids, "string")(ids)


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """Per row of ``docs``: ``row`` (its columns, whatever their names), ``ids`` and
    ``decoded``, the text those ids stand for. Null and empty texts have no ids.

    One Python worker does both for a row, so a task holds one vocabulary.
    """
    both = _in_slices(model, _both, "struct<ids: array<int>, decoded: string>")
    held = docs.select(F.struct("*").alias("row"), both(F.col("text")).alias("found"))
    return held.select("row", "found.ids", "found.decoded")
