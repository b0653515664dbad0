"""Fast exact encoding of whole texts with a `tokenizers` vocabulary.

Both byte-level and lower-casing word vocabularies always split a text where white space
follows something else. So a text is cut into pieces there, the tokenizer sees every
distinct piece once per worker, and a text's ids are its pieces' ids joined together.
"""

from __future__ import annotations

import os
import re

import numpy as np

WHITE = "\t-\r \x85\xa0  -     　"
RUN = re.compile(f"[{WHITE}]{{2}}")
#: What a text with such a run must hold.
RUN_HINTS = "  ", " \n", "\n ", "\n\n", *re.sub("[ \n]", "", "".join(c for c in map(chr, range(0x3001)) if re.fullmatch(f"[{WHITE}]", c)))
CUT = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")
#: A space, a word of letters, and marks. U+0130 turns into a letter and a mark in lower case.
WORD = re.compile(r" [^\W\d_]*[^\W\d_\u0130]([!#$%&*,.:;?|]*)")
#: New pieces after which a worker forgets those it has not met since the last time; about 250 MB in all.
REMEMBERED = 600_000
_ENCODERS: dict[str, PieceEncoder] = {}


def split_pieces(text: str) -> list[str]:
    """`text` cut before every run of white space that follows something else."""
    if "\0" in text:
        return [text]
    # Plain searches are much faster than the pattern, which few texts need.
    if any(x in text for x in RUN_HINTS) and RUN.search(text):
        return CUT.sub("\0", text).split("\0")
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class PieceEncoder:
    """Encodes texts to ids, as little-endian unsigned 16-bit bytes where the vocabulary allows."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.remembered = remembered

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces: plain words in one text together, the others singly.

        Punctuation after a letter starts a new token in any case, so a word's ids are
        found once for all the marks that may follow it.
        """
        tails = {p: m[1] for p in pieces if (m := WORD.fullmatch(p))}
        stems = {p[: len(p) - len(t)] for p, t in tails.items()}.difference(self.known)
        if stems:
            stems = list(stems)
            found = self.tokenizer.encode("".join(stems), add_special_tokens=False)
            # A stem is at least one word to the tokenizer. Where one counts as several, places in the text tell
            # the stems apart, which takes longer.
            at, starts = found.word_ids, np.arange(len(stems) + 1)
            if at[-1] != len(stems) - 1:
                at, starts = [s for s, _ in found.offsets], np.cumsum([0, *map(len, stems)])
            packed = self._packed(found.ids)
            ends = (np.searchsorted(np.array(at), starts) * self.dtype.itemsize).tolist()
            self.known.update((p, packed[i:j]) for p, i, j in zip(stems, ends, ends[1:]))
        rest = [*pieces.difference(tails), *set(tails.values()).difference(self.known)]
        found = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        self.known.update((p, self._packed(x.ids)) for p, x in zip(rest, found))
        self.known.update((p, self.known[p[: len(p) - len(t)]] + self.known[t]) for p, t in tails.items() if t)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text, equal to encoding it whole without special tokens added."""
        if len(self.known) > self.remembered:
            self.known, self.earlier = {}, self.known
        cut = [split_pieces(t) for t in texts]
        new = set().union(*cut).difference(self.known)
        again = self.earlier.keys() & new
        self.known.update(zip(again, map(self.earlier.__getitem__, again)))
        new -= again
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, c)) for c in cut]


def piece_encoder(path: str) -> PieceEncoder:
    """This worker's encoder for the tokenizer file at `path`."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def tokenizer_path(file: str, folder: str | None = None) -> str:
    """The tokenizer `file` in `folder`, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)
