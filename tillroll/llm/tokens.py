"""Token ids of whole texts, each distinct word tokenized once per block."""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces whose ids a Python worker remembers.
REMEMBERED_PIECES = 200_000
#: Characters from here on may be newer than Python's own tables, or combine in ways that these order differently.
PLAIN_BELOW = "\u0300"


class WordTokenizer:
    """A `tokenizers` file whose tokens never span white space.

    Normalizes and splits each distinct word of a block once, and asks the
    file's BPE model for each distinct piece. The ids equal those of encoding
    the whole text, since neither the split pattern nor the model looks past
    white space. Special tokens in a text keep their own ids. Words with other than
    Latin letters go to the file's tokenizer whole, many in one call.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_file(path)
        self._model = self._whole.model
        pattern = json.loads(self._whole.pre_tokenizer.__getstate__())["pretokenizers"][0]["pattern"]["Regex"]
        self._pieces = regex.compile(rf"\n|{pattern}")
        self._specials = [t.content for t in self._whole.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, self._specials)) or r"(?!)")
        self._letters = byte_letters()
        self._odd = re.compile(f"[^\\x00-{chr(ord(PLAIN_BELOW) - 1)}]")
        self._known: dict[str, bytes] = {}

    def _piece_ids(self, piece: str) -> bytes:
        ids = self._known.get(piece)
        if ids is None:
            if len(self._known) >= REMEMBERED_PIECES:
                self._known.clear()
            tokens = self._model.tokenize(piece.encode().decode("latin-1").translate(self._letters))
            ids = self._known[piece] = np.array([t.id for t in tokens], np.uint32).tobytes()
        return ids

    def _whole_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word from the file's tokenizer, words parted by a special token."""
        if not words:
            return []
        between = next((t for t in self._specials if not any(t in w for w in words)), None)
        if between is None:
            return [np.array(self._whole.encode(w, add_special_tokens=False).ids, np.uint32).tobytes() for w in words]
        ids = np.array(self._whole.encode(between.join(words), add_special_tokens=False).ids, np.uint32)
        cuts = np.flatnonzero(ids == self._whole.token_to_id(between))
        return [ids[a:b].tobytes() for a, b in zip([0, *(cuts + 1)], [*cuts, len(ids)], strict=True)]

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and the number of ids per word."""
        ids: list[bytes] = []
        own: list[bytes] = []
        odd = [i for i, w in enumerate(words) if self._odd.search(w) or "<|" in w and self._special.search(w)]
        whole = dict(zip(odd, self._whole_ids([words[i] for i in odd]), strict=True))
        text = "\n".join("" if i in whole else w for i, w in enumerate(words))
        # Lower-casing goes letter by letter, as the file's normalizer does it.
        text = unicodedata.normalize("NFC", text).lower()
        for piece in chain(self._pieces.findall(text), ["\n"]):
            if piece != "\n":
                own.append(self._piece_ids(piece))
                continue
            ids.append(whole.get(len(ids)) or b"".join(own))
            own.clear()
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return np.frombuffer(b"".join(ids), np.uint32), length

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids begin (one entry more at the end)."""
        words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
        flat = words.flatten().dictionary_encode()
        code = flat.indices.to_numpy()
        ids, length = self.word_ids(flat.dictionary.to_pylist()) if len(flat.dictionary) else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        start, count = np.cumsum(length) - length, length[code]
        ends = np.cumsum(count)
        total = int(ends[-1]) if len(ends) else 0
        place = np.arange(total) + np.repeat(start[code] - (ends - count), count)
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return ids[place], np.concatenate([[0], ends])[bounds]


@cache
def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level BPE writes for each byte: printable ones stand for themselves, the others follow from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    return WordTokenizer(path)
