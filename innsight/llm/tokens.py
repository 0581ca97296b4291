"""Token ids of many texts with a byte-level BPE vocabulary, encoding every distinct piece of a batch once.

The vocabulary's split pattern always splits before a blank that follows a visible character. Texts are cut
there, the distinct pieces are laid end to end as one text, and its ids are dealt back to the pieces by their
length in bytes. The ids are those that encoding each whole text gives. The marker for the end of a text, where a
text holds it, is one token.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_MARKER = "<|endoftext|>"  # its id is the next one after the vocabulary's

_VISIBLE = np.zeros(256, bool)  # ASCII characters that are no blanks
_VISIBLE[33:127] = True
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 13, 32]] = True


class PieceTokenizer:
    """Encodes slices of UTF-8 text. ``path``: a file of base64 tokens and their ids."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        marker = max(ids.values()) + 1
        self.size = marker + 1
        self.bytes_of = np.zeros(self.size, np.int64)
        self.bytes_of[list(ids.values())] = [len(token) for token in ids]
        self.bytes_of[marker] = len(END_MARKER)
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={END_MARKER: marker})

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.encoding.encode(text.decode(), allowed_special="all"), np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice in a row, and the texts' bounds in them."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        visible = _VISIBLE[data]
        # The letters from À to ÿ are two bytes, of which the first is 0xC3; other characters may be blanks.
        visible[1:] |= data[:-1] == 0xC3
        cuts = np.ones(len(data) + 1, bool)
        cuts[1:-1] = _BLANK[data[1:]] & visible[:-1]
        cuts[offsets] = True
        places = np.flatnonzero(cuts)
        joins = _BLANK[data[places[:-1]]] & visible[places[1:] - 1]  # pieces that can stand in a row
        pieces = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(data))])
        coded = pieces.filter(pa.array(joins)).dictionary_encode()
        distinct = coded.dictionary
        ids = self._ids(b"".join(distinct.to_pylist()))
        ends = np.cumsum(np.diff(np.frombuffer(distinct.buffers()[1], np.int64)[:len(distinct) + 1]))
        bounds = np.concatenate(([0], np.searchsorted(np.cumsum(self.bytes_of[ids]), ends) + 1)).astype(np.int64)
        first, count = np.zeros(len(joins), np.int64), np.zeros(len(joins), np.int64)
        codes = coded.indices.to_numpy()
        first[joins], count[joins] = bounds[codes], np.diff(bounds)[codes]
        # Beginnings and ends of texts that don't meet the rule are encoded alone.
        alone = [self._ids(data[places[i]:places[i + 1]].tobytes()) for i in np.flatnonzero(~joins)]
        count[~joins] = [len(x) for x in alone]
        first[~joins] = len(ids) + np.cumsum(count[~joins]) - count[~joins]
        ids = np.concatenate([ids, *alone])
        ends = np.cumsum(count)
        taken = ids[np.arange(ends[-1]) + np.repeat(first - (ends - count), count)]
        return taken, np.concatenate(([0], ends))[np.searchsorted(places, offsets)]
