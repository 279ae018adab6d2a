"""Byte-level BPE encoding and decoding with the vocabulary of a tokenizer file."""

from __future__ import annotations

import json
import struct
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame

from ridgeline.llm.batches import append_columns
from ridgeline.llm.memo import Remembered

#: How byte-level tokenizers cut text before merging: contractions, then words, numbers and
#: other characters with at most one space before them, then white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words and stretches between spaces that a worker remembers.
REMEMBERED = 130_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Vocabulary:
    """Merge ranks and token bytes of a byte-level BPE tokenizer file (JSON text)."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        split = data.get("pre_tokenizer") or {}
        added = data.get("added_tokens") or []
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or data.get("normalizer")
                or not split.get("use_regex", True) or split.get("add_prefix_space")
                or model.get("ignore_merges") or model.get("dropout")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        ids, chars = model["vocab"], byte_characters()
        self.byte_ids = [ids[chars[b]] for b in range(256)]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        # By left symbol, then by right symbol: the merge's rank in the upper half of a number.
        nothing: dict[int, int] = {}
        self.merges = [nothing] * (max(ids.values()) + 2)
        for rank, (a, b) in enumerate(pairs):
            if self.merges[ids[a]] is nothing:
                self.merges[ids[a]] = {}
            self.merges[ids[a]][ids[b]] = rank << 32
        self.made = [ids[a + b] for a, b in pairs]
        back = {c: b for b, c in chars.items()}
        self.bytes_of = {i: bytes(back[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in added}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("|".join(map(regex.escape, longest_first))) if added else None
        self.split = regex.compile(SPLIT)
        self.pieces = Remembered(self._piece, REMEMBERED)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: the merge of lowest rank first, the leftmost of equals.

        Symbols form a doubly linked list over their first positions. The queue holds ranks
        and positions in one number, the rank in its upper half. ``latest`` has the entry of
        the pair that starts at each position now (-1: none); any other is stale and skipped
        when it comes up.
        """
        symbols = list(map(self.byte_ids.__getitem__, word))
        n = len(symbols)
        ranks, made = self.merges, self.made
        latest = [ranks[a].get(b, -1) | i for i, (a, b) in enumerate(zip(symbols, symbols[1:]))]
        queue = [entry for entry in latest if entry >= 0]
        if not queue:
            return symbols
        heapify(queue)
        symbols.append(-1)
        latest.append(-1)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while queue:
            entry = heappop(queue)
            i = entry & 0xFFFFFFFF
            if latest[i] != entry:
                continue
            j = after[i]
            k = after[j]
            merged = made[entry >> 32]
            symbols[i], symbols[j], latest[j], after[i], before[k] = merged, -1, -1, k, i
            latest[i] = entry = ranks[merged].get(symbols[k], -1) | i
            if entry >= 0:
                heappush(queue, entry)
            h = before[i]
            if h >= 0:
                latest[h] = entry = ranks[symbols[h]].get(merged, -1) | h
                if entry >= 0:
                    heappush(queue, entry)
        return [s for s in symbols if s >= 0]

    def _piece(self, piece: str) -> bytes:
        """Ids of a stretch of text; a word on its own is cut no further by the pattern."""
        words = [piece] if piece[1:].isalpha() and piece[0] == " " else self.split.findall(piece)
        if len(words) > 1:
            return b"".join(map(self.pieces.__getitem__, words))
        ids = self.merge(piece.encode("utf-8", "replace"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def _plain(self, text: str) -> bytes:
        """Ids of text without special tokens.

        No word reaches over a single space from the left, so the stretches between single
        spaces are encoded on their own and remembered. Text with a longer run of spaces is
        cut by the pattern as a whole.
        """
        if not text:
            return b""
        first, *rest = text.split(" ")
        if "" in rest:
            return self._piece(text)
        return self.pieces[first] + b"".join(map(self.pieces.__getitem__, [" " + p for p in rest]))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out, start = [], 0
        for m in self.cut.finditer(text) if self.cut else ():
            out += [self._plain(text[start:m.start()]), struct.pack("<I", self.special[m[0]])]
            start = m.end()
        return b"".join([*out, self._plain(text[start:])])

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids put together; broken UTF-8 is replaced."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())) \
            .decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(spec: str) -> Vocabulary:
    return Vocabulary(spec)


def _spec(df: DataFrame, path: str):
    """The tokenizer file's text, sent to every executor once; its size is the vocabulary's."""
    with open(path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text",
                     keep: list[str] | None = None, decode: bool = False) -> DataFrame:
    """``docs`` with ``token_bytes`` (ids as little-endian 32-bit integers) and ``n_tokens``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file. Its special tokens are
    found in texts as the tokenizer itself does. A null text counts as empty: no tokens. With
    ``decode`` the ids are turned back into text at once, as ``decoded``.
    """
    spec = _spec(docs, tokenizer)

    def prepare():
        own = vocabulary(spec.value)

        def run(texts: list) -> list:
            ids = [own.encode(t or "") for t in texts]
            return [ids, [len(x) // 4 for x in ids], *([map(own.decode, ids)] if decode else [])]
        return run

    fields = [("token_bytes", "binary"), ("n_tokens", "long"), ("decoded", "string")]
    return append_columns(docs, text, fields[:2 + decode], prepare, keep)


def decode_documents(docs: DataFrame, tokenizer: str, tokens: str = "token_bytes",
                     keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``decoded``: the text that the ids in ``tokens`` stand for (null: empty)."""
    spec = _spec(docs, tokenizer)

    def prepare():
        decode = vocabulary(spec.value).decode
        return lambda ids: [[decode(x or b"") for x in ids]]

    return append_columns(docs, tokens, [("decoded", "string")], prepare, keep)
