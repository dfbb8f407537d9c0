"""Encode texts with a byte-level vocabulary by its merges, and decode them again.

A word's merges are played out over a segment tree.  Its leaves hold the ranks
of the adjacent pairs of tokens, so its root names the leftmost pair of lowest
rank; merging that pair changes three leaves and the nodes above them.  A word
of n bytes takes O(n log n) steps however long it is.

Most words are short, so the new ones of some texts are played out side by side,
one merge of each at a time, and looked up from then on.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import pre_tokenizers

from txnrisk.llm.text import in_groups

_POSITIONS = (1 << 32) - 1
_NO_PAIR = 1 << 62
_REMEMBERED = 1 << 22  # characters of the words that are looked up; beyond that, they are learned anew
_AT_ONCE = 1 << 20  # bytes of texts encoded together
_LONG = 60  # bytes of a word that is played out by itself
_NO_TOKEN = (1 << 31) - 1
# A blank between two other characters always starts a word, so texts can be cut there.
_BLANK = re.compile(r" (?<=\S )(?=\S)")
# The published split pattern of the byte-level vocabularies, for ASCII.
_ASCII_WORD = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+""")


def _byte_signs() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted({*range(256)} - {*printable})
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A vocabulary of the ``tokenizers`` library: byte-level pairs without normalisation, and special tokens.

    The strings of special tokens stand for these tokens wherever a text holds
    them.  Words beyond ASCII are split by the library itself, so that both know the
    same version of Unicode.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, signs = content["model"]["vocab"], _byte_signs()
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.bytes = {i: bytes(signs[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = [ids[sign] for sign, _ in sorted(signs.items(), key=lambda item: item[1])]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in content["model"]["merges"]]
        # the rank of a pair stands above the bits for its position; both ids of a pair share a key
        self.ranks = {ids[a] << 32 | ids[b]: rank << 32 for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self._merged = np.array(self.merged, np.int64)
        self._keys = np.array(sorted(self.ranks), np.int64)
        self._key_ranks = np.array([self.ranks[key] for key in self._keys.tolist()], np.int64)
        self._words_of = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._known: dict[str, bytes] = {}
        self._characters = 0

    def merge(self, word: bytes) -> list[int]:
        """The tokens of one word of any length."""
        ids, rank_of = [self.byte_ids[byte] for byte in word], self.ranks.get
        end = len(ids)
        if end < 2:
            return ids
        leaves = 1 << (end - 2).bit_length()
        tree = [_NO_PAIR] * (2 * leaves)
        for at in range(end - 1):
            tree[leaves + at] = rank_of(ids[at] << 32 | ids[at + 1], _NO_PAIR) | at
        for node in range(leaves - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        before, after = list(range(-1, end)), list(range(1, end + 2))
        while (root := tree[1]) < _NO_PAIR:
            at = root & _POSITIONS
            gone, previous = after[at], before[at]
            following = after[at] = after[gone]
            before[following] = at
            ids[at], ids[gone] = self.merged[root >> 32], -1
            changed = [(at, rank_of(ids[at] << 32 | ids[following], _NO_PAIR) | at if following < end else _NO_PAIR)]
            if following < end:
                changed.append((gone, _NO_PAIR))
            if previous >= 0:
                changed.append((previous, rank_of(ids[previous] << 32 | ids[at], _NO_PAIR) | previous))
            for leaf, value in changed:
                node = leaves + leaf
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    node >>= 1
                    if other < value:
                        value = other
                    if tree[node] == value:
                        break
                    tree[node] = value
        return [i for i in ids if i >= 0]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._key_ranks[at], _NO_PAIR)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """The tokens of many words as bytes of their ids; each word has a row in every table below.

        The bytes of a word stand at positions from 1, between two places without a token.
        """
        sizes = np.array([len(word) for word in words])
        leaves = 1 << int(sizes.max()).bit_length()
        row = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        ids = np.full((len(words), leaves + 1), _NO_TOKEN, np.int64)
        ids[row, place] = np.array(self.byte_ids)[np.frombuffer(b"".join(words), np.uint8)]
        before, after = (np.tile(np.arange(leaves + 1) + step, (len(words), 1)) for step in (-1, 1))
        tree = np.full((len(words), 2 * leaves), _NO_PAIR)
        tree[row, leaves + place] = self._ranks_of(ids[row, place], ids[row, place + 1]) | place
        level = leaves
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        row = np.arange(len(words))
        while len(row := row[tree[row, 1] < _NO_PAIR]):
            root = tree[row, 1]
            at = root & _POSITIONS
            gone, previous = after[row, at], before[row, at]
            following = after[row, at] = after[row, gone]
            before[row, following] = at
            ids[row, at], ids[row, gone] = self._merged[root >> 32], _NO_TOKEN
            tree[row, leaves + gone] = _NO_PAIR
            tree[row, leaves + at] = self._ranks_of(ids[row, at], ids[row, following]) | at
            tree[row, leaves + previous] = self._ranks_of(ids[row, previous], ids[row, at]) | previous
            for leaf in (gone, at, previous):
                node = (leaves + leaf) // 2
                while node[0]:
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
                    node //= 2
        left = ids != _NO_TOKEN
        ends = np.cumsum(left.sum(axis=1)) * 4
        merged = ids[left].astype("<u4").tobytes()
        return [merged[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist())]

    def _learn(self, parts: set[str]) -> None:
        """Look up the tokens of parts of texts from now on."""
        self._characters += sum(map(len, parts))
        several, short = {}, {}
        for part in parts:
            if part.isascii():
                words = _ASCII_WORD.findall(part)
            else:
                words = [part[a:b] for _, (a, b) in self._words_of(part)]
            if len(words) > 1:
                several[part] = words
            for word in words:
                if word not in self._known:
                    plain = word.encode()
                    if len(plain) > _LONG:
                        self._known[word] = array("I", self.merge(plain)).tobytes()
                    else:
                        short[word] = plain
        # words of like length have tables of like width
        same: dict[int, list[str]] = {}
        for word, plain in short.items():
            same.setdefault(len(plain).bit_length(), []).append(word)
        for words in same.values():
            self._known.update(zip(words, self.merge_short([short[word] for word in words])))
        for part, words in several.items():
            self._known[part] = b"".join([self._known[word] for word in words])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        found = []
        for text in texts:
            parts = []
            for piece in self._specials.split(text) if self.special else [text]:
                if piece in self.special:
                    parts.append(piece)
                elif piece:
                    first, *others = _BLANK.split(piece)
                    parts += [first, *[" " + part for part in others]]
            found.append(parts)
        if self._characters > _REMEMBERED:
            self._known.clear()
            self._characters = 0
        self._known |= {text: array("I", [i]).tobytes() for text, i in self.special.items()}
        self._learn({part for parts in found for part in parts if part not in self._known})
        return [b"".join(map(self._known.__getitem__, parts)) for parts in found]

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, array("I", ids))).decode("utf-8", "replace")


@lru_cache
def load(path: str) -> BytePairs:
    """The vocabulary of a file, read once by each process."""
    return BytePairs(path)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of each row of ``docs``.

    ``vocabulary`` is the path of a vocabulary file that every executor can
    read.  A null text counts as empty and has no ids.  Rows that repeat are
    encoded alike, and texts may have any length.
    """

    def encoded(batches):
        known = load(vocabulary)
        for group in (group for batch in batches for group in in_groups(batch, "text", _AT_ONCE)):
            ids = known.encode([text or "" for text in group.column("text").to_pylist()])
            yield pa.record_batch([group.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(encoded, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``tokens`` with the decoded ``text`` in place of ``ids``, as :func:`encode` gives them; null is empty."""
    others = [name for name in tokens.columns if name not in ("ids", "text")]

    def decoded(batches):
        known = load(vocabulary)
        for group in (group for batch in batches for group in in_groups(batch, "ids", _AT_ONCE)):
            texts = [known.decode(ids or b"") for ids in group.column("ids").to_pylist()]
            yield group.select(others).append_column("text", pa.array(texts, pa.string()))

    schema = StructType([*tokens.select(others).schema, StructField("text", StringType())])
    return tokens.select(*others, "ids").mapInArrow(decoded, schema)
