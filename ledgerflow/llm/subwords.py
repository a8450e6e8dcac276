"""Byte-pair encoding of whole texts in independent fragments, and decoding.

Two neighbouring bytes that occur in no vocabulary token can never be merged,
so the text may be cut between them without changing the result.  For a
vocabulary of lower-cased words that means at every white space and around
punctuation and digits, and inside long odd strings wherever an impossible pair
stands.  Each distinct fragment is encoded once and its ids are reused.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

#: The vocabulary's file in a folder of tokenizers.
VOCABULARY = "word_bpe_49k.json"

# What an encoder may remember, in bytes; an entry takes about this much more than its text and ids.
_REMEMBERED = 80_000_000
_PER_ENTRY = 250
# Fragments encoded in one call; the library's results take far more room than the ids kept of them.
_AT_ONCE = 5000
# Python counts these four as white space, the tokenizer doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACE = regex.compile(r"\s+")
# Elsewhere Python and the tokenizer may know letters of different Unicode versions.
_NOT_LATIN = regex.compile(r"[^\0-\u024F]")
# Stands between the ids of two strings; no id is that large.
_BREAK = b"\xff\xff\xff\xff"


def _char_of_byte() -> list[str]:
    """Vocabulary files write printable Latin-1 bytes as themselves, the others as characters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    odd = count(0x100)
    return [chr(b if b in plain else next(odd)) for b in range(256)]


class FragmentEncoder:
    """Encodes texts as one vocabulary file of word-end BPE does, fragment by fragment."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        parts = json.loads(vocabulary)
        suffix = parts["model"]["end_of_word_suffix"]
        if not suffix or parts["decoder"]:
            raise ValueError("only vocabularies with a word-end suffix and without a decoder are supported")
        words = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| "
        self.words = regex.compile(words)
        self.words_by_library = Split(Regex(words), "removed", invert=True)
        special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in parts["added_tokens"]}
        self.special = special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        char = _char_of_byte()
        byte = {c: b for b, c in enumerate(char)}
        self.joined = np.zeros((256, 256), bool)
        for token in parts["model"]["vocab"]:
            if token not in special:
                inside = [byte[c] for c in token.removesuffix(suffix)]
                self.joined[inside[:-1], inside[1:]] = True
        whole = Tokenizer.from_str(vocabulary)
        self.tokens = [whole.id_to_token(i) or "" for i in range(whole.get_vocab_size())]
        self.ends_word = np.array([t.endswith(suffix) for t in self.tokens])
        self.normalize = whole.normalizer.normalize_str
        # Fragments come normalized and in the vocabulary's characters, many in one string.
        self.chars = {b: c for b, c in enumerate(char) if b != 32}
        parts["normalizer"], parts["pre_tokenizer"], parts["added_tokens"] = None, {"type": "WhitespaceSplit"}, []
        parts["truncation"] = parts["padding"] = None
        self.ends = Tokenizer.from_str(json.dumps(parts))
        # Fragments that end inside a word take no suffix.
        parts["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(parts))
        self.known: dict[str, bytes] = {}
        self._forget_unused(set())

    def _forget_unused(self, used: set[str]) -> None:
        """Forget all but the ids of strings in use."""
        self.known = {s: self.known[s] for s in used & self.known.keys()} | self.special
        self.last = {" ": _BREAK}
        self.inside: dict[str, bytes] = {}
        self.size = sum(len(s) + len(ids) + _PER_ENTRY for s, ids in self.known.items())

    def _cut(self, words: list[str]) -> dict[str, list[str]]:
        """The fragments of those words that have more than one."""
        data = np.frombuffer(" ".join(words).encode(), np.uint8)
        left, right = data[:-1], data[1:]
        cuts = np.flatnonzero(~self.joined[left, right] & (left != 32) & (right != 32) & (right & 0xC0 != 0x80)) + 1
        starts = np.concatenate(([0], np.flatnonzero(data == 32) + 1, [len(data) + 1]))
        at, out = np.searchsorted(cuts, starts), {}
        for i in np.flatnonzero(np.diff(at)).tolist():
            raw, inside = words[i].encode(), [0, *(cuts[at[i] : at[i + 1]] - starts[i]).tolist(), None]
            out[words[i]] = [raw[a:b].decode() for a, b in pairwise(inside)]
        return out

    def _encode_fragments(self, fragments: set[str], last: bool) -> Iterator[tuple[str, bytes]]:
        """Fragments with their ids; last if they end a word."""
        new = list(fragments)
        for at in range(0, len(new), _AT_ONCE):
            part = new[at : at + _AT_ONCE]
            written = " ".join(part).encode().decode("latin-1").translate(self.chars)
            if last:
                ids = np.array(self.ends.encode_batch_fast([written], add_special_tokens=False)[0].ids, "<u4")
                ends, raw = 4 * np.flatnonzero(self.ends_word[ids]) + 4, ids.tobytes()
                found = [raw[a:b] for a, b in pairwise([0, *ends.tolist()])]
            else:
                encoded = self.inner.encode_batch_fast(written.split(" "), add_special_tokens=False)
                found = [np.array(e.ids, "<u4").tobytes() for e in encoded]
            self.size += sum(map(len, part)) + sum(map(len, found)) + _PER_ENTRY * len(part)
            yield from zip(part, found, strict=True)

    def _learn(self, strings: list[str], latin: bool) -> None:
        """Encode strings without white space and remember their ids."""
        text = self.normalize(" ".join(strings))
        words = self.words.findall(text) if latin else [w for w, _ in self.words_by_library.pre_tokenize_str(text)]
        new = set(words) - self.last.keys()
        if new:
            cut = self._cut(list(new))
            self.inside.update(self._encode_fragments({f for fs in cut.values() for f in fs[:-1]} - self.inside.keys(), False))
            ends = {fs[-1] for fs in cut.values()}
            self.last.update(self._encode_fragments((new - cut.keys() | ends) - self.last.keys(), True))
            for word, fs in cut.items():
                self.last[word] = b"".join([*map(self.inside.__getitem__, fs[:-1]), self.last[fs[-1]]])
                self.size += len(word) + len(self.last[word]) + _PER_ENTRY
        found = b"".join(map(self.last.__getitem__, words)).split(_BREAK)
        self.known.update(zip(strings, found, strict=True))
        self.size += sum(map(len, strings)) + sum(map(len, found)) + _PER_ENTRY * len(strings)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            parts = self.split_special.split(text) if self.special and "<|" in text else [text]
            strings: list[str] = []
            for part in parts:
                if part in self.special:
                    strings.append(part)
                elif any(c in part for c in _SEPARATORS):
                    strings.extend(s for s in _SPACE.split(part) if s)
                else:
                    strings.extend(part.split())
            split.append(strings)
        used = set().union(*split)
        if self.size > _REMEMBERED:
            self._forget_unused(used)
        new = used - self.known.keys()
        other = set(filter(_NOT_LATIN.search, new))
        for strings, latin in ((new - other, True), (other, False)):
            if strings:
                self._learn(list(strings), latin)
        return [b"".join(map(self.known.__getitem__, strings)) for strings in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of ids, joined by one space as the vocabulary has no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Shared:
    """A vocabulary to broadcast, with one encoder for all tasks of a worker process.

    The encoder and what it has learned belong to the broadcast value: Spark
    drops both before the worker runs a task that doesn't use the broadcast.
    """

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary

    @cached_property
    def encoder(self) -> FragmentEncoder:
        return FragmentEncoder(self.vocabulary)


def _groups(texts: pa.Array, chars: int = 1_000_000) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= chars:
            yield held
            held, size = [], 0
    yield held


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file from the given folder, or from the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(text: Column, vocabulary: str, spark: SparkSession) -> Column:
    """Token ids of each whole text, as little-endian unsigned 32-bit integers; none for a null text.

    Special tokens written out in a text become their ids; none are added.
    """
    shared = spark.sparkContext.broadcast(_Shared(vocabulary))

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared.value.encoder
        for texts in batches:
            yield pa.array([ids for group in _groups(texts) for ids in encoder.encode(group)], pa.binary())

    return F.arrow_udf(encoded, "binary")(text)


def encode_and_decode(text: Column, vocabulary: str, spark: SparkSession) -> Column:
    """Struct of each text's ``ids``, as ``encode`` gives them, and the text ``decoded`` from them."""
    shared = spark.sparkContext.broadcast(_Shared(vocabulary))

    def converted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared.value.encoder
        for texts in batches:
            ids, decoded = [], []
            for group in _groups(texts):
                found = encoder.encode(group)
                ids.append(pa.array(found, pa.binary()))
                decoded.append(pa.array(map(encoder.decode, found), pa.string()))
            yield pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(decoded)], ["ids", "decoded"])

    return F.arrow_udf(converted, "struct<ids: binary, decoded: string>")(text)


def decode(ids: Column, vocabulary: str, spark: SparkSession) -> Column:
    """The text of ``encode``'s ids; null for null."""
    shared = spark.sparkContext.broadcast(_Shared(vocabulary))

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared.value.encoder
        for column in batches:
            yield pa.array([None if ids is None else encoder.decode(ids) for ids in (x.as_py() for x in column)], pa.string())

    return F.arrow_udf(decoded, "string")(ids)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: the number of its tokens and checksums of its ids and of the decoded text."""
    found = encode_and_decode(F.col("text"), read_vocabulary(), spark).alias("found")
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", found).select(
        "doc_id", (F.length("found.ids") / 4).cast("long").alias("n_tokens"), F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"))
