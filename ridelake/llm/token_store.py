"""Token ids of documents in binary shards, with a minimal perfect hash for keyed access.

Documents are ordered by id and dealt to shards of about equal size.  A shard file
starts with the raw ids of all its documents, two or four little-endian bytes each.
Its index follows: where every document ends, and a minimal perfect hash that gives
each key a place of its own without storing keys.  The place holds a fingerprint of
the key, which tells a foreign key apart, and the key's first document.

The hash has levels of bits.  A key takes the bit that it alone hits on a level, and
keys that collide go on to the next, smaller one; the number of set bits before its
own is its place.  So a lookup reads a bit or two, one place and then only the
document's own ids.

The manifest, written last, lists the shards with their key ranges and sizes.  It
names the finished files only, so leftovers of failed tasks are never read.
"""

from __future__ import annotations

import io
import json
import re
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.packing import byte_letters
from ridelake.sources.lake import file_system_of

_MANIFEST = "manifest.json"
_SHORT = re.compile("'(?:s|t|re|ve|m|ll|d)")  # short forms are words of their own


# Kinds of characters that part words: white space, letters, digits, all others, and those newer than Python's tables.
_SPACE, _LETTER, _DIGIT, _OTHER, _UNKNOWN = range(5)


class WordEncoder:
    """Encoder for a lower-casing BPE vocabulary with word ends, stored as a ``tokenizers`` JSON file.

    Its ids equal those of ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)``,
    many times faster.  A text is lowered and its words are parted by arrays of its
    characters; each word then ends in a space, which stands for the vocabulary's mark of word ends.
    Texts with characters that Python does not know go through the tokenizer itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        letters, vocabulary = byte_letters(), stored["model"]["vocab"]
        ranks = {bytes(letters[c] for c in token.removesuffix("</w>")) + b" " * token.endswith("</w>"): rank
                 for token, rank in vocabulary.items() if token not in self.special}
        self.words = tiktoken.Encoding("word_bpe", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.kind = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        of_category = {"L": _LETTER, "N": _DIGIT, "Cn": _UNKNOWN}
        every = list(map(chr, range(0x110000)))
        self.kinds = np.array([of_category.get(c, of_category.get(c[0], _OTHER)) for c in map(unicodedata.category, every)], np.uint8)
        self.kinds[[ord(c) for c in every if c.isspace() and c not in "\x1c\x1d\x1e\x1f"]] = _SPACE

    def part_words(self, text: str) -> str | None:
        """The lowered words of a text, each followed by one space: runs of letters, single digits, runs of other characters.

        None if it holds an unknown character.
        """
        # A capital sigma is lowered alike wherever it stands.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.kinds[letters]
        if (kinds == _UNKNOWN).any():
            return None
        ends = np.append(kinds[1:] != kinds[:-1], True) | (kinds == _DIGIT)
        for at in np.nonzero((letters == ord("'")) & (np.append(_SPACE, kinds[:-1]) != _OTHER))[0].tolist():
            if short := _SHORT.match(text, at):
                ends[at], ends[short.end() - 1] = False, True
        ends &= kinds != _SPACE
        copies = (kinds != _SPACE).astype(np.int64) + ends
        parted = np.repeat(letters, copies)
        parted[np.cumsum(copies)[ends] - 1] = ord(" ")
        return parted.tobytes().decode("utf-32-le", "replace")

    def encode(self, text: str | None) -> np.ndarray:
        found = [np.zeros(0, np.int64)]
        for part in self.parts(text or ""):
            if part in self.special:
                found.append([self.special[part]])
            elif (words := self.part_words(part)) is None:
                found.append(self.tokenizer.encode(part, add_special_tokens=False).ids)
            elif words:
                found.append(self.words.encode_to_numpy(words, disallowed_special=()))
        return np.concatenate(found).astype(self.kind)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def key_hashes(key: Column) -> list[Column]:
    """Two independent 64-bit hashes of a key's text."""
    text = key.cast("string")
    return [F.xxhash64(text).alias("h1"), F.xxhash64(text, text).alias("h2")]


def _bit(h1: np.ndarray, h2: np.ndarray, level: int, bits: int) -> np.ndarray:
    return ((h1 + np.uint64(level) * h2) % np.uint64(bits)).astype(np.int64)


def build_hash(h1: np.ndarray, h2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimal perfect hash of distinct keys: the number of bits of each level, and all levels' bits."""
    sizes, levels = [], []
    while len(h1):
        size = 2 * len(h1) + 1
        bit = _bit(h1, h2, len(sizes), size)
        hits = np.bincount(bit, minlength=size)
        sizes.append(size)
        levels.append(hits == 1)
        left = hits[bit] > 1
        h1, h2 = h1[left], h2[left]
    return np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, bool)


def _print(h2: np.ndarray) -> np.ndarray:
    """Fingerprints of keys, from hash bits that hardly take part in their places."""
    return (h2 >> np.uint64(32)).astype(np.uint32)


def find_places(h1: np.ndarray, h2: np.ndarray, sizes: np.ndarray, bits: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Each key's place, from 0 up to the number of keys; a key that was never stored gets any place or -1."""
    places, open_keys, start = np.full(len(h1), -1), np.arange(len(h1)), 0
    for level, size in enumerate(sizes.tolist()):
        bit = start + _bit(h1[open_keys], h2[open_keys], level, size)
        found = bits[bit]
        places[open_keys[found]] = ranks[bit[found]]
        open_keys, start = open_keys[~found], start + size
        if not len(open_keys):
            break
    return places


def write_shard(folder: str, batches: Iterator[pa.RecordBatch], kind: np.dtype) -> dict | None:
    """Write one partition's sorted documents as a shard file and describe it; nothing for an empty partition."""
    filled = (batch for batch in batches if len(batch))
    head = next(filled, None)
    if head is None:
        return None
    fs, root = file_system_of(folder)
    fs.create_dir(root, recursive=True)
    name, parts, known = f"{uuid.uuid4().hex}.ids", [], []
    with fs.open_output_stream(f"{root}/{name}") as out:
        for batch in chain([head], filled):
            for ids in batch.column("ids"):
                out.write(ids.as_buffer())
            keys = batch.column("id").drop_null()
            known += [keys[0].as_py(), keys[-1].as_py()] if len(keys) else []
            parts.append([batch.column(c).to_numpy() for c in ("h1", "h2", "n_ids")])
        h1, h2, sizes = (np.concatenate(column) for column in zip(*parts))
        # Documents with one key lie side by side, so a key needs its first document and their number.
        new = np.concatenate([[True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])])
        documents = np.nonzero(new)[0]
        h1, h2 = h1[new].view(np.uint64), h2[new].view(np.uint64)
        levels, bits = build_hash(h1, h2)
        order = np.argsort(find_places(h1, h2, levels, bits, np.cumsum(bits) - bits))
        index = io.BytesIO()
        np.savez(index, ends=np.cumsum(sizes), levels=levels, bits=np.packbits(bits), prints=_print(h2)[order],
                 documents=documents[order], copies=np.diff(documents, append=len(sizes))[order])
        out.write(index.getbuffer())
        out.write(np.array([sizes.sum() * kind.itemsize], "<u8").tobytes())
    return {"file": name, "ids": int(sizes.sum()), "first": known[0] if known else None, "last": known[-1] if known else None,
            "null_key": head.column("id")[0].as_py() is None}


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2,
                 shard_bytes: int = 128 << 20) -> TokenStore:
    """Write the ids of every document, each followed by ``end_id``, into a new store in ``folder``.

    ``docs`` should be a stored table, since it is read for its size, for the shards' key
    ranges and for its texts.  Each shard takes about ``shard_bytes`` of text, which only
    its own task encodes.  Documents are in ascending order of id, null first; rows with
    one id lie side by side, ordered by a hash of their text, and share a key.  Null and
    empty texts have the end id only.  Ids must be whole numbers or text.
    """
    kind = load_encoder(tokenizer).kind
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = max(1, -(-size // shard_bytes), min(docs.sparkSession.sparkContext.defaultParallelism, size >> 20))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = load_encoder(tokenizer)
        ids = [np.append(words.encode(text.as_py()), kind.type(end_id)) for text in batch.column("text")]
        return pa.RecordBatch.from_pydict({**{name: batch.column(name) for name in ("id", "h1", "h2")},
                                           "n_ids": pa.array(map(len, ids), pa.int64()), "ids": pa.array([i.tobytes() for i in ids], pa.binary())})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = write_shard(folder, map(encode, batches), kind)
        if made:
            yield pa.RecordBatch.from_pydict({"shard": [TaskContext.get().partitionId()], "made": [json.dumps(made)]})

    order = ["id", "text_key", "place"]
    rows = docs.select(F.col(id_col).alias("id"), *key_hashes(F.col(id_col)), F.xxhash64(text_col).alias("text_key"),
                       F.monotonically_increasing_id().alias("place"), F.col(text_col).alias("text"))
    written = (rows.repartitionByRange(shards, *order).sortWithinPartitions(*order)
               .mapInArrow(write, "shard long, made string").collect())
    fs, root = file_system_of(folder)
    fs.create_dir(root, recursive=True)
    with fs.open_output_stream(f"{root}/{_MANIFEST}") as out:
        out.write(json.dumps({"id_bytes": kind.itemsize, "shards": [json.loads(row["made"]) for row in sorted(written)]}).encode())
    return TokenStore(folder)


class Index:
    """The index at the end of a shard file."""

    def __init__(self, folder: str, name: str):
        fs, root = file_system_of(folder)
        with fs.open_input_file(f"{root}/{name}") as file:
            size = file.size()
            start = int(np.frombuffer(file.read_at(8, size - 8), "<u8")[0])
            stored = np.load(io.BytesIO(file.read_at(size - 8 - start, start)))
        self.ends, self.levels, self.prints, self.documents, self.copies = (
            stored[name] for name in ("ends", "levels", "prints", "documents", "copies"))
        self.bits = np.unpackbits(stored["bits"], count=int(self.levels.sum())).astype(bool)
        self.ranks = np.cumsum(self.bits) - self.bits

    def find(self, h1: np.ndarray, h2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of the keys that are stored here, and their documents, in the order of the file."""
        places = find_places(h1, h2, self.levels, self.bits, self.ranks)
        rows = np.nonzero((places >= 0) & (self.prints[places] == _print(h2)))[0]
        copies = self.copies[places[rows]]
        documents = np.repeat(self.documents[places[rows]] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
        order = np.argsort(documents, kind="stable")
        return np.repeat(rows, copies)[order], documents[order]


@lru_cache(maxsize=4)
def load_index(folder: str, name: str) -> Index:
    return Index(folder, name)


class TokenStore:
    """Keyed access to the documents of a store; it holds the manifest, a few values for each shard."""

    def __init__(self, folder: str):
        fs, root = file_system_of(folder)
        with fs.open_input_file(f"{root}/{_MANIFEST}") as file:
            manifest = json.loads(file.read())
        self.folder, self.kind = folder, np.dtype(f"<u{manifest['id_bytes']}")
        shards = manifest["shards"]
        self.files = [shard["file"] for shard in shards]
        sizes = np.array([shard["ids"] for shard in shards], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        # Null keys come first, so the shards that hold them do too.
        self.with_null = sum(shard["null_key"] for shard in shards)
        self.only_null = sum(shard["first"] is None for shard in shards)
        self.firsts, self.lasts = (np.array([shard[end] for shard in shards[self.only_null:]]) for end in ("first", "last"))

    def shards_of(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of keys with the shards whose key range holds them, mostly one for each key."""
        known = ~keys.is_null().to_numpy(zero_copy_only=False)
        low, high = np.zeros(len(keys), np.int64), np.full(len(keys), self.with_null)
        if len(self.firsts):
            values = keys.drop_null().to_numpy(zero_copy_only=False)
            low[known] = self.only_null + np.searchsorted(self.lasts, values)
            high[known] = self.only_null + np.searchsorted(self.firsts, values, side="right")
        else:
            high[known] = 0
        count = np.maximum(0, high - low)
        return np.repeat(np.arange(len(keys)), count), np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())

    def fetch(self, shard: int, h1: np.ndarray, h2: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Row number, start among all ids, and ids of every document with one of some keys in a shard."""
        index = load_index(self.folder, self.files[shard])
        fs, root = file_system_of(self.folder)
        with io.BufferedReader(fs.open_input_file(f"{root}/{self.files[shard]}"), 1 << 20) as file:
            for row, document in zip(*index.find(h1, h2)):
                start, end = int(index.ends[document - 1]) if document else 0, int(index.ends[document])
                file.seek(start * self.kind.itemsize)
                yield row, int(self.starts[shard]) + start, np.frombuffer(file.read((end - start) * self.kind.itemsize), self.kind)

    def get(self, key) -> list[np.ndarray]:
        """Ids of the documents with one key, without Spark: one for a unique key, none for an unknown one."""
        h1 = 42 if key is None else xxhash.xxh64_intdigest(str(key), 42)
        h2 = 42 if key is None else xxhash.xxh64_intdigest(str(key), h1)
        hashes = np.array([h1], np.uint64), np.array([h2], np.uint64)
        kind = None if key is not None else pa.int64()
        return [ids for shard in self.shards_of(pa.array([key], kind))[1] for _, _, ids in self.fetch(shard, *hashes)]

    def read(self, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """``id, start, n_ids, ids`` of the documents with some keys.

        ``start`` counts the ids of all documents before it, and ``ids`` holds
        little-endian 4-byte numbers.  Unknown keys have no row, repeated ones count once.
        """

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, shards = self.shards_of(batch.column("id"))
                yield batch.take(pa.array(rows)).append_column("shard", pa.array(shards))

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shards, hashes = batch.column("shard").to_numpy(), [batch.column(c).to_numpy().view(np.uint64) for c in ("h1", "h2")]
                for shard in np.unique(shards):
                    own, found, size = np.nonzero(shards == shard)[0], [], 0
                    for row, start, ids in self.fetch(shard, hashes[0][own], hashes[1][own]):
                        found.append((own[row], start, len(ids), ids.astype("<u4").tobytes()))
                        size += len(ids)
                        if size >= 1 << 22:
                            yield made(batch, found)
                            found, size = [], 0
                    if found:
                        yield made(batch, found)

        def made(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
            rows, starts, sizes, ids = zip(*found)
            return pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), pa.array(starts, pa.int64()),
                                               pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())], ["id", "start", "n_ids", "ids"])

        key = keys.schema[id_col].dataType.simpleString()
        wanted = keys.select(F.col(id_col).alias("id")).distinct().select("id", *key_hashes(F.col("id")))
        routed = wanted.mapInArrow(route, f"id {key}, h1 long, h2 long, shard long")
        return (routed.repartition("shard").sortWithinPartitions("shard", "id")
                .mapInArrow(fetch, f"id {key}, start long, n_ids long, ids binary"))
