"""Best-fit packing of tokenised documents into training sequences."""

from __future__ import annotations

import gc
import math
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import read, release_memory, text_batches

#: Id that ends every document.
END_ID = 1
#: Documents and bytes of text packed together; they bound the memory of a task.
GROUP_ROWS = 8192
GROUP_BYTES = 24 << 20

#: Words whose ids a worker keeps, about 10 MB; more save no time, as frequent words come first.
KEPT_WORDS = 50_000

PIECES = "doc_id {id}, piece int, start long, length long, tokens binary"
PACKED = PIECES + ", sequence_id long, offset long"

_SPECIAL = re.compile("[\x1c-\x1fΣ]|<\\|")


class OpenBins:
    """Open sequences by free room, in a segment tree over the amounts of room.

    A tree node says whether any sequence below it is open, so the tightest
    sequence that takes a piece is found in steps logarithmic in the capacity.
    """

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        node = self.size + room
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, number) of the tightest sequence with room for ``length``."""
        node = self.size + length
        if not self.any[node]:
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node + (not self.any[2 * node])
        room = node - self.size
        number = self.bins[room].pop()
        if not self.bins[room]:
            self.any[node] = 0
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = 0
        return room, number


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces placed first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins, used = OpenBins(capacity), 0
    for i in np.argsort(-np.asarray(lengths), kind="stable").tolist():
        length = int(lengths[i])
        found = open_bins.take(length)
        if found is None:
            found, used = (capacity, used), used + 1
        room, number = found
        sequence[i], offset[i] = number, capacity - room
        if room > length:
            open_bins.add(room - length, number)
    return sequence, offset


class ByteLetters(dict):
    """Characters as a byte-level tokenizer's model spells their UTF-8 bytes, for ``str.translate``."""

    def __init__(self) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = self.spell(chr(code))[0][0]
        return self[code]


class WordIds(dict):
    """Token ids of words in lower case, worked out when first asked for."""

    def __init__(self, tokenizer) -> None:
        self.model, self.encode, self.letters = tokenizer.model.tokenize, tokenizer.encode, ByteLetters()

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ",." and word[:-1].isalpha():
            self[word] = found = self[word[:-1]] + self[word[-1]]
            return found
        if word.isalpha():
            ids = [x.id for x in self.model(word if word.isascii() else word.translate(self.letters))]
        else:
            ids = self.encode(word, add_special_tokens=False).ids
        self[word] = found = array("I", ids).tobytes()
        return found


class WordEncoder:
    """Token ids of texts by a byte-level tokenizer that ignores case and never joins words.

    Ids are kept per word, since words repeat.  Texts for which that could
    differ from encoding them whole (special tokens, unusual separators, letters
    whose lower case depends on their place) go to the tokenizer as they are.
    """

    def __init__(self, definition: str, kept_words: int = KEPT_WORDS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kept_words = kept_words
        self.words = WordIds(self.tokenizer)
        gc.freeze()  # the table grows large without cycles; collections needn't walk it

    def encode(self, text: str) -> bytes:
        low = text.lower()
        if _SPECIAL.search(text) or not is_normalized("NFC", low):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.words) > self.kept_words:
            # Frequent words came first: the newer half goes.
            for word in list(islice(reversed(self.words), self.kept_words // 2)):
                del self.words[word]
        return b"".join(map(self.words.__getitem__, low.split()))


_ENCODERS: dict[int, WordEncoder] = {}


def _cutter(definition, capacity: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The task that turns documents into pieces of at most ``capacity`` ids."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory()
        key = hash(definition.value)
        encoder = _ENCODERS.get(key) or _ENCODERS.setdefault(key, WordEncoder(definition.value))
        end, step = array("I", [END_ID]).tobytes(), 4 * capacity
        for batch in batches:
            for first in range(0, len(batch), 500):
                part, rows = batch.iloc[first : first + 500], []
                for doc_id, text in zip(part["doc_id"], part["text"].fillna(""), strict=True):
                    ids = encoder.encode(text) + end
                    for piece, start in enumerate(range(0, len(ids), step)):
                        tokens = ids[start : start + step]
                        rows.append((doc_id, piece, start // 4, len(tokens) // 4, tokens))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "tokens"])

    return cut


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best fit finds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  A
    document is its token ids followed by ``END_ID``; a null or empty text is
    that one id.  Only longer documents are cut.  Returns one row per piece:
    ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``tokens`` (unsigned 32-bit little-endian ids), ``sequence_id``
    and ``offset`` in the sequence.  Repeated rows are packed as often as they
    occur; an empty table gives no rows.

    Documents are dealt at random into groups of bounded size and every group is
    packed by itself, longest pieces first, each into the tightest sequence with
    room.  A group leaves at most about one sequence half empty.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows, size = docs.select(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, math.ceil(rows / GROUP_ROWS), math.ceil(size / GROUP_BYTES))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(key: tuple, pieces: pa.Table) -> pa.Table:
        # The token ids stay as they came: only lengths and names are looked at.
        names = pieces.select(["length", "doc_id", "piece"]).to_pandas()
        order = names.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True]).index.to_numpy()
        places = np.zeros((2, len(names)), np.int64)
        places[:, order] = best_fit(names["length"].to_numpy()[order], capacity)
        sequence = (key[0].as_py() << 40) + places[0]
        return pieces.drop_columns("part").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(places[1]))

    pieces = text_batches(docs).select("doc_id", "text").mapInPandas(_cutter(definition, capacity), PIECES.format(id=kind))
    part = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)).alias("part")
    return pieces.select("*", part).groupBy("part").applyInArrow(pack, PACKED.format(id=kind))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of ``documents`` in sequences of 4096 tokens, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read(spark, root, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
