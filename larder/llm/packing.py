"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents are tokenised and cut only where they exceed a sequence.  The pieces are dealt
into groups of bounded size, and each group is packed by bin completion: take the longest
piece left, list the undominated ways to fill the space beside it, follow the fullest one
first and step back when the space wasted so far rules out beating the best packing known.
A best-fit packing is the first one known.  Groups cost at most about one sequence each.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.tables import written
from larder.llm.text import slices

# Pieces packed together by one task, on average.
GROUP_PIECES = 16_000
# Fillings tried for one sequence, and steps to find them, at most.  No filling has as many
# different lengths as there are steps, so one is always found.
FILLINGS = 4
FILLING_STEPS = 200
# Sequences filled in one search beyond those of one packing, at most.
SEARCH_STEPS = 2_000
# Texts are encoded in slices of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 16 << 20
# Control characters that stand for the end of a word's piece and for the next word.  Texts
# that hold one of them or their neighbours are left to the tokenizer itself.
END, NEXT = b"\x1f", b"\x1e"

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
PIECE_FIELDS = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                ("ids_crc32", pa.int64())]


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return ({chr(byte): byte for byte in printable}
            | {chr(256 + k): byte for k, byte in enumerate(others)})


class WordTokenizer:
    """Encodes many texts at once with a BPE tokenizer whose tokens mark the ends of words.

    Such a tokenizer never joins characters across white space, so each distinct word of a
    batch is encoded once.  All of them go through the merges in one call, each piece
    closed by a control character that stands for the end-of-word mark.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        mark, byte_of = spec["model"]["end_of_word_suffix"], byte_characters()
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            body = token.removesuffix(mark)
            if all(c in byte_of for c in body):
                ranks[bytes(byte_of[c] for c in body) + END * (body != token)] = rank
        self.merges = tiktoken.Encoding("words", pat_str="[^\x1f]*\x1f", mergeable_ranks=ranks,
                                        special_tokens={})
        self.next_word = ranks[NEXT + END]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split.replace(r"[^\s", r"[^\x1e\s") + "|\x1e")

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each word's begin and end."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\x1e")
        text = joined[0].as_py() + "\x1e"
        if is_normalized("NFC", text) and "\u03a3" not in text:
            text = text.lower()  # the same, and faster; only the final sigma depends on its place
        else:
            text = self.tokenizer.normalizer.normalize_str(text)
        pieces = self.split.findall(text)
        ids = self.merges.encode_to_numpy("\x1f".join([*pieces, ""])).astype("<u4")
        ends = np.flatnonzero(ids == self.next_word)
        return ids, np.concatenate(([0], ends[:-1] + 1)), ends

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's token ids as packed little-endian unsigned 32-bit integers."""
        if not len(texts):
            return []
        special = pc.match_substring_regex(texts, "[\x1c-\x1f]")
        plain = pc.if_else(special, "", texts)
        words = pc.utf8_split_whitespace(plain)
        distinct = words.flatten().dictionary_encode()
        ids, starts, ends = self._encode_words(distinct.dictionary)
        which = distinct.indices.to_numpy()
        first, sizes = starts[which], (ends - starts)[which]
        after = np.concatenate(([0], np.cumsum(sizes)))
        tokens = ids[np.repeat(first - after[:-1], sizes) + np.arange(after[-1])]
        offsets = words.offsets.to_numpy()
        bounds = after[offsets - offsets[0]]
        packed = [tokens[a:b].tobytes() for a, b in pairwise(bounds.tolist())]
        for k in np.flatnonzero(special.to_numpy(zero_copy_only=False)).tolist():
            encoding = self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False)
            packed[k] = np.array(encoding.ids, dtype="<u4").tobytes()
        return packed


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(text: Column, tokenizer_file: str, end_id: int, capacity: int) -> Column:
    """Each text's token ids and ``end_id``, cut into pieces of at most ``capacity`` tokens:
    piece number, first token's place in the document, length, and CRC-32 of the ids as
    little-endian unsigned 32-bit integers.  NULL counts as an empty text.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.arrow_udf(PIECES)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            rows: list[list[dict[str, int]]] = []
            for texts in slices(batch, SLICE_BYTES):
                for ids in tokenizer.encode(texts):
                    ids += end
                    parts = [ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)]
                    rows.append([{"piece": k, "start": k * capacity, "length": len(part) // 4,
                                  "ids_crc32": zlib.crc32(part)} for k, part in enumerate(parts)])
            yield pa.array(rows, pa.list_(pa.struct(PIECE_FIELDS)))

    return cut(F.coalesce(text, F.lit("")))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest first, each length into the fullest sequence that still has room for it."""
    sequences: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (space left, sequence), in order
    for length in sorted(lengths, reverse=True):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            left, k = room.pop(at)
        else:
            left, k = capacity, len(sequences)
            sequences.append([])
        sequences[k].append(length)
        if left > length:
            insort(room, (left - length, k))
    return sequences


def fillings(sizes: list[int], counts: Counter, space: int) -> list[tuple[int, list[int]]]:
    """Undominated ways to fill ``space``, fullest first, as (space wasted, lengths).

    A filling is dominated if some unused length fits in what it leaves free, or fits in
    the place of a shorter one.  ``sizes`` lists the lengths with a count, in order.  If the
    search ends before one is found, the fullest filling met stands in for them.
    """
    found: list[tuple[int, list[int]]] = []
    fullest: tuple[int, list[int]] = (space + 1, [])

    def dominated(chosen: dict[int, int], left: int) -> bool:
        for size in (0, *chosen):
            for longer in sizes[bisect_right(sizes, size):bisect_right(sizes, size + left)]:
                if counts[longer] > chosen.get(longer, 0):
                    return True
        return False

    # Lengths chosen so far with their numbers, the space left, and how many lengths are undecided.
    open_ones: list[tuple[dict[int, int], int, int]] = [({}, space, len(sizes))]
    for _ in range(FILLING_STEPS):
        if not open_ones or len(found) >= FILLINGS or found and found[-1][0] == 0:
            break
        chosen, left, undecided = open_ones.pop()
        at = bisect_right(sizes, left, 0, undecided) - 1
        if at < 0:
            filling = [size for size, number in chosen.items() for _ in range(number)]
            fullest = min(fullest, (left, filling))
            if not dominated(chosen, left):
                found.append((left, filling))
            continue
        size = sizes[at]
        most = min(counts[size], left // size)
        for number in range(max(0, most - FILLINGS), most + 1):  # the last is tried first
            more = {**chosen, size: number} if number else chosen
            open_ones.append((more, left - number * size, at))
    return sorted(found) or [fullest]


def complete_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """The fewest sequences found for ``lengths``, each 1 to ``capacity``."""
    best = best_fit(lengths, capacity)
    total, fewest = sum(lengths), -(-sum(lengths) // capacity)
    counts = Counter(lengths)
    sizes = sorted(counts)
    done: list[list[int]] = []
    wasted = 0
    # For each sequence filled so far, the other ways to fill it.
    others: list[list[tuple[int, list[int]]]] = []

    def take(sequence: list[int]) -> None:
        for size in sequence:
            counts[size] -= 1
            if not counts[size]:
                del sizes[bisect_left(sizes, size)]

    def put_back(sequence: list[int]) -> None:
        for size in sequence:
            if not counts[size]:
                insort(sizes, size)
            counts[size] += 1

    for _ in range(SEARCH_STEPS + len(best)):
        if len(best) == fewest:
            break
        allowed = (len(best) - 1) * capacity - total  # waste of a packing one shorter
        if not sizes:
            best, options = [list(sequence) for sequence in done], []
        else:
            longest = sizes[-1]
            take([longest])
            options = [(waste, [longest, *rest])
                       for waste, rest in fillings(sizes, counts, capacity - longest)]
            put_back([longest])
        options = [option for option in options if wasted + option[0] <= allowed]
        while not options and done:
            last = done.pop()
            put_back(last)
            wasted -= capacity - sum(last)
            allowed = (len(best) - 1) * capacity - total
            options = [option for option in others.pop() if wasted + option[0] <= allowed]
        if not options:
            break
        waste, sequence = options[0]
        take(sequence)
        done.append(sequence)
        others.append(options[1:])
        wasted += waste
    return best


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a sequence and its place there.

    ``pieces`` needs columns ``length`` (1 to ``capacity``) and whatever tells pieces
    apart; all columns are kept, and ``sequence_id`` and ``offset`` are added.  Offsets
    leave no gaps.  Pieces are stored first, so that each is packed exactly once even if
    an executor is lost.
    """
    pieces = written(pieces, "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    # By place in the stored table, which spreads equal rows too.
    dealt = pieces.withColumn("packing_group", F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("long"))

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        by_length: dict[int, list[int]] = {}
        for row, length in enumerate(lengths.tolist()):
            by_length.setdefault(length, []).append(row)
        sequence = np.zeros(len(lengths), np.int64)
        offset = np.zeros(len(lengths), np.int64)
        for k, members in enumerate(complete_bins(lengths.tolist(), capacity)):
            at = 0
            for length in members:
                row = by_length[length].pop()
                sequence[row], offset[row] = k, at
                at += length
        first = table.column("packing_group")[0].as_py() << 32
        return (table.drop_columns(["packing_group"])
                .append_column("sequence_id", pa.array(sequence + first))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("packing_group").applyInArrow(
        pack, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1,
                   capacity: int = 4096) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  A
    NULL or empty text is a document of ``end_id`` alone, and rows that share a doc_id are
    packed each on its own.  ``tokenizer_file`` must be readable on every executor.
    """
    cut = docs.select("doc_id", F.explode(
        token_pieces(F.col("text"), tokenizer_file, end_id, capacity)).alias("cut"))
    return pack_pieces(cut.select("doc_id", "cut.*"), capacity)
