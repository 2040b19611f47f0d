"""Removes passages that earlier documents already hold, as maximal repeats.

Every word starts a suffix of its text. Suffixes are dealt into groups that fit in
memory by a prefix at their anchor, the place within the next ``width`` words that
a hash picks: one word where it is rare, up to four where it is common, and the
whole window where even these are too common. Neighbouring suffixes mostly share
an anchor, and with it a group.

A group is a part of the collection's suffix tree. Only its nodes at the depth of a
window decide what is removed, so it is cut there, and a hash of the window names
each node. A repeat that goes on in another group is followed by the words before
and after: a group reports where a repeat begins or ends, and nothing for the
windows between. So a long copy adds a few numbers, however many groups it crosses.

Each task settles repeats among its own documents first and passes on one
document per passage, so a passage shared by very many documents adds one
entry per slice of text and not one per copy.
"""

from __future__ import annotations

import hashlib
import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.counters import count_table
from meridian.llm.text import NOT_SPACE, mix, read_words, slices, window_hashes

GROUP = 3_000_000  # suffixes per group
SLICE = 1_000_000  # bytes of text in which repeats are settled at once
PREFIX_WORDS = 4
PREFIX_BITS = 16
WORD = re.compile(r"[^\x20\x09-\x0D]+")
HASH_BYTES = 7  # the group adds further bits


def _prefixes(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hashes of the next ``words`` words; at the very end of a slice, of what is left."""
    return window_hashes(np.append(hashes, np.zeros(words - 1, np.uint64)), words)


def _prefix_groups(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shortest prefix of each suffix that isn't too common for one group, and whether all are too common."""
    chosen, open_ = np.zeros(len(hashes), np.uint64), np.ones(len(hashes), bool)
    for words, table in enumerate(counts.reshape(PREFIX_WORDS, -1), 1):
        prefix = _prefixes(hashes, words)
        chosen[open_] = prefix[open_]
        open_ &= table[(prefix >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)] > GROUP // 8
        if not open_.any():
            break
    return chosen, open_


def _anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` words, the place within it whose next words have the least hash.

    Equal windows have the same anchor, and neighbouring windows mostly share theirs.
    """
    order = _prefixes(hashes, PREFIX_WORDS)
    count = len(hashes) - width + 1
    least, anchor = order[:count].copy(), np.arange(count)
    for step in range(1, max(1, width - PREFIX_WORDS + 1)):
        lower = order[step : step + count] < least
        least[lower] = order[step : step + count][lower]
        anchor[lower] = np.flatnonzero(lower) + step
    return anchor


GROUPED = "group long, doc_id long, edges binary, hashes binary, runs binary"
EDGES = "doc_id long, edges binary"
RUN = ("<i8", "<u4", "<u4", "<u4", "<u4")  # document, first place, windows, and hashes of the links to the windows before and after


def _follows_smaller(keys: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id has the same key."""
    found = np.zeros(len(keys), bool)
    if len(keys):
        order = np.argsort(keys)
        heads = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
        first = np.minimum.reduceat(documents[order], heads)
        found[order] = documents[order] > np.repeat(first, np.diff(np.append(heads, len(order))))
    return found


def _edges(documents: np.ndarray, begins: np.ndarray, places: np.ndarray, ends: np.ndarray, width: int):
    """(id, packed edges) per document. An edge is a repeat's first word, counted from 1, or less the word after its last one, counted from 0."""
    ids = np.concatenate([documents[begins], documents[ends]])
    edges = np.concatenate([places[begins] + 1, -(places[ends] + width)]).astype("<i4")
    order = np.argsort(ids, kind="stable")
    ids, edges = ids[order], edges[order]
    bounds = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1], True]) if len(ids) else np.zeros(0, np.int64)
    for node, start, stop in zip(ids[bounds[:-1]].tolist(), bounds[:-1], bounds[1:], strict=True):
        yield node, edges[start:stop].tobytes()


def _pack(columns: list[np.ndarray]) -> bytes:
    """Columns of numbers byte by byte: the high bytes are mostly zeros and compress away."""
    parts = [np.ascontiguousarray(c.astype(kind)).view(np.uint8).reshape(len(c), -1) for c, kind in zip(columns, RUN, strict=True)]
    return np.ascontiguousarray(np.hstack(parts).T).tobytes()


def _unpack(packed: bytes) -> list[np.ndarray]:
    planes = np.frombuffer(packed, np.uint8).reshape(sum(np.dtype(k).itemsize for k in RUN), -1)
    columns, at = [], 0
    for kind in map(np.dtype, RUN):
        columns.append(np.ascontiguousarray(planes[at : at + kind.itemsize].T).view(kind).ravel())
        at += kind.itemsize
    return columns


def _suffixes(width: int, groups: int, counts: np.ndarray):
    """Settles repeats within a slice; the rest goes to the groups as packed runs of windows."""

    def run(batches):
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("id").to_numpy()
            for start, stop in slices(texts, SLICE):
                words = read_words(texts[start:stop], NOT_SPACE, lower=False)
                whole = np.flatnonzero(words.rows[: len(words.rows) - width + 1] == words.rows[width - 1 :]) if len(words.rows) >= width else np.zeros(0, np.int64)
                if not len(whole):
                    continue
                window = window_hashes(words.hashes, width)[whole]
                document = ids[start:stop][words.rows[whole]]
                place = whole - words.bounds[words.rows[whole]]
                repeated = _follows_smaller(window, document)
                next_ = np.r_[np.diff(whole) == 1, False]  # windows of different texts never adjoin
                before = np.r_[False, (next_ & repeated)[:-1]]
                after = next_ & np.r_[repeated[1:], False]
                found = _edges(document, np.flatnonzero(repeated & ~before), place, np.flatnonzero(repeated & ~after), width)
                rows = [(node % groups, node, edges, None, None) for node, edges in found]

                left = np.flatnonzero(~repeated)
                prefix, common = _prefix_groups(words.hashes, counts)
                anchor = _anchors(words.hashes, width)[whole[left]]
                group = (mix(np.where(common[anchor], window[left], prefix[anchor])) % np.uint64(groups)).astype(np.int64)
                adjoins = np.r_[False, np.diff(whole[left]) == 1]
                heads = np.flatnonzero(~adjoins | np.r_[True, np.diff(group) != 0])
                sizes = np.diff(np.append(heads, len(left)))
                # Both sides of a link between two groups know it by the same hash; 0 is none.
                link = np.append(window_hashes(words.hashes, width + 1), np.uint64(0))[whole[left[heads]] - 1]
                link = np.where(adjoins[heads], np.maximum(link >> np.uint64(32), 1), 0)
                columns = [document[left[heads]], place[left[heads]], sizes, link, np.append(link[1:], 0)]
                order = np.argsort(group[heads], kind="stable")
                members = np.repeat(heads[order] - np.cumsum(sizes[order]) + sizes[order], sizes[order]) + np.arange(len(left))
                packed = np.ascontiguousarray(window[left[members]].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
                ends = np.append(0, np.cumsum(sizes[order]))
                cuts = np.flatnonzero(np.r_[True, np.diff(group[heads][order]) != 0, True])
                for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                    part = order[first:last]
                    rows.append((int(group[heads[part[0]]]), None, None, packed[ends[first] : ends[last]].tobytes(), _pack([c[part] for c in columns])))
                types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=[c.split()[0] for c in GROUPED.split(", ")])

    return run


def _repeats_in_group(width: int):
    """Where the repeats of one part of the tree begin and end."""

    def run(table: pa.Table) -> pa.Table:
        settled = table.filter(table.column("doc_id").is_valid()).select(["doc_id", "edges"])
        table = table.filter(table.column("hashes").is_valid())
        found = []
        if len(table):
            packed = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
            window = np.zeros((len(packed), 8), np.uint8)
            window[:, :HASH_BYTES] = packed
            window = window.view(np.uint64).ravel()
            document, place, sizes, *links = (np.concatenate(c) for c in zip(*map(_unpack, table.column("runs").to_pylist()), strict=True))
            stops = np.cumsum(sizes, dtype=np.int64)
            heads, tails = stops - sizes, stops - 1
            repeated = _follows_smaller(window, np.repeat(document, sizes))
            before, after = np.r_[False, repeated[:-1]], np.r_[repeated[1:], False]
            for side, border, link in ((before, heads, links[0]), (after, tails, links[1])):
                linked = np.flatnonzero(link)
                side[border] = False
                side[border[linked]] = _follows_smaller(mix(window[border[linked]] ^ mix(link[linked].astype(np.uint64))), document[linked])
            places = np.repeat(place.astype(np.int64) - heads, sizes) + np.arange(len(window))
            found = list(_edges(np.repeat(document, sizes), np.flatnonzero(repeated & ~before), places, np.flatnonzero(repeated & ~after), width))
        new = pa.table({"doc_id": pa.array([f[0] for f in found], pa.int64()), "edges": pa.array([f[1] for f in found], pa.binary())})
        return pa.concat_tables([settled.cast(new.schema), new])

    return run


def repeat_edges(documents: DataFrame, width: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``edges``: where passages begin and end that a smaller id also holds, packed as in ``_edges``."""
    if width < PREFIX_WORDS:
        raise ValueError(f"windows need at least {PREFIX_WORDS} words")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null and text is not null")

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        column = batch.column("text")
        for start, stop in slices(column):
            hashes = read_words(column[start:stop], NOT_SPACE, lower=False).hashes
            for words, part in enumerate(table.reshape(PREFIX_WORDS, -1), 1):
                if len(hashes):
                    part += np.bincount((_prefixes(hashes, words) >> np.uint64(64 - PREFIX_BITS)).astype(np.int64), minlength=len(part)).astype(np.uint32)

    counts = count_table(texts.select("text"), PREFIX_WORDS << PREFIX_BITS, add, lambda sums: sums)
    groups = int(counts[: 1 << PREFIX_BITS].sum()) // GROUP + 1
    return texts.mapInArrow(_suffixes(width, groups, counts), GROUPED).groupBy("group").applyInArrow(_repeats_in_group(width), EDGES)


def remove_repeated_passages(documents: DataFrame, width: int = 13, id_column: str = "doc_id", text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``, the repeats ``spans`` and the text ``kept``.

    A word goes when any window of ``width`` words around it also starts in a
    document with a smaller id. ``spans`` are the maximal runs of such words
    (first and last word). The other words are joined by single blanks. Null
    texts have no words; rows without an id are left out. ``keep_text=False``
    leaves ``kept`` null.
    """
    edges = repeat_edges(documents, width, id_column, text_column).groupBy("doc_id").agg(F.collect_list("edges").alias("edges"))
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")).where("doc_id is not null")
    columns = "doc_id long, n_words long, n_removed long, kept_sha256 string, spans array<struct<first:int,last:int>>, kept string"

    def cut(batches):
        for batch in batches:
            rows = []
            for node, text, found in zip(*(batch.column(c) for c in ("doc_id", "text", "edges")), strict=True):
                words = WORD.findall(text.as_py() or "")
                spans = []
                if found.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    for blob in found.as_py():
                        edges = np.frombuffer(blob, "<i4").astype(np.int64)
                        # Rows that repeat an id share its repeats, which may lie beyond a shorter text.
                        np.add.at(change, np.minimum(edges[edges > 0] - 1, len(words)), 1)
                        np.add.at(change, np.minimum(-edges[edges < 0], len(words)), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    borders = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                    spans = [{"first": int(a), "last": int(b) - 1} for a, b in borders.reshape(-1, 2)]
                    left = list(compress(words, ~gone))
                else:
                    left = words
                kept = " ".join(left)
                rows.append((node.as_py(), len(words), len(words) - len(left), hashlib.sha256(kept.encode()).hexdigest(), spans, kept if keep_text else None))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=[c.split()[0] for c in columns.split(", ")])

    return texts.join(edges, "doc_id", "left").mapInArrow(cut, columns)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 13 words that earlier ones hold."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"), keep_text=False).drop("kept")
