"""Stretches of a text that repeat a few words over and over, found on a grammar of its words.

A run is a stretch that repeats its first ``period`` words at least four times and can't be
extended.  The texts of a batch are compressed together by Re-Pair: the most frequent
pairs of neighbouring symbols become new symbols until no pair repeats, then what is left of
each text is joined pairwise.  Every run of more than one word crosses the boundary
between the two parts of some symbol, so runs are looked for once per symbol, at its
boundary, and copied to all places where the symbol stands.  Copied passages and copies of
whole texts thus cost one search.  Parts of longer runs drop out at the end.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from plinth.llm.words import split_words, text_slices

LEAST_WORDS = 6
LEAST_REPEATS = 4
RUN_TYPE = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


class Places(NamedTuple):
    """Places of symbols in the words of a batch: each covers start to end, its parts meet at middle."""
    symbol: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray

    def take(self, which: np.ndarray) -> Places:
        return Places(*(part[which] for part in self))


class Symbols:
    """Numbers for pairs of symbols: a pair keeps its number."""

    def __init__(self, first: int):
        self.keys, self.numbers, self.next = np.zeros(0, np.int64), np.zeros(0, np.int64), first

    def of(self, keys: np.ndarray) -> np.ndarray:
        new = np.setdiff1d(keys, self.keys)
        order = np.argsort(merged := np.concatenate([self.keys, new]), kind="stable")
        self.numbers = np.concatenate([self.numbers, self.next + np.arange(len(new))])[order]
        self.keys, self.next = merged[order], self.next + len(new)
        return self.numbers[np.searchsorted(self.keys, keys)]


def frequent_pairs(symbol: np.ndarray, touching: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pairs to join now, pairs that repeat), both by their first symbol.

    A pair is joined where it is more frequent than the pairs overlapping it.
    """
    keys = symbol[:-1] << 32 | symbol[1:]
    _, code, count = np.unique(keys[touching], return_inverse=True, return_counts=True)
    weight = np.zeros(len(symbol) + 1, np.int64)
    weight[1:-1][touching] = np.where(count > 1, count * len(count) + np.arange(len(count)), 0)[code]
    own, before, after = weight[1:-1], weight[:-2], weight[2:]
    # In a row of equal symbols every second pair is joined.
    place = np.arange(len(own))
    row = np.maximum.accumulate(np.where(own != before, place, 0))
    return (own > 0) & (own >= before) & (own >= after) & ((place - row) % 2 == 0), own > 0


def grammar(words: np.ndarray, text: np.ndarray) -> Places:
    """All places of all symbols that derive the ``words``; ``text`` numbers each word's text."""
    symbols = Symbols(int(words.max(initial=0)) + 1)
    symbol, start, end = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    found, rest = [], []

    def join(at: np.ndarray, numbers: np.ndarray) -> None:
        nonlocal symbol, start, end
        found.append(Places(numbers, start[at], end[at], end[at + 1]))
        symbol, end = symbol.copy(), end.copy()
        symbol[at], end[at] = numbers, end[at + 1]
        stays = np.ones(len(symbol), bool)
        stays[at + 1] = False
        symbol, start, end = symbol[stays], start[stays], end[stays]

    while len(symbol):
        touching = (end[:-1] == start[1:]) & (text[start[:-1]] == text[start[1:]])
        joined, repeated = frequent_pairs(symbol, touching)
        # Symbols without a repeated pair on either side are done.
        open_ = np.append(repeated, False) | np.append(False, repeated)
        rest.append((symbol[~open_], start[~open_], end[~open_]))
        at = np.flatnonzero(joined)
        numbers = symbols.of(symbol[at] << 32 | symbol[at + 1])
        at = (np.cumsum(open_) - 1)[at]
        symbol, start, end = symbol[open_], start[open_], end[open_]
        join(at, numbers)
    if rest:
        symbol, start, end = (np.concatenate(part) for part in zip(*rest))
        order = np.argsort(start)
        symbol, start, end = symbol[order], start[order], end[order]
    number = symbols.next
    while len(symbol):
        own = text[start]
        place = np.arange(len(own)) - np.searchsorted(own, own)
        at = np.flatnonzero((place[:-1] % 2 == 0) & (own[:-1] == own[1:]))
        if not len(at):
            break
        join(at, number + np.arange(len(at)))
        number += len(at)
    if not found:
        return Places(*[np.zeros(0, np.int64)] * 4)
    return Places(*map(np.concatenate, zip(*found)))


def boundary_runs(words: np.ndarray, text: np.ndarray, bounds: np.ndarray, places: Places) -> tuple[np.ndarray, ...]:
    """(place, start, end, period) of the runs across the boundary of each of ``places``, cut to it.

    Around such a run's boundary lies a block of a power of two, at least one period and less
    than two periods long, whose next occurrence is exactly a period later.  It starts at
    the boundary or up to four half blocks before it.
    """
    tried = []
    at, block = np.arange(len(words)), 1
    keys = text << 32 | words
    while len(at):
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        again = ranked[1:] == ranked[:-1]
        names = np.empty(len(at), np.int64)
        names[order] = np.cumsum(np.append(0, ~again))
        gaps = at[order[1:]] - at[order[:-1]]
        near = again & (gaps <= block) & (2 * gaps > block)
        period = np.zeros(len(words), np.int64)
        period[at[order[:-1][near]]] = gaps[near]
        seen = np.append(0, np.cumsum(period > 0))
        likely = np.flatnonzero(seen[places.end] > seen[places.start])
        for k in range(5):
            anchor = places.middle[likely] - k * max(1, block // 2)
            inside = anchor >= places.start[likely]
            place, anchor = likely[inside], anchor[inside]
            hit = period[anchor] > 0
            tried.append((place[hit], anchor[hit], period[anchor[hit]]))
        # Only blocks that repeat in their text can be halves of longer ones that do.
        repeats = np.zeros(len(at), bool)
        repeats[order[1:][again]] = repeats[order[:-1][again]] = True
        at, names = at[repeats], names[repeats]
        second = np.minimum(np.searchsorted(at, at + block), max(0, len(at) - 1))
        whole = at[second] == at + block
        keys = names[whole] << 32 | names[second[whole]]
        at, block = at[whole], 2 * block
    place, anchor, period = map(np.concatenate, zip(*tried)) if tried else [np.zeros(0, np.int64)] * 3
    first, last = places.start[place].copy(), places.end[place].copy()
    # How far each period reaches, for all anchors of one text and period together.
    order = np.lexsort((period, text[anchor]))
    changes = np.flatnonzero(np.diff(period[order], prepend=-1) | np.diff(text[anchor[order]], prepend=-1))
    for group in np.split(order, changes[1:]) if len(order) else []:
        own, step = text[anchor[group[0]]], period[group[0]]
        low, high = bounds[own], bounds[own + 1]
        breaks = np.concatenate([[low - 1], low + np.flatnonzero(words[low:high - step] != words[low + step:high]), [high - step]])
        after = np.searchsorted(breaks, anchor[group])
        first[group] = np.maximum(first[group], breaks[after - 1] + 1)
        last[group] = np.minimum(last[group], breaks[after] + step)
    middle = places.middle[place]
    real = (first < middle) & (middle < last) & (last - first >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period))
    return place[real], first[real], last[real], period[real]


def word_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs in texts of numbered words, by start, then period."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places = grammar(words, text)
    places = places.take(places.end - places.start >= LEAST_WORDS)
    _, leads = np.unique(places.symbol, return_index=True)
    leads = places.take(leads)
    place, first, last, period = boundary_runs(words, text, bounds, leads)
    # Copy each symbol's runs to all of its places.
    order = np.argsort(place, kind="stable")
    place, first, last, period = place[order], first[order], last[order], period[order]
    lead = np.searchsorted(leads.symbol, places.symbol)
    low, high = np.searchsorted(place, lead), np.searchsorted(place, lead, "right")
    copies = high - low
    run = np.arange(copies.sum()) + np.repeat(low - np.cumsum(copies) + copies, copies)
    shift = np.repeat(places.start - leads.start[lead], copies)
    first, last, period = first[run] + shift, last[run] + shift, period[run]
    # Drop those within another of the same period.
    order = np.lexsort((-last, first, period))
    first, last, period = first[order], last[order], period[order]
    reach = np.maximum.accumulate(last + period * (len(words) + 1))
    whole = np.diff(reach, prepend=-1) > 0
    first, last, period = first[whole], last[whole], period[whole]
    order = np.lexsort((period, first))
    return first[order], last[order], period[order]


def describe_texts(texts: pa.Array) -> pa.Array:
    words, bounds = split_words(texts)
    first, last, period = word_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), bounds)
    own = np.searchsorted(bounds, first, "right") - 1
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, first + period, 1)
    np.add.at(change, last, -1)
    kept = np.cumsum(change[:-1]) == 0
    left = np.append(0, np.cumsum(kept))[bounds]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.filter(pa.array(kept))), " ")
    runs = pa.StructArray.from_arrays([pa.array(first - bounds[own]), pa.array(last - first), pa.array(period)], ["start", "length", "period"])
    ends = np.searchsorted(first, bounds).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(ends), runs), collapsed], ["n_words", "runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """Number of words, all runs and the text without repeats, as a struct.

    Words stand between ASCII white space and compare exactly.  A run has its first word's
    number (from 0), its length and its smallest period in words; it is at least four
    periods and six words long.  ``collapsed`` joins by single spaces the words left when every run keeps
    only its first period.  Null and empty texts have no words and no runs.
    """
    @F.arrow_udf(RUN_TYPE)
    def describe(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        parts = [describe_texts(texts.slice(row, len(bounds) - 1)) for row, _, bounds in text_slices(texts)]
        return pa.concat_arrays(parts or [describe_texts(texts)])
    return describe(text)


def longest_repeat(runs: Column) -> Column:
    """The run with most repeats; of equal ones the first, then the one of the smaller period."""
    def order(a: Column, b: Column) -> Column:
        # length / period compared without rounding
        one, other = a["length"] * b["period"], b["length"] * a["period"]
        return (F.when(one != other, F.when(one > other, -1).otherwise(1))
                .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                .otherwise(F.when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0)))
    return F.get(F.array_sort(runs, order), F.lit(0))
