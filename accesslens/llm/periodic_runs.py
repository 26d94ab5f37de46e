"""Stretches of a text that repeat the same words over and over.

A run's last two periods form a square: the same words twice in a row, ended by
a word that breaks the repetition.  The two halves of such a square start
suffixes that share exactly one period of words, so they meet in an interval of
the suffix array whose depth is that period.  For every interval the suffixes
of its smaller part are looked up one period further and one period back; the
inverse suffix array tells whether that suffix lies in the other part.  Squares
found so are moved left, word by word, as far as the repetition reaches, which
merges them into runs.  No suffix tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start: long, length: long, period: long>>"
#: Words whose suffixes are sorted together, and suffixes looked up together. They bound a task's memory only.
WORDS_AT_ONCE = 150_000
LOOKED_UP_AT_ONCE = 1_000_000


def find_runs(texts: DataFrame, key: str = "doc_id", least_length: int = 24, least_periods: int = 3) -> DataFrame:
    """``key``, ``n_words``, ``runs`` and ``collapsed`` of every text.

    Words are what stands between ASCII white space.  A run is a stretch whose
    words equal those one period further, as long as it can be, with at least
    ``least_length`` words and ``least_periods`` times its smallest period.
    ``runs`` holds start, length and period by start, then period.
    ``collapsed`` keeps the first period of every run and joins the words left
    by one space.  Null, empty and blank texts have no runs and collapse to an
    empty text.  Rows are independent, so repeated keys give repeated rows.
    """
    rows = texts.select(F.col(key).alias("id"), F.col("text").cast("binary").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, words = 0, 0, []
            for row, text in enumerate(batch.column("text")):
                words.append((text.as_py() or b"").split())
                size += len(words[-1])
                if size >= WORDS_AT_ONCE or row + 1 == batch.num_rows:
                    yield _described(batch.column("id").slice(first, len(words)), words, least_length, least_periods)
                    first, size, words = row + 1, 0, []

    return rows.mapInArrow(scan, schema).withColumnRenamed("id", key)


def _described(ids: pa.Array, texts: list[list[bytes]], least_length: int, least_periods: int) -> pa.RecordBatch:
    runs = [[] for _ in texts]
    for text, start, length, period in runs_of_texts(texts, least_length, least_periods):
        runs[text].append({"start": start, "length": length, "period": period})
    collapsed = [b" ".join(collapse(words, found) if found else words) for words, found in zip(texts, runs, strict=True)]
    form = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(map(len, texts), pa.int64()), pa.array(runs, form), pa.array(collapsed, pa.binary()).cast(pa.string(), safe=False)],
        ["id", "n_words", "runs", "collapsed"],
    )


def collapse(words: list[bytes], runs: list[dict]) -> list[bytes]:
    """The words that no run repeats."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for run in runs:
        change[run["start"] + run["period"]] += 1
        change[run["start"] + run["length"]] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def runs_of_texts(texts: list[list[bytes]], least_length: int, least_periods: int) -> list[tuple[int, int, int, int]]:
    """Text number, start, length and period of every run, in this order."""
    # The words of a run equal those one period further, so a window at least this long occurs twice.
    window = max(1, least_length * (least_periods - 1) // least_periods)
    chosen = _texts_with_repeats(texts, window)
    if not chosen:
        return []
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(w, len(number)) for t in chosen for w in texts[t]], dtype=np.int64)
    sizes = np.array([len(texts[t]) for t in chosen])
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    # No two texts share a code, so nothing matches across their ends.
    codes += np.repeat(np.arange(len(chosen)), sizes) * len(number)
    start, length, period = _runs(codes, least_length, least_periods)
    text = np.searchsorted(first, start, side="right") - 1
    return sorted(zip(np.array(chosen)[text].tolist(), (start - first[text]).tolist(), length.tolist(), period.tolist(), strict=True),
                  key=lambda run: (run[0], run[1], run[3]))


def _texts_with_repeats(texts: list[list[bytes]], window: int) -> list[int]:
    """Texts in which some window of words occurs twice, and perhaps, by equal hashes, a few more."""
    sizes = np.array([len(words) for words in texts])
    words = np.fromiter((hash(w) for t in texts for w in t), np.int64, sizes.sum()).astype(np.uint64)
    if len(words) < window:
        return []
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    n = len(words) - window + 1
    code = text[:n].copy()
    for i in range(window):
        code = code * np.uint64(0x9E3779B97F4A7C15) + words[i: i + n]
    inside = np.flatnonzero(text[:n] == text[window - 1:])
    inside = inside[np.argsort(code[inside])]
    twice = code[inside[1:]] == code[inside[:-1]]
    return np.unique(text[inside[1:][twice]]).astype(np.int64).tolist()


def _runs(codes: np.ndarray, least_length: int, least_periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ranks = _window_ranks(codes)
    start, period = _ending_squares(ranks)
    end = start + 2 * period
    for level in reversed(range(len(ranks))):
        earlier = np.maximum(start - (1 << level), 0)
        same = (start >= 1 << level) & (ranks[level][earlier] == ranks[level][earlier + period])
        start = np.where(same, earlier, start)
    length = end - start
    long = np.flatnonzero((length >= least_length) & (length >= least_periods * period))
    # Multiples of a run's period end in squares of their own; the smallest period names the run.
    long = long[np.lexsort((period[long], length[long], start[long]))]
    new = np.ones(len(long), dtype=bool)
    new[1:] = (np.diff(start[long]) != 0) | (np.diff(length[long]) != 0)
    return start[long[new]], length[long[new]], period[long[new]]


def _window_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of the windows of 1, 2, 4, ... words from each place; the last ones rank whole suffixes.

    Every array has one more place, for the end, where the rank is 0.
    """
    n, width, ranks = len(codes), 1, []
    order = codes
    while True:
        found, inverse = np.unique(order, return_inverse=True)
        ranks.append(np.append(inverse + 1, 0))
        if len(found) == n:
            return ranks
        following = np.zeros(n, dtype=np.int64)
        following[:-width] = ranks[-1][width:n]
        order = ranks[-1][:n] * (n + 1) + following
        width *= 2


def _common_lengths(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes from ``a`` and ``b`` share."""
    shared = np.zeros(len(a), dtype=np.int64)
    for level in reversed(range(len(ranks))):
        shared += (ranks[level][a + shared] == ranks[level][b + shared]).astype(np.int64) << level
    return shared


def _ending_squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next word does not continue."""
    place = ranks[-1][:-1] - 1
    n = len(place)
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[place] = np.arange(n)
    depth = _common_lengths(ranks, suffixes[:-1], suffixes[1:])
    before, after = _interval_ends(depth.tolist())
    border = np.flatnonzero(depth)
    left, middle, right = before[border] + 1, border + 1, after[border] + 1
    left_is_smaller = middle - left <= right - middle
    first = np.where(left_is_smaller, left, middle)
    size = np.where(left_is_smaller, middle - left, right - middle)
    other = np.where(left_is_smaller, middle, left), np.where(left_is_smaller, right, middle)
    starts, periods = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    total = np.concatenate([[0], np.cumsum(size)])
    at = 0
    while at < len(border):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + LOOKED_UP_AT_ONCE, side="right")) - 1)
        part = np.repeat(np.arange(at, stop), size[at:stop])
        here = suffixes[first[part] + np.arange(total[at], total[stop]) - total[part]]
        period = depth[border[part]]
        for there in (here + period, here - period):
            inside = np.flatnonzero((there >= 0) & (there < n))
            found = place[there[inside]]
            inside = inside[(found >= other[0][part[inside]]) & (found < other[1][part[inside]])]
            starts.append(np.minimum(here[inside], there[inside]))
            periods.append(period[inside])
        at = stop
    return np.concatenate(starts), np.concatenate(periods)


def _interval_ends(depth: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbouring suffixes, the last smaller depth before and the next one after that is no greater.

    Between them lies the border's interval, of which it divides the two parts.
    """
    before, after, open_ = [-1] * len(depth), [len(depth)] * len(depth), []
    for i, d in enumerate(depth):
        while open_ and depth[open_[-1]] >= d:
            after[open_.pop()] = i
        if open_:
            before[i] = open_[-1]
        open_.append(i)
    return np.array(before, dtype=np.int64), np.array(after, dtype=np.int64)
