"""Mining phrases whose words belong together, from counts held in weighted acyclic automata.

An automaton has a path for every run of one to three words, and the state at its
end weighs how often the run occurs.  Tasks build automata from the sorted runs of
their documents.  These are cut at common borders into ranges of prefixes, and each
range is united by one task, which adds up the weights.  How often the parts of a
phrase occur is looked up by composing the united automata with one of the parts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kedai.llm.batches import by_size
from kedai.session import ship_package, work_path

MAX_WORDS = 3
#: Words that a task counts before it writes its automata.
SHARD_WORDS = 2_000_000
#: States in a range of prefixes, before automata are united.
RANGE_STATES = 1_000_000
#: Borders that each automaton proposes; how even the ranges are depends on them, but no result.
PROPOSED_BORDERS = 64
#: Bytes of a border's word.
BORDER_BYTES = 40
#: Text that is split into words at once.
SPLIT_BYTES = 4 << 20
#: Language of texts that name none.
UNKNOWN = "und"

#: Upper case letters become lower case, tabs become spaces, and ends of pieces a byte that no text has.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"\xff" * 10)
_END = b"\xff"


@dataclass
class Level:
    """The states at one depth, sorted by parent and word."""

    parents: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


@dataclass
class CountAutomaton:
    """Sorted ``words``, and at each depth the states in which paths of so many words end."""

    words: pa.Array
    levels: list[Level] = field(default_factory=list)

    @classmethod
    def from_runs(cls, words: list[bytes], ids: np.ndarray, context: int = 0) -> CountAutomaton:
        """Counts the runs in a text of word numbers, where 0 ends a piece; those that end within ``context`` weigh nothing."""
        order = np.array(sorted(range(1, len(words)), key=words.__getitem__), np.int64)
        rank = np.zeros(len(words), np.int64)
        rank[order] = np.arange(len(order))
        made = cls(pa.array([words[i] for i in order.tolist()], pa.large_binary()))
        ends = np.flatnonzero(ids)
        parents = np.zeros(len(ends), np.int64)
        for _ in range(MAX_WORDS):
            states, at = np.unique(parents * len(words) + rank[ids[ends]], return_inverse=True)
            made.levels.append(Level(*np.divmod(states, len(words)), np.bincount(at[ends >= context], minlength=len(states))))
            further = ends + 1 < len(ids)
            further[further] = ids[ends[further] + 1] > 0
            ends, parents = ends[further] + 1, at[further]
        return made

    @classmethod
    def from_paths(cls, phrases: list[bytes]) -> CountAutomaton:
        """Accepts each of the distinct phrases with a weight of one."""
        paths = [phrase.split(b" ") for phrase in phrases]
        words = sorted({word for path in paths for word in path})
        number = {word: i for i, word in enumerate(words)}
        made = cls(pa.array(words, pa.large_binary()))
        parents = np.zeros(len(paths), np.int64)
        for depth in range(MAX_WORDS):
            further = np.array([len(path) > depth for path in paths], bool)
            paths, parents = [path for path in paths if len(path) > depth], parents[further]
            labels = np.array([number[path[depth]] for path in paths], np.int64)
            states, at = np.unique(parents * len(words) + labels, return_inverse=True)
            last = np.array([len(path) == depth + 1 for path in paths], bool)
            made.levels.append(Level(*np.divmod(states, max(len(words), 1)), np.bincount(at[last], minlength=len(states))))
            parents = at
        return made

    def __len__(self) -> int:
        return sum(len(level.weights) for level in self.levels)

    def to_bytes(self) -> bytes:
        columns = {"words": self.words}
        for depth, level in enumerate(self.levels):
            columns |= {f"parents{depth}": pa.array(np.diff(level.parents, prepend=0).astype(np.int32)),
                        f"labels{depth}": pa.array(level.labels.astype(np.int32)), f"weights{depth}": pa.array(level.weights)}
        lists = [pa.LargeListArray.from_arrays(pa.array([0, len(column)], pa.int64()), column) for column in columns.values()]
        sink = pa.BufferOutputStream()
        batch = pa.RecordBatch.from_arrays(lists, list(columns))
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        words, *numbers = (column.flatten() for column in pa.ipc.open_stream(data).read_next_batch().columns)
        arrays = [column.to_numpy().astype(np.int64) for column in numbers]
        return cls(words, [Level(np.cumsum(arrays[i]), *arrays[i + 1 : i + 3]) for i in range(0, len(arrays), 3)])

    def compact(self) -> CountAutomaton:
        """The same paths without unused words."""
        used = np.zeros(len(self.words), bool)
        for level in self.levels:
            used[level.labels] = True
        number = np.cumsum(used) - 1
        return CountAutomaton(self.words.filter(pa.array(used)), [replace(level, labels=number[level.labels]) for level in self.levels])

    def pruned(self, least: int) -> CountAutomaton:
        """Only the paths that lead to a state of at least this weight; other states on them weigh nothing."""
        levels: list[Level] = []
        needed = np.zeros(0, bool)
        numbers = np.zeros(0, np.int64)
        for depth in reversed(range(len(self.levels))):
            level = self.levels[depth]
            keep = level.weights >= least
            if levels:
                keep[levels[0].parents] = True
                levels[0].parents = (np.cumsum(keep) - 1)[levels[0].parents]
            levels.insert(0, Level(level.parents[keep], level.labels[keep], np.where(level.weights >= least, level.weights, 0)[keep]))
        return CountAutomaton(self.words, levels).compact()

    def paths(self) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        """For each depth, the phrases of that many words and their weights."""
        phrases = None
        for depth, level in enumerate(self.levels, 1):
            last = self.words.take(pa.array(level.labels))
            phrases = last if phrases is None else pc.binary_join_element_wise(
                phrases.take(pa.array(level.parents)), last, pa.scalar(b" ", pa.large_binary()))
            yield depth, phrases, level.weights

    def _places(self, border: tuple[bytes, ...], words: list[bytes]) -> list[int]:
        """How many states of each depth come before the border."""
        places, start, stop = [], 0, len(self.levels[0].labels)
        for depth, level in enumerate(self.levels):
            # The states from start to stop have all words of the border so far.
            at, passed = start, False
            if start < stop:
                rank = bisect_left(words, border[depth])
                at += int(np.searchsorted(level.labels[start:stop], rank))
                # The border's own prefixes come before it.
                passed = depth + 1 < len(border) and at < stop and words[level.labels[at]] == border[depth]
            places.append(at + passed)
            if depth + 1 < len(self.levels):
                start, stop = np.searchsorted(self.levels[depth + 1].parents, [at, at + passed]).tolist()
        return places

    def cut(self, borders: list[tuple[bytes, ...]]) -> Iterator[CountAutomaton]:
        """The paths before the first border, those from each border to the next, and those from the last one on."""
        words = self.words.to_pylist() if borders else []
        places = [[0] * len(self.levels), *(self._places(b, words) for b in borders), [len(v.labels) for v in self.levels]]
        for starts, ends in zip(places, places[1:]):
            levels: list[Level] = []
            for level, start, end in reversed(list(zip(self.levels, starts, ends))):
                first = start
                if levels and len(levels[0].parents):
                    # A path may begin with words whose own state lies before the range.
                    first = min(start, int(levels[0].parents[0]))
                    levels[0].parents = levels[0].parents - first
                weights = level.weights[first:end].copy()
                weights[: start - first] = 0
                levels.insert(0, Level(level.parents[first:end], level.labels[first:end], weights))
            yield CountAutomaton(self.words, levels).compact()


def _aligned(machines: list[CountAutomaton]) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray]]]:
    """For each depth: the common words, the states of all automata by parent and word, and where each one's own are."""
    coded = pa.concat_arrays([machine.words for machine in machines]).dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    words, rank = coded.dictionary.take(order), np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    ends = np.cumsum([len(machine.words) for machine in machines])[:-1]
    ranks = np.split(rank[coded.indices.to_numpy()], ends)
    at = [np.zeros(1, np.int64) for _ in machines]
    for levels in zip(*(machine.levels for machine in machines)):
        codes = [a[v.parents] * len(words) + r[v.labels] for a, r, v in zip(at, ranks, levels)]
        states, where = np.unique(np.concatenate(codes), return_inverse=True)
        at = np.split(where, np.cumsum(list(map(len, codes)))[:-1])
        yield words, states, at


def unite(machines: list[CountAutomaton]) -> CountAutomaton:
    """The paths of all automata with the sums of their weights."""
    made = CountAutomaton(pa.array([], pa.large_binary()))
    for depth, (made.words, states, at) in enumerate(_aligned(machines)):
        weights = np.zeros(len(states), np.int64)
        for machine, own in zip(machines, at):
            weights[own] += machine.levels[depth].weights
        made.levels.append(Level(*np.divmod(states, max(len(made.words), 1)), weights))
    return made


def compose(counts: CountAutomaton, wanted: CountAutomaton) -> CountAutomaton:
    """The paths of both automata with the products of their weights."""
    made = CountAutomaton(pa.array([], pa.large_binary()))
    for depth, (made.words, states, at) in enumerate(_aligned([counts, wanted])):
        weights = np.zeros((2, len(states)), np.int64)
        for side, machine in enumerate((counts, wanted)):
            weights[side, at[side]] = machine.levels[depth].weights
        made.levels.append(Level(*np.divmod(states, max(len(made.words), 1)), weights.prod(axis=0)))
    return made.pruned(1)


class _Stream:
    """The words of one language's texts, in numbers, until they are counted."""

    def __init__(self):
        self._restart([])

    def _restart(self, context: list[bytes]) -> None:
        self._numbers: dict[bytes, int] = defaultdict(count().__next__)
        self._numbers[_END]
        self._context = len(context)
        self._ids = [np.array([self._numbers[word] for word in context], np.int32)]

    def add(self, words: list[bytes]) -> None:
        self._ids.append(np.fromiter(map(self._numbers.__getitem__, words), np.int32, len(words)))

    def count(self) -> tuple[CountAutomaton, int]:
        """The automaton of the words since the last one, and their number; runs may have begun before."""
        ids, names = np.concatenate(self._ids), list(self._numbers)
        machine, words = CountAutomaton.from_runs(names, ids, self._context), int(np.count_nonzero(ids[self._context :]))
        self._restart([names[i] for i in ids[1 - MAX_WORDS :]])
        return machine, words


def _split(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text and marks where pieces end, some at a time."""
    start = 0
    plain = text.translate(_PLAIN)
    while start < len(plain):
        end = plain.find(b" ", start + SPLIT_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].replace(_END, b" \xff ").split()
        start = end
    yield [_END]


def count_runs(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Automata of the runs of words in the texts: ``lang``, ``automaton``, ``states``, ``words`` counted, and ``borders``."""
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)), F.col(text_col).cast("binary").alias("the text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams: dict[str, _Stream] = defaultdict(_Stream)
        held = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, stream in streams.items():
                machine, words = stream.count()
                if words:
                    row = lang, machine.to_bytes(), len(machine), words, _proposed_borders(machine)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([value], kind) for value, kind in zip(row, (pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.binary())))],
                        ["lang", "automaton", "states", "words", "borders"])

        for batch in by_size(batches, "the text"):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for words in _split(text or b""):
                    streams[lang].add(words)
                    held += len(words)
                    if held >= SHARD_WORDS:
                        yield from counted()
                        held = 0
        yield from counted()

    return source.mapInArrow(run, "lang string, automaton binary, states long, words long, borders array<binary>")


def _proposed_borders(machine: CountAutomaton) -> list[bytes]:
    """Phrases that part the automaton into about equal ranges."""
    depth = max(i for i, level in enumerate(machine.levels) if len(level.labels))
    at = np.unique(np.linspace(0, len(machine.levels[depth].labels) - 1, PROPOSED_BORDERS).astype(np.int64))
    found: list[list[bytes]] = [[] for _ in at]
    for level in reversed(machine.levels[: depth + 1]):
        for path, word in zip(found, machine.words.take(pa.array(level.labels[at])).to_pylist()):
            path.insert(0, word[:BORDER_BYTES])
        at = level.parents[at]
    return [b" ".join(path) for path in found]


def range_borders(counted: DataFrame, range_states: int = RANGE_STATES) -> list[tuple[bytes, ...]]:
    """Language and words at which each range of prefixes begins, but for the first; their number is that of the ranges."""
    ranges = -(-(counted.agg(F.sum("states")).first()[0] or 0) // range_states)
    if ranges < 2:
        return []
    asked = counted.orderBy(F.xxhash64("lang", "borders")).limit(200 + ranges // 8)
    share = F.col("states") / F.size("borders")
    proposed = sorted(
        ((lang.encode(), *border.split(b" ")), weight)
        for lang, borders, weight in asked.select("lang", "borders", share).collect() for border in map(bytes, borders))
    before = np.cumsum([weight for _, weight in proposed])
    picked = np.searchsorted(before, before[-1] * np.arange(1, ranges) / ranges)
    return sorted({proposed[i][0] for i in picked})


def unite_ranges(counted: DataFrame, borders: list[tuple[bytes, ...]], least: int) -> DataFrame:
    """``lang``, ``range`` and the united ``automaton`` of each range, with the runs that occur at least ``least`` times."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                key = lang.encode()
                first, last = bisect_left(borders, (key,)), bisect_left(borders, (key + b"\0",))
                for number, part in enumerate(CountAutomaton.from_bytes(data).cut([b[1:] for b in borders[first:last]]), first):
                    if len(part):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang]), pa.array([number], pa.int32()), pa.array([part.to_bytes()], pa.binary())],
                            ["lang", "range", "automaton"])

    def united(parts: pa.Table) -> pa.Table:
        whole = unite([CountAutomaton.from_bytes(data.as_py()) for data in parts["automaton"]]).pruned(least)
        return parts.slice(0, 1).set_column(2, "automaton", pa.array([whole.to_bytes()], pa.binary()))

    schema = "lang string, range int, automaton binary"
    return counted.select("lang", "automaton").mapInArrow(cut, schema).groupBy("lang", "range").applyInArrow(united, schema)


def _listed(lang: str, machine: CountAutomaton) -> Iterator[pa.RecordBatch]:
    """Every phrase that weighs something, with its number of words and its weight."""
    for depth, phrases, weights in machine.paths():
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at), pa.string()), phrases.take(pa.array(at)).cast(pa.binary()).cast(pa.string()),
             pa.array(np.full(len(at), depth, np.int32)), pa.array(weights[at])],
            ["lang", "phrase", "size", "f"])


def frequent_runs(united: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, its ``size`` in words, and how often it occurs (``f``)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in zip(batch.column("lang").to_pylist(), batch.column("automaton").to_pylist()):
                yield from _listed(lang, CountAutomaton.from_bytes(data))

    return united.mapInArrow(run, "lang string, phrase string, size int, f long")


def look_up(phrases: DataFrame, united: DataFrame, borders: list[tuple[bytes, ...]]) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of the distinct phrases, from the automaton of the range that each belongs to."""

    @F.pandas_udf("int")
    def range_of(langs: pd.Series, wanted: pd.Series) -> pd.Series:
        keys = ((lang.encode(), *phrase.encode().split(b" ")) for lang, phrase in zip(langs, wanted))
        return pd.Series([bisect_right(borders, key) for key in keys], dtype="int32")

    def composed(wanted: pa.Table, automata: pa.Table) -> pa.Table:
        found = CountAutomaton.from_paths([])
        if len(wanted) and len(automata):
            asked = CountAutomaton.from_paths([phrase.encode() for phrase in wanted["phrase"].to_pylist()])
            found = compose(CountAutomaton.from_bytes(automata["automaton"][0].as_py()), asked)
        lang = (wanted if len(wanted) else automata)["lang"][0].as_py()
        return pa.Table.from_batches(_listed(lang, found)).select(["lang", "phrase", "f"])

    placed = phrases.select("lang", "phrase", range_of("lang", "phrase").alias("range"))
    return placed.groupBy("lang", "range").cogroup(united.groupBy("lang", "range")).applyInArrow(
        composed, "lang string, phrase string, f long")


def mine_phrases(
    docs: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000, lang_col: str = "lang", text_col: str = "text",
) -> DataFrame:
    """Each language's phrases of two or three words that occur together far more often than their parts suggest.

    A phrase occurs ``a`` times, at least ``least``.  Cut in two, its parts occur
    ``l`` and ``r`` times, and its score is a million times a * a / (l * r),
    rounded down; the cut with the lowest score counts, the first of equal ones.
    Phrases are left out that lie in a longer one which has ``covered_percent`` of
    their occurrences.  The ``top`` phrases of each language come with their
    ``rank``, best first, and with ``n``, the language's number of words.

    Null texts count as empty, and texts without a language as one of their own,
    ``und``.  A language without such phrases has no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = work_path(spark, "phrases")
    count_runs(docs, lang_col, text_col).write.parquet(f"{path}/counted")
    counted = spark.read.parquet(f"{path}/counted")
    borders = range_borders(counted)
    unite_ranges(counted, borders, least).write.parquet(f"{path}/united")
    united = spark.read.parquet(f"{path}/united")

    found = frequent_runs(united).where("size > 1")
    words = F.split("phrase", " ")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    parts = look_up(cuts.select("lang", F.explode(F.array("left", "right")).alias("phrase")).distinct(), united, borders)
    parts.write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")
    # Products of counts may need more than 64 bits.
    exact = lambda name: F.col(name).cast("decimal(16,0)")
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .withColumns({"squared": exact("f") * exact("f") * 1_000_000, "product": exact("l") * exact("r")})
        .groupBy("lang", "phrase", "size", F.col("f").alias("a"))
        .agg(F.min(F.struct(F.expr("squared div product").alias("score"), "k", "l", "r")).alias("cut"))
    )
    covering = cuts.where(f"size = {MAX_WORDS}").select(
        "lang", "f", F.when(F.col("k") == 1, F.col("right")).otherwise(F.col("left")).alias("phrase"))
    covering = covering.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(covering, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    totals = counted.groupBy("lang").agg(F.sum("words").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
