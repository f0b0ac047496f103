"""How far the sources of a language differ in their choice of words.

For each language the terms that occur in enough of its documents are counted per source. A
source's share of a term is smoothed and written as a whole number of billionths. Two sources
are as far apart as their shares differ over all terms, and a source's telling terms are those
it uses more than its language does.

The terms are dealt into blocks. Within a block each source has a segment tree over the terms'
numbers with its counts as leaves. Equal subtrees, of one source or of several, are one node.
Two trees are walked together from their roots, and a pair of nodes that comes up in several
places is walked once and counted as often as it occurs. So long stretches without occurrences,
and everything that sources have copied from each other, cost next to nothing.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemarts.llm.hot_keys import join_totals
from lakemarts.session import join_path, materialize

MIN_DOCUMENTS = 30
PRIOR = 5
TOP_TERMS = 50
# Terms times sources in a block, which bounds the memory of its task.
BLOCK_CELLS = 1 << 16
# A task hands on its counts when it holds so many terms, or has read so many bytes since.
HELD_TERMS = 300_000
HELD_BYTES = 1 << 26

# A-Z become a-z; every other ASCII character that is no letter separates terms.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(data: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters in a UTF-8 text, with A-Z lower-cased."""
    return data.translate(_LETTERS).split()


def _counted(batches):
    """``(lang, source, term, occurrences, documents)``, added up within a task."""
    groups: dict[tuple, tuple[Counter, Counter]] = {}
    held = read = 0

    def hand_on():
        for (lang, source), (occurrences, documents) in groups.items():
            terms, counts = list(occurrences), list(occurrences.values())
            for start in range(0, len(terms), 10_000):
                some = terms[start : start + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(some), pa.string()),
                        pa.array([source] * len(some), pa.string()),
                        pa.array(some, pa.binary()).cast(pa.string()),
                        pa.array(counts[start : start + 10_000], pa.int64()),
                        pa.array([documents[t] for t in some], pa.int64()),
                    ],
                    ["lang", "source", "term", "occurrences", "documents"],
                )
        groups.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            occurrences, documents = groups.setdefault((lang, source), (Counter(), Counter()))
            terms = terms_of(text)
            before = len(occurrences)
            occurrences.update(terms)
            documents.update(set(terms))
            held += len(occurrences) - before
            read += len(text)
            if held >= HELD_TERMS or read >= HELD_BYTES:
                yield from hand_on()
                held = read = 0
    yield from hand_on()


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(lang, source, term, occurrences)`` of terms in at least ``min_documents`` documents of the language."""
    texts = docs.select(
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    found = texts.mapInArrow(_counted, "lang string, source string, term string, occurrences long, documents long")
    summed = found.groupBy("lang", "term", "source").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
    in_language = summed.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "occurrences")).alias("sources")
    )
    kept = in_language.where(F.col("documents") >= min_documents)
    return kept.select("lang", "term", F.explode("sources").alias("s")).select("lang", "s.source", "term", "s.occurrences")


def share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(1,000,000,000 * (count + PRIOR) / total), by two steps of long division so that
    counts of up to 10 ** 14 don't overflow."""
    first, rest = np.divmod((counts + PRIOR) * 31_250, totals)
    return 1 + first * 32_000 + rest * 32_000 // totals


class Forest:
    """Segment trees over places 0 to ``places - 1``, one per row of sources, with shared nodes.

    ``levels[h]`` holds the two children of each node of height ``h``; node 0 of each height has
    no occurrences below it. ``leaves`` holds the counts.
    """

    def __init__(self, tree: np.ndarray, place: np.ndarray, count: np.ndarray, trees: int, places: int):
        self.places = places
        self.leaves, node = np.unique(np.concatenate([[0], count]), return_inverse=True)
        node = node[1:]
        self.levels = []
        for _ in range(max(0, places - 1).bit_length()):
            # Places of a tree that are missing here have node 0.
            parent, at = np.unique(np.stack([tree, place >> 1]), axis=1, return_inverse=True)
            children = np.zeros((parent.shape[1] + 1, 2), np.int64)
            children[at + 1, place & 1] = node
            level, node = np.unique(children, axis=0, return_inverse=True)
            self.levels.append(level)
            node = node[1:]
            tree, place = parent
        self.roots = np.zeros(trees, np.int64)
        self.roots[tree] = node

    def distances(self, one: int, others: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Sum of the differences of shares between tree ``one`` and each of ``others``."""
        pair = np.arange(len(others))
        left, right = np.full(len(others), self.roots[one]), self.roots[others]
        times = np.ones(len(others), np.int64)
        for level in reversed(self.levels):
            # The children of each pair of nodes; equal pairs become one, with their number.
            pair, times = np.repeat(pair, 2), np.repeat(times, 2)
            left, right = level[left].reshape(-1), level[right].reshape(-1)
            keys = np.lexsort((right, left, pair))
            pair, left, right, times = pair[keys], left[keys], right[keys], times[keys]
            new = np.ones(len(pair), bool)
            new[1:] = (pair[1:] != pair[:-1]) | (left[1:] != left[:-1]) | (right[1:] != right[:-1])
            starts = np.flatnonzero(new)
            pair, left, right, times = pair[starts], left[starts], right[starts], np.add.reduceat(times, starts)
        apart = self._apart(left, right, totals[one], totals[others][pair])
        out = np.zeros(len(others), np.int64)
        np.add.at(out, pair, np.abs(apart) * times)
        # The trees are as wide as a power of two; places beyond the last term don't count.
        surplus = (1 << len(self.levels)) - self.places
        nothing = np.zeros(len(others), np.int64)
        return out - surplus * np.abs(self._apart(nothing, nothing, totals[one], totals[others]))

    def _apart(self, left, right, total_left, total_right):
        return share(self.leaves[left], total_left) - share(self.leaves[right], total_right)

    def overused(self, one: int, whole: int, totals: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``most`` places where tree ``one`` has occurrences and a larger share than tree
        ``whole``, by difference and then place, and the differences."""
        pairs = [np.array([[self.roots[one], self.roots[whole]]])]
        below = []
        for level in reversed(self.levels):
            both = np.stack([level[pairs[-1][:, 0]], level[pairs[-1][:, 1]]], axis=2).reshape(-1, 2)
            unique, at = np.unique(both, axis=0, return_inverse=True)
            pairs.append(unique)
            below.append(at.reshape(-1, 2))
        # The largest difference below each pair of nodes, from the leaves up.
        left, right = pairs[-1].T
        apart = self._apart(left, right, totals[one], totals[whole])
        best = [np.where((self.leaves[left] > 0) & (apart > 0), apart, 0)]
        for at in reversed(below):
            best.append(best[-1][at].max(axis=1))
        best.reverse()
        # From the root down, the first nodes by largest difference and place hold the first places.
        node, place = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for at, largest in zip(below, best[1:]):
            node = at[node].reshape(-1)
            place = np.stack([2 * place, 2 * place + 1], axis=1).reshape(-1)
            first = np.lexsort((place, -largest[node]))[:most]
            node, place = node[first], place[first]
        value = best[-1][node]
        return place[value > 0], value[value > 0]


def _compared(table: pa.Table) -> pa.Table:
    """All results of one block of a language's terms.

    Rows without a term give each source's total; the row without a source gives the language's.
    """
    lang = table["lang"][0].as_py()
    known = table["term"].is_valid()
    groups = table.filter(pa.compute.invert(known)).sort_by([("source", "ascending")])
    names = groups["source"].to_pylist()  # the language itself comes last, being null
    totals = groups["occurrences"].to_numpy()
    rows = table.filter(known)
    terms = pa.compute.unique(rows["term"]).sort()
    place = pa.compute.index_in(rows["term"], terms).to_numpy().astype(np.int64)
    tree = pa.compute.index_in(rows["source"], groups["source"]).to_numpy().astype(np.int64)
    count = rows["occurrences"].to_numpy()
    whole = len(names) - 1
    in_language = np.zeros(len(terms), np.int64)
    np.add.at(in_language, place, count)
    tree = np.concatenate([tree, np.full(len(terms), whole)])
    place = np.concatenate([place, np.arange(len(terms))])
    forest = Forest(tree, place, np.concatenate([count, in_language]), len(names), len(terms))
    found = {"source": [], "part": [], "item": [], "value": []}

    def add(source, part, items, values):
        found["source"] += source
        found["part"] += [part] * len(items)
        found["item"] += items
        found["value"] += values

    for one in range(whole):
        others = np.arange(one + 1, whole)
        values = forest.distances(one, others, totals).tolist() if len(terms) else [0] * len(others)
        later = names[one + 1 : whole]
        add([names[one]] * len(later), "pair", later, values)
        add(later, "pair", [names[one]] * len(later), values)
        if len(terms):
            places, values = forest.overused(one, whole, totals, TOP_TERMS)
            items = terms.take(pa.array(places)).to_pylist()
            add([names[one]] * len(items), "term", items, values.tolist())
    columns = [pa.array([lang] * len(found["item"]), pa.string()), *(pa.array(found[c], pa.string()) for c in ("source", "part", "item"))]
    return pa.Table.from_arrays([*columns, pa.array(found["value"], pa.int64())], ["lang", "source", "part", "item", "value"])


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source of a language differs.

    Part ``pair`` has every other source of the language and the sum of the differences between
    both sources' shares of all kept terms. Part ``term`` has the TOP_TERMS terms whose share in
    the source is furthest above that in the language. Ranks go by falling value, then by item.

    Null texts, languages and sources count as empty ones. Repeated rows count each time. Sources
    without terms take part with smoothed shares; where a language keeps no terms, all values are
    0. A language with one source has no pairs. An empty table gives an empty result, and other
    columns have no influence.
    """
    counts = materialize(term_counts(docs, min_documents))
    sources = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    sums = counts.groupBy("lang", "source").agg(F.sum("occurrences").alias("occurrences"))
    sources = sources.join(sums, ["lang", "source"], "left").select("lang", "source", F.coalesce("occurrences", F.lit(0)).alias("occurrences"))
    kept = counts.groupBy("lang", "term").agg(F.lit(1)).groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    whole = sources.groupBy("lang").agg(F.sum("occurrences").alias("occurrences"), F.count(F.lit(1)).alias("sources"))
    languages = whole.join(kept, "lang", "left").select("lang", "occurrences", "sources", F.coalesce("terms", F.lit(0)).alias("terms"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / BLOCK_CELLS)).cast("int")
    languages = materialize(languages.withColumn("blocks", blocks))

    dealt = join_totals(counts, languages.select("lang", "blocks"), ["lang"], "term").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "occurrences"
    )
    groups = sources.unionByName(languages.select("lang", F.lit(None).cast("string").alias("source"), "occurrences"))
    groups = groups.join(languages.select("lang", "terms", "blocks"), "lang").select(
        "lang",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        "source",
        F.lit(None).cast("string").alias("term"),
        (F.col("occurrences") + PRIOR * F.col("terms")).alias("occurrences"),
    )
    results = dealt.unionByName(groups).groupBy("lang", "block").applyInArrow(
        _compared, "lang string, source string, part string, item string, value long"
    )
    results = results.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return results.withColumn("rank", F.row_number().over(by_value)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language in ``documents`` differ in their words, over whole texts."""
    return divergence(spark.read.parquet(join_path(root, "documents.parquet")))
