"""Finding benchmark items inside documents by greedy string tiling (Wise, 1993).

A tile is a run of at least `min_match` words that a document and an item share. Tiles are laid
longest first and never overlap, but may come in any order, so an item is found even if its
sentences were shuffled or some words changed. Case and punctuation are ignored.

1. The scan emits the seeds (runs of `min_match` words) that pass a bit filter of fixed size.
2. Seeds are joined to those of the items, and gathered for each document and item. A stock phrase
   of many items, such as their instructions, only completes pairs that some other seed has formed.
3. Pairs with enough seeds are tiled. Every tile consists of shared seeds, so the seeds and the
   item's words are all that this needs: no document is shuffled or read twice.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    udf,
    xxhash64,
    zeroifnull,
)

from jobtide.llm.arrays import to_list_array
from jobtide.llm.texts import iter_text_chunks, map_batches, make_text_udf
from jobtide.llm.words import HASH_BASE, split_words
from jobtide.operators.joins import lookup_join
from jobtide.runtime import materialize_to_parquet

# The filter is this many 64-bit words, 8 MB, for any benchmark. A fuller one only lets more seeds
# through to the join.
_FILTER_WORDS = 1 << 20
# The three bits of a seed within its word are read from its hash at these places.
_FILTER_SHIFTS = (40, 46, 52)
# A seed of more items than this may be a stock phrase. The result does not depend on it.
_FEW_ITEMS = 8
_FIRST_SEARCH_LENGTH = 32
_MODULUS = (1 << 61) - 1


class Tile(NamedTuple):
    """Where a shared run starts in the document and in the item, and its number of words."""

    in_document: int
    in_item: int
    length: int


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Each document and item (`item_id`, `text`) whose tiles cover `min_coverage` of the item.

    Gives `doc_id`, `item_id`, `coverage`, and `tiles`: the `start` and `end` of each in the
    document, and its `n_words`. Texts of any length are read whole. A null or empty text, or one of
    fewer than `min_match` words, matches nothing on either side. Null ids are ids like any other;
    rows are told apart by id and text, so repeated rows are reported once. Of equally long matches
    the earliest in the document is laid first. If either table is empty, so is the result.
    """
    pairs = _tile_candidate_pairs(docs, benchmark, min_match, min_coverage)
    return pairs.select("document.doc_id", "item_id", "coverage", "tiles")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """The rows, with all their columns, in which `find_contamination` finds no item."""
    pairs = _tile_candidate_pairs(docs, benchmark, min_match, min_coverage)
    found = materialize_to_parquet(pairs.select("document").distinct())
    document = struct("doc_id", xxhash64("text").alias("version")).alias("document")
    rows = docs.select(document, struct("*").alias("row"))
    return lookup_join(rows, found, ["document"], ["document"], "left_anti").select(
        "row.*"
    )


def find_greedy_tiles(
    document: Mapping[int, int], item: Sequence[int], min_match: int
) -> list[Tile]:
    """Tile an item with the words of a document, which are given by position and may have gaps.

    Each pass finds the unmarked matches of at least the search length by running Karp-Rabin hashes
    and marks them, longest first. Then the search length is halved, down to `min_match`.
    """
    free_document = dict(sorted(document.items()))
    free_item = dict(enumerate(item))
    tiles = []
    search = max(min_match, _FIRST_SEARCH_LENGTH)
    while True:
        queue = [
            (-m.length, m)
            for m in _find_maximal_matches(free_document, free_item, search)
        ]
        heapq.heapify(queue)
        while queue and len(free_item) >= search:
            _, match = heapq.heappop(queue)
            parts = list(
                _find_unmarked_segments(match, free_document, free_item, search)
            )
            if parts == [match]:
                tiles.append(match)
                for step in range(match.length):
                    del (
                        free_document[match.in_document + step],
                        free_item[match.in_item + step],
                    )
            else:
                for part in parts:
                    heapq.heappush(queue, (-part.length, part))
        if search == min_match:
            return sorted(tiles)
        search = max(min_match, search // 2)


def _iter_rolling_hashes(
    words: dict[int, int], length: int
) -> Iterator[tuple[int, int]]:
    """The position and Karp-Rabin hash of every `length` consecutive words."""
    base = int(HASH_BASE)
    leaving = pow(base, length, _MODULUS)
    value = run = 0
    for position, word in words.items():
        if position - 1 not in words:
            value = run = 0
        run += 1
        left_behind = words[position - length] * leaving if run > length else 0
        value = (value * base + word - left_behind) % _MODULUS
        if run >= length:
            yield position - length + 1, value


def _find_maximal_matches(
    document: dict[int, int], item: dict[int, int], search: int
) -> Iterator[Tile]:
    places = defaultdict(list)
    for there, value in _iter_rolling_hashes(item, search):
        places[value].append(there)
    for here, value in _iter_rolling_hashes(document, search) if places else ():
        for there in places.get(value, ()):
            if there - 1 in item and document.get(here - 1) == item[there - 1]:
                continue
            length = 0
            while (
                there + length in item
                and document.get(here + length) == item[there + length]
            ):
                length += 1
            if length >= search:
                yield Tile(here, there, length)


def _find_unmarked_segments(
    match: Tile, document: dict[int, int], item: dict[int, int], search: int
) -> Iterator[Tile]:
    """What longer tiles have left of a match, as far as it is still of the search length."""
    here, there, length = match
    start = 0
    for step in range(length + 1):
        if step == length or here + step not in document or there + step not in item:
            if step - start >= search:
                yield Tile(here + start, there + start, step - start)
            start = step + 1


def _tile_candidate_pairs(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError("min_match must be positive and min_coverage within (0, 1]")
    items = materialize_to_parquet(_hash_benchmark_items(benchmark, min_match))
    item_seeds = materialize_to_parquet(
        _extract_item_seeds(items, min_match, min_coverage)
    )
    candidates = (
        _shared_seeds(_extract_document_seeds(docs, item_seeds, min_match), item_seeds)
        .groupBy("document", "item", "n_words")
        .agg(collect_set(struct("position", "in_item", "start", "end")).alias("shared"))
        .filter(size("shared") * min_match / col("n_words") >= min_coverage)
    )

    @udf("array<struct<start long, end long, n_words long>>", useArrow=True)
    def tiles_of(shared, words):
        seeds = {seed["position"]: seed for seed in shared}
        known = {
            position + step: words[seed["in_item"] + step]
            for position, seed in seeds.items()
            for step in range(min_match)
        }
        return [
            (seeds[first]["start"], seeds[first + length - min_match]["end"], length)
            for first, _, length in find_greedy_tiles(known, words, min_match)
        ]

    covered = aggregate(
        "tiles.n_words", lit(0).cast("long"), lambda total, n: total + n
    )
    return (
        lookup_join(
            candidates, items.select("item", "item_id", "words"), ["item"], ["document"]
        )
        # Marked so that the filter below does not get a second evaluation of its own.
        .withColumn("tiles", tiles_of.asNondeterministic()("shared", "words"))
        .select(
            "document", "item_id", (covered / col("n_words")).alias("coverage"), "tiles"
        )
        .filter(col("coverage") >= min_coverage)
    )


def _hash_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Each distinct row as `item`, with its `item_id` and the hashes of its `words` and `seeds`."""

    def hashed(texts: list[str]) -> pa.Array:
        words = split_words(texts)
        seeds, whole = words.grams(min_match)
        columns = {
            "words": to_list_array(words.hashes.view(np.int64), words.counts),
            "seeds": to_list_array(
                seeds[whole].view(np.int64), (words.counts - min_match + 1).clip(0)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    hashes = make_text_udf(hashed, "words array<long>, seeds array<long>")(
        "text"
    ).alias("hashes")
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .select(xxhash64("item_id", "text").alias("item"), "item_id", hashes)
        .select("item", "item_id", "hashes.*")
    )


def _extract_item_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Each `seed` of each `item`, its first place `in_item`, and whether it `is_stock` there.

    An item's stock seeds are those that most items share, for as long as they cover less than
    `min_coverage` of it. So a document that holds enough of the item has one of its other seeds.
    """
    places = items.select(
        "item",
        size("words").alias("n_words"),
        posexplode("seeds").alias("in_item", "seed"),
    )
    holders = places.groupBy("seed").agg(count_distinct("item").alias("holders"))
    widespread = materialize_to_parquet(holders.filter(col("holders") > _FEW_ITEMS))
    places = lookup_join(places, widespread, ["seed"], ["item"], "left")
    covered = row_number().over(Window.partitionBy("item").orderBy(desc("holders")))
    cuts = (
        places.filter(isnotnull("holders"))
        .withColumn(
            "word", explode(sequence("in_item", col("in_item") + min_match - 1))
        )
        .groupBy("item", "n_words", "word")
        .agg(F.max("holders").alias("holders"))
        .withColumn("coverage", covered / col("n_words"))
        .filter(col("coverage") >= min_coverage)
        .groupBy("item")
        .agg(F.max("holders").alias("cut"))
    )
    return (
        places.groupBy("seed", "item", "n_words", "holders")
        .agg(F.min("in_item").alias("in_item"))
        .join(cuts, "item", "left")
        .withColumn("is_stock", zeroifnull("holders") > zeroifnull("cut"))
        .drop("holders", "cut")
    )


def _shared_seeds(seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """All seeds that a document and an item share, unless they share nothing but stock seeds."""
    stock = item_seeds.filter("is_stock")
    if stock.isEmpty():
        return lookup_join(seeds, item_seeds, ["seed"], ["document"])
    seeds = materialize_to_parquet(seeds)
    telling = lookup_join(
        seeds, item_seeds.filter("NOT is_stock"), ["seed"], ["document"]
    )
    wanted = lookup_join(
        telling.select("document", "item").distinct(), stock, ["item"], ["document"]
    )
    offered = lookup_join(
        seeds, stock.select("seed").distinct(), ["seed"], ["document"], "left_semi"
    )
    return telling.unionByName(wanted.join(offered.distinct(), ["document", "seed"]))


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of the seeds, built by an aggregate with one row for each word."""
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in _FILTER_SHIFTS
    )
    filled = (
        item_seeds.groupBy(pmod("seed", lit(_FILTER_WORDS)).alias("word"))
        .agg(bit_or(expr(bits)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(_FILTER_WORDS, np.int64)
    words[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    return words


def _extract_document_seeds(
    docs: DataFrame, item_seeds: DataFrame, min_match: int
) -> DataFrame:
    """The seeds that some item may share: where they stand, and in which `document`."""
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                words = split_words(texts)
                seeds, passed = words.grams(min_match)
                seeds = seeds.view(np.int64)
                bits = seed_filter.value[seeds & (_FILTER_WORDS - 1)]
                for shift in _FILTER_SHIFTS:
                    passed &= bits >> (seeds >> shift & 63) & 1 == 1
                found = np.flatnonzero(passed)
                columns = {
                    "doc_id": batch["doc_id"][rows].take(words.owners[found]),
                    "version": batch["version"][rows].take(words.owners[found]),
                    "seed": seeds[found],
                    "position": words.positions()[found],
                    "start": words.starts[found],
                    "end": words.ends[found + min_match - 1],
                }
                yield pa.record_batch(columns)

    rows = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("version"), "text"
    )
    seeds = map_batches(
        rows,
        scan,
        "doc_id long, version long, seed long, position long, start long, end long",
    )
    return seeds.withColumn("document", struct("doc_id", "version")).drop(
        "doc_id", "version"
    )
